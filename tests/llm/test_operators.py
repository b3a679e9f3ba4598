"""The corpus operators on small invented tables, compared with plain recomputations."""

import base64
import hashlib
import itertools
import json
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rill.llm import (byte_bpe, decontaminate, licences, line_dedup, neighbours, quality, reports, secrets, simhash, tables,
                      token_rollup, toxicity)

DOC = "doc_id long, text string, score double, features string, words int"


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, None, None, 7) for k, t in enumerate(texts)], DOC)


def sentences(seed, n, words=40):
    """Invented prose over a small vocabulary."""
    rng, names = random.Random(seed), random.Random(0)
    vocabulary = ["".join(names.choices(["ta", "ri", "mon", "el", "su", "ven"], k=names.randint(1, 4))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=words)).capitalize() + "." for _ in range(n)]


ODD = [None, "", " ", "\n\n", "a", "é" * 3, "x" * 300_000, "word " * 30_000, "😀 \x00\t\r\n end  "]


def test_components_join_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(5, k) for k in range(100, 140)] + [(7, 7), (139, 138), (5, 100)]
    found = {r.node: r.component for r in tables.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 31)} | {k: 5 for k in [5, *range(100, 140)]}


def test_few_links_are_joined_at_once_and_many_in_rounds(spark, monkeypatch):
    """A long chain and a hub, dealt over many tasks so that none of them sees a component whole."""
    chain, hub = list(range(-40, 60)), [100, *range(200, 260)]
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), *((k, 100) for k in hub)], "a long, b long").repartition(8)
    written, stored = [], tables.stored
    monkeypatch.setattr(tables, "stored", lambda df, name: written.append(name) or stored(df, name))
    expected = sorted([(k, -40) for k in chain] + [(k, 100) for k in hub])
    assert sorted(map(tuple, tables.components(links).collect())) == expected
    assert len(written) == 2
    monkeypatch.setattr(tables, "FEW_LINKS", 10)
    assert sorted(map(tuple, tables.components(links).collect())) == expected
    assert len(written) > 4


def test_pieces_rejoin_and_cut_before_space():
    text = "ab  cd\nef " * 50
    parts = list(tables.pieces(text, byte_bpe.BOUNDARY, 7))
    assert "".join(parts) == text and all(p[0].isspace() for p in parts[1:])


def test_bpe_round_trip_and_pieces(spark, monkeypatch):
    texts = ODD + sentences(1, 5)
    df = docs(spark, texts).select("doc_id", "text", byte_bpe.encode(spark, "text").alias("ids"))
    rows = df.withColumn("back", byte_bpe.decode(spark, "ids")).collect()
    encoder = byte_bpe.encoding(byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    for row in rows:
        assert bytes(row.back) == (row.text or "").encode()
        assert row.ids == encoder.encode_ordinary(row.text or "")
    monkeypatch.setattr(byte_bpe, "PIECE", 5)
    for text in filter(None, texts[2:6] + texts[8:]):
        assert byte_bpe.encode_text(encoder, text) == encoder.encode_ordinary(text)


def test_simhash_links_equal_brute_force(spark):
    rng = random.Random(3)
    points = {rng.getrandbits(64) for _ in range(40)}
    for point in list(points):
        for _ in range(4):
            points.add(point := point ^ 1 << rng.randrange(64))
    signed = sorted(p - (p >> 63 << 64) for p in points)
    for bits in (1, 2, 3):
        pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), bits).collect()
        expected = {(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        assert {tuple(p) for p in pairs} == expected and len(pairs) == len(expected)


def test_simhash_groups_copies_and_empty_texts(spark):
    first, second = sentences(4, 2, 200)
    rows = simhash.near_duplicates(docs(spark, [first, None, second, "", first.upper(), " "])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 2, 3: 1, 4: 0, 5: 1}
    assert simhash.near_duplicates(docs(spark, []).limit(0)).count() == 0
    words = first.encode().lower()
    assert list(simhash.shingles(words, 3)) == [b" ".join(x) for x in zip(*(words.split()[k:] for k in range(3)))]


def test_contamination_equals_brute_force(spark):
    prose = sentences(5, 12)
    items = [(1, prose[0]), (2, "Short Item"), (None, prose[1]), (3, ""), (4, None), (1, prose[2])]
    texts = ODD[:6] + [f"x {prose[0]} y", "A short, item! short item", prose[1], prose[3] + prose[2][:90], *prose[4:]]
    found = decontaminate.contamination(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))

    def split(text):
        kept = "".join(c.lower() if c.isascii() and c.isalnum() else " " if c.isascii() else c for c in text or "")
        return [w for w in kept.split(" ") if w]

    for row in found.collect():
        words, hit, of = split(texts[row.doc_id]), set(), set()
        for item, text in items:
            sought = split(text)
            for k in range(max(1, len(sought) - 9)):
                window = sought[k:k + 10]
                for at in range(len(words)):
                    if window and words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        of |= {str(item)} if item else set()
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(of)), texts[row.doc_id]


def test_proximity_matches_in_any_order(spark):
    index = decontaminate.build_index(docs(spark, ["red fox and a quick jump", "red x " + "y " * 30 + "fox", "fox"]))
    sought = decontaminate.phrases(spark.createDataFrame([(1, "fox red")], "item_id long, text string"))
    found = decontaminate.proximity_matches(index, sought, within=5).join(index, "row").select("doc_id").distinct()
    assert [r.doc_id for r in found.collect()] == [0]


def test_workers_get_documents_in_small_batches(spark, data_root):
    tables.read(spark, f"{data_root}/sf0.001", "documents")
    long = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    sizes = long.mapInArrow(lambda batches: (pa.record_batch({"bytes": pa.array([batch.nbytes])}) for batch in batches), "bytes long")
    assert max(row.bytes for row in sizes.collect()) < 5 << 20


def test_line_dedup_keeps_one_line_per_group(spark):
    prose = sentences(6, 6)
    close = prose[0].replace(prose[0].split()[5], "changed", 1)
    texts = [f"{prose[0]}\n{prose[1]}", f"{prose[2]}\n\n{close}", prose[0], None, "", f"{prose[3]}\n{prose[3]}", prose[4]]
    assert line_dedup.jaccard(prose[0], close) >= line_dedup.SIMILAR
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs(spark, texts)).collect()}
    assert found == {0: texts[0], 1: f"{prose[2]}\n", 2: "", 3: None, 4: "", 5: prose[3], 6: prose[4]}
    assert line_dedup.without_repeated_lines(docs(spark, []).limit(0)).count() == 0


def test_line_dedup_compares_all_lines_of_a_template(spark):
    """Most lines of the family are 0.6 to 0.8 alike, so many share buckets headed by a line that is unlike them."""
    rng, (base,) = random.Random(16), sentences(16, 1, 40)
    heads = [base.split() for _ in range(150)]
    for words in heads:
        for at in rng.sample(range(40), 2):
            words[at] = f"{rng.randrange(10**5)}"
    lines = [" ".join(words) for words in heads]
    for words in heads:
        words[rng.randrange(40)] = "other"
        lines.append(" ".join(words))
    sets, group = [line_dedup.shingles(line) for line in lines], {k: k for k in range(len(lines))}
    for a, b in itertools.combinations(group, 2):
        if group[a] != group[b] and len(sets[a] & sets[b]) >= line_dedup.SIMILAR * len(sets[a] | sets[b]):
            group = {k: min(group[a], group[b]) if g in (group[a], group[b]) else g for k, g in group.items()}
    found = line_dedup.without_repeated_lines(docs(spark, lines).repartition(3, "doc_id")).where("text <> ''").collect()
    assert {r.doc_id for r in found} == set(group.values()) and len(found) < 40


def test_lines_of_a_bucket_meet_all_others_but_are_paired_with_few(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CELL", 8)
    group = {key: 0 if key < 60 else 60 if key < 70 else key for key in range(100)}
    posts = spark.createDataFrame([(5, key) for key in group] + [(6, 0), (6, 1)], "bucket long, key long")
    near = spark.createDataFrame([(key, of) for key, of in group.items() if key < 70], "node long, component long")
    sets = spark.createDataFrame([(key, 50, bytes(line_dedup.MAP_BITS // 8)) for key in group], "key long, size long, map binary")
    lists = line_dedup.cells(posts, near, sets)
    assert max(len(row.lines) for row in lists.collect()) < 50
    apart = {(a, b) for a, b in itertools.combinations(group, 2) if group[a] != group[b]}
    assert {tuple(row) for row in line_dedup.met_in_cells(lists, False).collect()} == apart
    few = {tuple(row) for row in line_dedup.met_in_cells(lists, True).collect()}
    assert few <= apart and len(few) <= 2 * 40 and {key for pair in few for key in pair} >= set(range(60, 100))


def test_only_lines_at_wanted_places_are_moved(spark):
    lines = spark.createDataFrame([(k, k % 5, f"line {k}") for k in range(200)], "place long, key long, line string")
    found = line_dedup.at_places(lines, spark.createDataFrame([(3,), (3,), (150,), (900,)], "place long"))
    assert sorted(found.collect()) == [(3, 3, "line 3"), (150, 0, "line 150")]
    # The joins as Spark carries them out, the last one first: the bit map comes before the join that moves lines.
    joins = [row for row in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join " in row]
    assert len(joins) == 2 and "place#" in joins[0] and "part#" in joins[1]


def test_similarities_equal_those_of_the_shingle_sets():
    rng, lines = random.Random(9), [*sentences(9, 40, 30), "a", "ab", "aaaaaaaaaaaaaaaaaaaa", "é😀" * 9]
    others = ["".join(c if rng.random() > 0.02 else "#" for c in line) for line in lines[:-4]] + lines[-4:]
    others[0], others[1] = lines[1], "b"
    assert line_dedup.similarities(lines, others).tolist() == [line_dedup.jaccard(*pair) for pair in zip(lines, others)]


def test_lines_meet_the_first_one_of_their_bucket_across_blocks():
    long = [np.array(column, np.int64).tobytes() for column in ([1, 1, 3], [7, 5, 9], [1, 3], [8, 2], [2], [5])]
    rows = [(1, *long[:2], None, None, None), (1, None, None, 4, 1, 3), (1, *long[2:4], None, None, None), (2, *long[4:], None, None, None)]
    table = line_dedup._sent(**dict(zip(["range", "buckets", "keys", "key", "near", "n"], zip(*rows))))
    for size in (1, 3, 4):
        found = [tuple(row.values()) for batch in line_dedup._met(iter(pa.Table.from_batches([table]).to_batches(size))) for row in batch.to_pylist()]
        assert sorted(found) == [(4, 1, 3), (7, 5, 1), (8, 5, 1), (9, 2, 1)]


def test_line_bands_find_similar_lines():
    rng = random.Random(7)
    shared = total = 0
    for line in sentences(8, 200, 50):
        words = line.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "other"
        if line_dedup.jaccard(line, " ".join(words)) >= line_dedup.SIMILAR:
            a, b = line_dedup.band_keys([line, " ".join(words)])
            shared, total = shared + bool((a == b).any()), total + 1
    assert total > 50 and shared / total > 0.97


def test_quality_finds_bad_texts_from_good_ones_alone(spark):
    good = sentences(9, 300)
    bad = [" ".join(f"{w}$$$" for w in t.split()) for t in sentences(10, 40)] + [t.upper() + "!!" for t in sentences(11, 40)]
    df = docs(spark, good + bad + [None, ""])
    trusted = df.where("doc_id < 100").select("doc_id")
    scores = {r.doc_id: r.score for r in quality.quality_scores(df, trusted).collect()}
    assert np.mean([scores[k] >= 0.3 for k in range(100, 300)]) > 0.97
    assert np.mean([scores[k] < 0.3 for k in range(300, 380)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == df.count()
    assert {r.score for r in quality.quality_scores(df, trusted.limit(0)).collect()} == {0.5}


def test_class_prior_is_close():
    rng = np.random.default_rng(1)
    assert abs(quality.class_prior(rng.normal(3, 1, 5000), np.r_[rng.normal(3, 1, 7000), rng.normal(-3, 1, 3000)]) - 0.7) < 0.05


def test_toxicity_sees_through_disguise(spark):
    """The abusive word and its disguises are made up for the test."""
    calm = sentences(12, 300)
    rude = [t.replace(" ", " blorgo ", 3) for t in sentences(13, 60)]
    hidden = [t.replace(" ", f" {w} ", 1) for t, w in zip(sentences(14, 4), ("bl0rg0", "b.l.o.r.g.o", "bloooorgo", "b l o r g o"))]
    df = docs(spark, calm + rude + hidden + [None, ""])
    labels = spark.createDataFrame([(k, int(k >= 300)) for k in range(360) if k % 3] + [(0, None), (None, 1)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(df, labels).collect()}
    assert min(scores[k] for k in range(300, 364)) > 0.5 > max(scores[k] for k in [*range(300), 364, 365])
    assert {r.score for r in toxicity.toxicity_scores(df, labels.limit(0)).collect()} == {0.0}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8))
    vectors[50:90] = vectors[40]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(500, None), (520, [0.0] * 8), (540, [1.0] * 7 + [None]), (560, [float("nan")] * 8), (580, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, "vec_id % 20 = 0", 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 400, 20):
        scores = (vectors * vectors[query]).sum(1)
        order = [int(k) for k in np.lexsort((np.arange(400), -scores)) if k != query][:10]
        assert found.pop(query) == order
    assert not found
    assert neighbours.nearest(df.where("vec_id IN (0, 1, 2)"), "vec_id = 0").count() == 2
    assert neighbours.nearest(df.limit(0), "vec_id = 0").count() == 0


def test_copies_of_long_vectors_tie(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 3)  # several scans
    rng = np.random.default_rng(8)
    vectors = 3000 * rng.normal(size=(12, 32))[rng.integers(0, 12, 300)]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df.repartition(4), "vec_id % 20 = 0", 10).orderBy("query_id", "rank").collect()
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(1)
        order = [int(k) for k in np.lexsort((np.arange(300), -scores)) if k != query][:10]
        assert [r.vec_id for r in found if r.query_id == query] == order


def test_hilbert_keys_step_by_one():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_token_totals_follow_signed_changes(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"
    store = str(tmp_path / "store")
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None),
                                   (None, "en", "v1", "insert", 3, None), ("b", "de", "v1", "insert", 4, None)], schema)
    second = spark.createDataFrame([("a", "en", "v1", "revise", 7, 5), ("b", "de", "v1", "delete", 4, None)], schema)
    assert token_rollup.commit(store, "1", first) and not token_rollup.commit(store, "1", first)
    assert token_rollup.commit(store, "2", second)
    assert {tuple(r) for r in token_rollup.totals(spark, store).collect()} == {
        ("a", "en", "v1", 2, 17), (None, "en", "v1", 1, 3)}
    with pytest.raises(Exception, match="unknown change"):
        token_rollup.commit(store, "3", first.withColumn("change", F.lit("other")))


def test_licences_are_named_and_confirmed(spark):
    plain = sentences(15, 60)
    notice = licences.NOTICES["gpl"][0]
    texts = [f"{plain[0]}\nReleased under the MIT License.", f"{notice}\n{plain[1]}", None, "",
             "A driving licence is required.", f"{plain[2]} Licensed under CC BY-NC 4.0.", *plain[3:]]
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_notices(docs(spark, texts)).collect()}
    assert found == {(0, 1): "mit", (1, 0): "gpl", (5, 0): "cc-by-nc"}


def test_wrapped_licence_headers_are_found(spark):
    plain = sentences(17, 60)
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    mit = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal"""
    gpl = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation, either version 3 of the License, or"""
    texts = [f"/*\n{bsd}\n */", f"{plain[0]}\n{mit}\n{plain[1]}", f"{plain[2]}\n\n{gpl}", f"{mit}\n{bsd}", *plain[3:]]
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.licence_notices(docs(spark, texts)).collect())
    assert found == [(0, 1, "bsd"), (1, 1, "mit"), (2, 2, "gpl"), (3, 0, "mit"), (3, 2, "bsd")]


def test_secrets_are_confirmed_by_structure(spark):
    """All keys and tokens here are made up for the test."""
    number = b"\x02\x10" + bytes(range(16))
    der = b"\x30" + bytes([3 + 2 * len(number)]) + b"\x02\x01\x00" + 2 * number
    key = base64.b64encode(der).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    token = f"{header}.e30x.c2ln"
    texts = [None, "", f"é {key} end", token, f"M{'A' * 40}", "password: token = abcdefghijkl", 'API_KEY="abcdefghijkl"',
             "AKIA" + "A1" * 7, der.hex()]
    found = [[(s.kind, s.start, s.end) for s in r.s] for r in
             docs(spark, texts).select("doc_id", secrets.secrets("text").alias("s")).orderBy("doc_id").collect()]
    assert found == [[], [], [("key", 2, 2 + len(key))], [("jwt", 0, len(token))], [], [], [("assign", 0, 21)],
                     [("access", 0, 18)], [("hex", 0, len(der.hex())), ("key", 0, len(der.hex()))]]


def test_keys_end_where_their_own_lengths_say():
    """All keys here are made up for the test."""
    def field(value):
        return len(value).to_bytes(4, "big") + value

    for size in range(60, 66):  # zero, one and two padding signs
        der = b"\x30" + bytes([size + 5]) + b"\x02\x01\x00\x04" + bytes([size]) + bytes(range(size))
        der = der[:1] + bytes([len(der) - 2]) + der[2:]
        body = base64.encodebytes(der).decode().strip()
        for text in (f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----\n", f"{body.rstrip('=')}\nword by word"):
            start = text.index(body[:20])
            end = start + len(body if "END" in text else body.rstrip("="))
            assert [s for s in secrets.find_secrets(text) if s[0] == "key"] == [("key", start, end)]
    public = base64.b64encode(field(b"ssh-ed25519") + field(bytes(range(32)))).decode()
    private = base64.b64encode(secrets.SSH_PRIVATE + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51)
                               + field(b"s" * 135)).decode()
    for text, keys in ((f"{private}\n{private} {private}\n-----END", 3), (f"{public}\n{private}\nssh-ed25519 {public}\n-----END", 1)):
        assert [text[a:b] for kind, a, b in secrets.find_secrets(text) if kind == "key"] == [private] * keys


def test_public_keys_and_certificates_are_no_secrets():
    """All structures here are made up for the test."""
    def der(tag, *parts):
        body = b"".join(parts)
        return bytes([tag, len(body)]) + body

    algorithm, number = der(0x30, der(0x06, b"*abc")), der(0x02, bytes(range(1, 21)))
    public = [der(0x30, algorithm, der(0x03, bytes(30))), der(0x30, number, der(0x02, b"\1\0\1")),
              der(0x30, der(0x30, number, algorithm), algorithm, der(0x03, bytes(30)))]
    private = [der(0x30, algorithm, der(0x04, bytes(30))), der(0x30, der(0x02, b"\0"), algorithm, der(0x04, bytes(30)))]
    for data, kinds in [(d, []) for d in public] + [(d, ["key"]) for d in private]:
        assert secrets.is_der_key(data)
        assert [kind for kind, *_ in secrets.find_secrets(base64.b64encode(data).decode())] == kinds


def test_secrets_of_long_runs_take_linear_time():
    # Made-up keys and token characters without end.
    key = base64.b64encode(b"\x30\x2e\x02\x01\x00\x04\x29" + bytes(range(41))).decode().rstrip("=")
    started = time.monotonic()
    assert secrets.find_secrets("eyJ" * 350_000) == []
    assert secrets.find_secrets("M" * 1_000_000) == []
    found = secrets.find_secrets(f"{key}\n" * 10_000)
    assert [(kind, a) for kind, a, _ in found] == [("key", k * (len(key) + 1)) for k in range(10_000)]
    assert time.monotonic() - started < 30


def test_secret_report_counts_and_digests(spark, tmp_path):
    # Made-up credentials, a repeated id, odd texts and a column that clashes with one of the report's.
    text = 'é token="abcdefghijkl" AKIA' + "Z9" * 8 + " 0123456789abcdef token=short"
    docs = spark.createDataFrame([(1, text, "x"), (1, None, "y"), (2, "", "z"), (None, text * 2, None)],
                                 "doc_id long, text string, spans string")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    rows = reports.document_secrets(spark, f"{tmp_path}/full").collect()
    base = "assign:2:21,access:23:43,hex:44:60"
    digest = {n: hashlib.sha256(spans.encode()).hexdigest() for n, spans in ((0, ""), (1, base))}
    assert sorted((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans) for r in rows if r.doc_id) == sorted([
        (1, 1, 1, 1, digest[1], base), (1, 0, 0, 0, digest[0], ""), (2, 0, 0, 0, digest[0], "")])
    assert [(r.n_assign, r.n_access, r.n_hex) for r in rows if r.doc_id is None] == [(2, 2, 2)]
    assert reports.document_secrets(spark, f"{tmp_path}/empty").count() == 0


def test_deeply_nested_header_is_no_signed_token():
    # Made-up header of 100,000 nested objects.
    header = base64.urlsafe_b64encode(b'{"a":' * 100_000).decode().rstrip("=")
    assert [kind for kind, *_ in secrets.find_secrets(f"{header}.e30.x")] == []
