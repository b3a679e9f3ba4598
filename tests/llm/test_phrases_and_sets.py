"""Phrases, manifests and the set join against plain recomputations of small invented tables."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from rill.llm import collocations, manifest, set_join, tables, words
from tests.llm.test_operators import ODD, docs, sentences


def plain_words(text, spaces):
    return [w for w in re.split(f"[{spaces}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


@pytest.mark.parametrize("size", [7, 64, 1 << 20])
def test_word_sequences_equal_plain_ones_at_any_block_size(size):
    texts = [t or "" for t in ODD[:6]] + ["One two\tthree. Four one two", "x" * 50 + " y z", *sentences(20, 3)]
    kinds = words.byte_kinds(b" \t", b".\n\r")
    names, found = {}, Counter()
    for block in words.blocks((t.encode() for t in texts), kinds, 3, size):
        for n in (1, 2, 3):
            for first, value in zip(*words.sequences(block, n)):
                run = b" ".join(block.data[a:b] for a, b in zip(block.start[first:first + n], block.end[first:first + n]))
                assert names.setdefault(int(value), run.lower()) == run.lower()
                found[int(block.text[first]), run.lower().decode()] += 1
    expected = Counter((k, " ".join(part[i:i + n])) for k, text in enumerate(texts) for piece in re.split(r"[.\n\r]", text)
                       for part in [plain_words(piece, " \t")] for n in (1, 2, 3) for i in range(len(part) - n + 1))
    assert found == expected and len(set(names.values())) == len(names)


def test_a_task_gives_back_what_it_has_freed():
    def held():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    last = []

    def work(batches):
        for _ in batches:
            parts = [np.ones(12_000) for _ in range(2_000)]
            last.append(np.ones(12_000))  # stands behind the others, so the heap can't just shrink
            yield sum(map(len, parts))

    before = held()
    assert list(tables.thrifty(work)(iter([1]))) == [24_000_000]
    assert held() - before < 60_000_000


def test_phrases_are_tallied_in_little_memory():
    found = [np.random.default_rng(k).integers(0, 1 << 16, 1 << 18, np.uint64) for k in range(4)]
    expected = np.unique(np.concatenate(found), return_counts=True)
    size = sum(part.nbytes for part in found)
    tracemalloc.start()
    phrases, counts = collocations.tallied(found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (phrases == expected[0]).all() and (counts == expected[1]).all() and not found
    assert peak < 1.5 * size


def test_summary_keeps_every_frequent_phrase():
    rng = np.random.default_rng(3)
    rows = np.r_[np.repeat(np.arange(40, dtype=np.uint64), 100), rng.integers(1000, 1 << 60, 30_000, np.uint64)]
    rng.shuffle(rows)
    summary = collocations.Summary(len(rows) // 100 + 1)
    for part in np.array_split(rows, 50):
        summary.add(*collocations.summed(part, np.ones(len(part), np.int64)))
        summary.merge()
    assert summary.lost < 100 and len(summary.phrases) <= summary.capacity
    assert set(range(40)) <= set(summary.reaching(100).tolist())


def plain_collocations(rows, least, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            part = plain_words(piece, " \t")
            total[lang or "und"] += len(part)
            counts.update((lang or "und", tuple(part[i:i + n])) for n in range(1, 6) for i in range(len(part) - n + 1))
    held = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, phrase), a in held.items():
        cuts = [(1000 * a * total[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        longer = ((o, n) for (of, o), n in held.items() if of == lang and len(o) > len(phrase) and n >= a)
        if not any(o[i:i + len(phrase)] == phrase for o, _ in longer for i in range(len(o))):
            out.append((lang, " ".join(phrase), a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], total[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    return [(lang, rank, *rest) for lang, group in itertools.groupby(out, lambda r: r[0])
            for rank, (_, *rest) in enumerate(itertools.islice(group, top), 1)]


def test_collocations_equal_plain_counts(spark):
    rng, prose = random.Random(4), sentences(21, 60, 30)
    rows = [(rng.choice(["en", "de", None]), text) for text in prose for _ in range(3)]
    rows += [("en", t) for t in ODD] + [("fr", "a b c d e. " * 30), ("fr", "B\tc  b c"), ("und", "one TWO, one two")]
    df = spark.createDataFrame([(k, *row, 1) for k, row in enumerate(rows)], "doc_id long, lang string, text string, n long")
    for least, top in ((6, 1000), (12, 5)):
        found = collocations.collocations(df.repartition(5), least, top).orderBy("lang", "rank").collect()
        assert [tuple(r) for r in found] == plain_collocations(rows, least, top)
    assert collocations.collocations(df.limit(0)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(level):
    """All levels of a tree, leaves first."""
    found = [level]
    while len(level) > 1:
        found.append(level := [sha(*level[i:i + 8]) for i in range(0, len(level), 8)])
    return found


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # with one level, trees take several tiers
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    monkeypatch.setattr(manifest, "DIGITS", manifest.DIGITS[:levels])
    langs = ["en"] * 150 + ["de"] * 9 + ["fr"] + [None] * 8 + ["é", "z"] + [f"x{k:02}" for k in range(9)]
    random.Random(1).shuffle(langs)
    rows = [(k, lang, ODD[k % len(ODD)] if k % 3 else f"Text {k}", k % 5) for k, lang in enumerate(langs)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, hash int")
    found = {r.doc_id: r for r in manifest.manifest(
        df, "lang", "doc_id", manifest.digest("doc_id", "lang", "text"), "doc_id").withColumn("folded", manifest.fold("leaf")).collect()}

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {lang: plain_tree([sha(*map(field, r[:3])) for r in rows if r[1] == lang]) for lang in set(langs)}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = plain_tree([trees[lang][-1][0] for lang in order])
    assert len(found) == len(rows)
    for lang in order:
        for place, row in enumerate(r for r in rows if r[1] == lang):
            path = []
            for tree, at in ((trees[lang], place), (top, order.index(lang))):
                for level in tree[:-1]:
                    run = at // 8 * 8
                    path.append(("".join(level[run:at]), "".join(level[at + 1:run + 8])))
                    at //= 8
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (trees[lang][0][place], trees[lang][-1][0], top[-1][0])
            assert [tuple(step) for step in got.path] == path and got.folded == got.root
    assert manifest.manifest(df.limit(0), "lang", "doc_id", manifest.digest("text"), "doc_id").count() == 0


def plain_set(text, n=4):
    found = plain_words(text, "\x20\x09-\x0D")
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def test_similar_documents_equal_brute_force(spark):
    """Families of altered copies, with many pairs near the bound and heads that some members are unlike."""
    rng = random.Random(5)
    texts = list(ODD) + ["a b c", "A  b\nc", "a b c d", "word"]
    for seed, length in ((30, 12), (31, 60), (32, 300), (33, 90)):
        (base,) = sentences(seed, 1, length)
        for _ in range(40):
            copy = base.split()
            for _ in range(rng.randrange(1 + length // 40 + 1)):
                copy[rng.randrange(length)] = f"new{rng.randrange(50)}"
            texts.append(" ".join(copy))
        texts += [base, base.upper().replace(" ", "\n")]
    sets = [plain_set(t) for t in texts]
    group = list(range(len(texts)))
    links = 0
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            links += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = set_join.similar_documents(docs(spark, texts).repartition(5)).collect()
    assert links > 500 and {r.doc_id: (r.size, r.component_id) for r in found} == {
        k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert set_join.similar_documents(docs(spark, []).limit(0)).count() == 0


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(6)
    for size in [*range(1, 60), 150, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
            most = 15 * size // 100  # as many as may be missing
            for b in (a[:size - most], np.unique(np.r_[a[most // 2:], rng.integers(0, 1 << 63, most // 3, np.uint64)])):
                if set_join.similar_enough(a, b, 85) and len(np.setxor1d(a, b)):
                    assert np.isin(set_join.signatures(a, 85), set_join.signatures(b, 85)).any()


def test_signatures_are_few_and_not_of_boilerplate(spark):
    """Each text is invented and ends with the same invented notice, a third of its words."""
    *own, notice = sentences(35, 41, 60)
    texts = [f"{text} {' '.join(notice.split()[:30])}" for text in own]
    ranks = set_join.frequent(docs(spark, texts).coalesce(1), 4)
    sent = Counter()
    for _, features in set_join.word_sets((t.encode() for t in texts), 4):
        found = set_join.signatures(features, 85, ranks)
        assert len(found) <= 0.15 * len(features) + 1
        sent.update(found.tolist())
    assert len(ranks.features) >= 27 and max(sent.values()) == 1


def test_rows_of_one_document_count_together(spark):
    first, second = sentences(34, 2, 50)
    rows = [(5, first), (5, second), (3, first), (9, second), (None, first), (7, None), (7, None)]
    found = set_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (3, 3), (5, 3), (5, 3), (7, 7), (7, 7), (9, 3)]
