"""Licence notices in texts: a trained paragraph classifier, confirmed against known notices.

A multinomial logistic regression on sparse word 1- and 2-grams names the
licence family of a paragraph or calls it ``unknown``; a named family is
reported only if the paragraph holds most of one of that family's notices.
A notice may be wrapped: a paragraph is one line or several in a row.

The corpus is worked through with DataFrame expressions alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Known notices by licence family.  The unknown ones speak of licences without granting any.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    "mit": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "bsd": ("Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License, version 3.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",),
    UNKNOWN: ("Applicants need a valid driving licence and a copy of the work permit.",
              "The library is open to the public and free of charge.",
              "Version 3 of the file is subject to change.", "The general terms of the work are published by the author."),
}
# A third of the fitting rows may come from the corpus itself, as examples of the unknown.
CORPUS_ROWS = 2_000
MENTIONS = "(?i)licen[cs]|copyright|permission|creative commons|gnu |redistribut"
CONFIRMED = 0.7
STEPS = 300


def _words(text: str) -> str:
    """SQL for the lower-case words of ``text``."""
    return f"array_remove(split(lower({text}), '[^a-z0-9]+'), '')"


def _grams(text: str) -> str:
    """SQL for the 1- and 2-grams of ``text``, which is split into words only once."""
    return (f"transform(array({_words(text)}), words -> concat(words, transform("
            "slice(words, 1, greatest(size(words) - 1, 0)), (word, k) -> concat(word, ' ', words[k + 1]))))[0]")


def _array(grams: Iterable[str]) -> str:
    """SQL for an array of n-grams."""
    return "array(" + ", ".join(f"'{gram}'" for gram in sorted(grams)) + ")"


def grams(text: str) -> set[str]:
    """The distinct 1- and 2-grams of one text."""
    words = re.findall("[a-z0-9]+", text.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _examples(corpus: list[str]) -> list[tuple[str, set[str]]]:
    """Fitting rows: each notice whole, cut short at either end and within corpus text, and the corpus rows."""
    rows = []
    for family, notices in NOTICES.items():
        for n, notice in enumerate(notices):
            words = notice.split()
            around = corpus[n % len(corpus)] if corpus else ""
            rows += [(family, grams(text)) for text in (
                notice, f"{around} {notice}", f"{notice} {around}", " ".join(words[1:]),
                " ".join(words[:max(3, len(words) * 4 // 5)]))]
    return rows + [(UNKNOWN, grams(text)) for text in corpus]


def fit(corpus: list[str]) -> tuple[list[str], dict[str, list[float]], list[float]]:
    """Families, weights of each n-gram per family, and constants.

    Only n-grams of the notices carry weight, and of those none that the
    corpus uses in over 1 % of its paragraphs.  The scores are divided by the
    temperature that makes left-out rows likeliest, so that a probability
    means what it says and an unclear paragraph stays unknown.
    """
    families = list(NOTICES)
    rows = _examples(corpus)
    used: dict[str, int] = {}
    for text in corpus:
        for gram in grams(text):
            used[gram] = used.get(gram, 0) + 1
    known = sorted({g for notices in NOTICES.values() for notice in notices for g in grams(notice)
                    if used.get(g, 0) <= len(corpus) / 100})
    place = {gram: k for k, gram in enumerate(known)}
    x = np.zeros((len(rows), len(known) + 1))
    x[:, -1] = 1
    for row, (_, found) in zip(x, rows):
        row[[place[g] for g in found if g in place]] = 1
    y = np.eye(len(families))[[families.index(family) for family, _ in rows]]
    balance = 1 / np.sqrt(y.sum(0))[y.argmax(1)]

    def train(x: np.ndarray, y: np.ndarray, balance: np.ndarray) -> np.ndarray:
        w, m, v = np.zeros((x.shape[1], len(families))), 0.0, 0.0
        for step in range(1, STEPS + 1):
            grad = x.T @ ((softmax(x @ w) - y) * balance[:, None]) / balance.sum() + 1e-4 * w
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
            w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        return w

    out = np.arange(len(rows)) % 5 == 1
    held = x[out] @ train(x[~out], y[~out], balance[~out])
    heats = np.linspace(0.5, 4, 15)
    loss = [-(np.log((softmax(held / t) * y[out]).sum(1) + 1e-9) * balance[out]).sum() for t in heats]
    w = train(x, y, balance) / heats[int(np.argmin(loss))]
    return families, {gram: w[k].tolist() for gram, k in place.items()}, w[-1].tolist()


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _without_rivals(found: DataFrame, beaten: str, reach: int) -> DataFrame:
    """``found`` without the paragraphs ``p`` for which ``beaten`` holds with another one ``o`` of the same text nearby."""
    near = Window.partitionBy("row").orderBy("paragraph").rangeBetween(-reach, reach)
    return (found.withColumn("p", F.struct("paragraph", (F.col("paragraph") + F.col("lines")).alias("end"), "lines",
                                           "family", "similarity"))
            .withColumn("others", F.collect_list("p").over(near))
            .where(f"NOT exists(others, o -> {beaten})").drop("p", "others"))


def licence_notices(documents: DataFrame) -> DataFrame:
    """Licence notices of ``doc_id``, ``text``, one row per paragraph that holds one.

    A paragraph is a line, or as many lines in a row as a wrapped notice takes;
    lines without words, such as bare comment marks, end it.  Columns:
    ``doc_id``, ``paragraph`` (number of its first line, from 0), ``family``,
    ``probability``, and ``similarity``, the share of the best matching
    notice's n-grams found in the paragraph.  Null and empty texts have none.
    """
    spark = documents.sparkSession
    plain = documents.select(F.explode(F.split("text", "\n")).alias("line")).where(~F.col("line").rlike(MENTIONS))
    families, weights, constants = fit([r.line for r in plain.limit(CORPUS_ROWS).collect()])
    notices = [(family, sorted(grams(n) & weights.keys())) for family, texts in NOTICES.items() if family != UNKNOWN
               for n in texts]
    longest = max(len(re.findall("[a-z0-9]+", n.lower())) for texts in NOTICES.values() for n in texts)

    known_grams = _array({g for _, notice in notices for g in notice})
    wanted = f"array({', '.join(_array(notice) for _, notice in notices)})"

    def holding(df: DataFrame, text: str) -> DataFrame:
        """The rows whose ``text`` holds most of any notice, wherever its parts stand."""
        return df.where(f"""exists(transform(array({_grams(text)}), found -> array_intersect(found, {known_grams})),
            held -> exists({wanted}, n -> size(array_intersect(held, n)) >= {CONFIRMED} * size(n)))""")

    # From each line on, as many lines as the longest notice has words; then each number of lines it takes to hold them.
    starts = (holding(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "text")
              .withColumn("all", F.split("text", "\n"))
              .select("row", "doc_id", F.posexplode(F.expr(
                  f"transform(all, (line, k) -> slice(all, k + 1, {longest}))")).alias("paragraph", "after")))
    lines = (holding(starts, "array_join(after, ' ')")
             .withColumn("sizes", F.expr(f"transform(after, line -> size({_words('line')}))"))
             .withColumn("lines", F.explode(F.expr("sequence(1, size(after))")))
             .where("NOT exists(slice(sizes, 1, lines), n -> n = 0)")
             .where(f"aggregate(slice(sizes, 1, lines - 1), 0, (a, n) -> a + n) < {longest}")
             .withColumn("grams", F.expr(_grams("array_join(slice(after, 1, lines), ' ')"))))
    place = ["row", "doc_id", "paragraph", "lines"]
    known = F.broadcast(spark.createDataFrame(list(weights.items()), "gram string, weights array<double>"))
    totals = [F.sum(F.col("weights")[k]).alias(f"w{k}") for k in range(len(families))]
    scored = (lines.select(*place, F.explode(F.array_distinct("grams")).alias("gram"))
              .join(known, "gram").groupBy(*place).agg(F.collect_set("gram").alias("grams"), *totals))
    scores = F.array(*(F.struct((F.col(f"w{k}") + F.lit(constants[k])).alias("score"), F.lit(family).alias("family"))
                       for k, family in enumerate(families)))
    named = (scored.select(*place, "grams", scores.alias("scores"))
             .withColumn("top", F.array_max("scores"))
             .select(*place, "grams", F.col("top.family").alias("family"),
                     F.expr("1 / aggregate(scores, 0D, (a, s) -> a + exp(s.score - top.score))").alias("probability"))
             .where(F.col("family") != UNKNOWN))
    found = (named.join(F.broadcast(spark.createDataFrame(notices, "family string, notice array<string>")), "family")
             .withColumn("similarity", F.size(F.array_intersect("grams", "notice")) / F.size("notice"))
             .groupBy(*place, "family", "probability").agg(F.max("similarity").alias("similarity"))
             .where(F.col("similarity") >= CONFIRMED))
    # Lines that add nothing to a notice are left off; then the fullest of overlapping paragraphs stands for a notice.
    within = "{0}.paragraph >= {1}.paragraph AND {0}.end <= {1}.end AND {0}.lines < {1}.lines"
    tight = _without_rivals(found, f"{within.format('o', 'p')} AND o.similarity >= p.similarity", longest)
    full = _without_rivals(tight, f"""o.paragraph < p.end AND p.paragraph < o.end
        AND (o.family = p.family OR {within.format('p', 'o')})
        AND (o.similarity > p.similarity OR o.similarity = p.similarity AND o.paragraph < p.paragraph)""", longest)
    return full.select("doc_id", "paragraph", "family", "probability", "similarity")
