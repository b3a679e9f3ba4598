"""Toxicity of texts whose words may be disguised.

Look-alike signs (``1d10t``), separators (``i.d.i.o.t``, ``i d i o t``) and
stretched letters (``idiooot``) are a noisy channel: each written sign may
stand for several letters or for none.  The signs of a word form a lattice,
and a Viterbi search picks the reading that is likeliest under a character
trigram model counted over the whole corpus.  A logistic regression on the
beginnings of the restored words then scores the document.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.tables import stored, texts

# Letters that a sign is used for; a sign not listed here only separates letters.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
LOOKALIKE_COST, DROP_COST, REPEAT_COST = 1.0, 5.0, 0.5
SYMBOLS = 27  # a to z, and 0 for everything else
PLAIN_EDGE = "\"#%&'*,-./:;<=>?[]\\^_`{}~)»«„“”’…"
SYMBOL_RUN = re.compile(r"^([^\w\s])\1{2,}|([^\w\s])\2{2,}$|!+$")
STRETCHED = re.compile(r"(.)\1\1")
SPACED = re.compile(r" \S(?: \S){2,}(?= )")
PREFIXES = (4, 5, 8)
MEMO_WORDS = 300_000
# Bounds of what the driver fits: documents of each label, and word beginnings.
FIT_ROWS, FIT_FEATURES = 10_000, 4_000


def _letters() -> np.ndarray:
    """Model symbol of each Latin-1 character: accented letters count as their base letter."""
    base = [unicodedata.normalize("NFD", chr(c).lower())[0] for c in range(256)]
    return np.array([ord(c) - 96 if "a" <= c <= "z" else 19 if c == "ß" else 0 for c in base], np.int64)


LETTERS = _letters()


def symbols(text: str) -> np.ndarray:
    return LETTERS[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def count_letters(documents: DataFrame) -> np.ndarray:
    """How often each trigram of symbols occurs in all of ``text``, as a cube of counts.

    Each task sums its own rows first; the result has at most 27 cubed rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            s = symbols("  ".join(texts(batch.column(0))))
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"gram": pa.array(seen), "n": pa.array(total[seen])})

    rows = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect()
    cube = np.zeros(SYMBOLS**3)
    for gram, n in rows:
        cube[gram] = n
    return cube.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def letter_costs(cube: np.ndarray) -> list:
    """Cost (negative log-probability) of each symbol after two others, smoothed by the shorter context."""
    pair = cube.sum(0)
    after_one = (pair + 0.5) / (pair.sum(1, keepdims=True) + 0.5 * SYMBOLS)
    after_two = (cube + 5 * after_one) / (cube.sum(2, keepdims=True) + 5)
    return (-np.log(after_two)).tolist()


def readings(sign: str, before: str) -> list[tuple[str, float]]:
    """What one written sign may stand for, with the channel's cost of each."""
    if sign.isalpha():
        return [(sign, 0.0), ("", REPEAT_COST)] if sign == before else [(sign, 0.0)]
    found = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(sign, "")]
    return [*found, ("", DROP_COST if found else 0.0)]


def decode(word: str, costs: list) -> str:
    """The likeliest reading of a disguised word: Viterbi over the last two letters."""
    paths = {(0, 0): (0.0, None)}  # best cost and reading (as a linked list) for each pair of last symbols
    before = ""
    for sign in word:
        reached: dict = {}
        for letter, price in readings(sign, before):
            symbol = int(LETTERS[ord(letter)]) if letter and ord(letter) < 256 else 0
            for (a, b), (cost, path) in paths.items():
                if letter:
                    key, total, longer = (b, symbol), cost + price + costs[a][b][symbol], (path, letter)
                else:
                    key, total, longer = (a, b), cost + price, path
                if key not in reached or total < reached[key][0]:
                    reached[key] = total, longer
        paths, before = reached, sign
    path = min((cost + costs[a][b][0], k) for k, ((a, b), (cost, _)) in enumerate(paths.items()))[1]
    step, letters = list(paths.values())[path][1], []
    while step:
        step, letter = step
        letters.append(letter)
    return "".join(reversed(letters))


def restore(token: str, costs: list) -> str:
    """One lower-case token as a plain word; only tokens that may be disguised are decoded."""
    word = SYMBOL_RUN.sub("", token.strip(PLAIN_EDGE)).strip(PLAIN_EDGE)
    if word.isalpha() and not STRETCHED.search(word):
        return word
    return decode(word, costs) if any(map(str.isalpha, word)) else ""


class Beginnings(dict):
    """Token -> beginnings of its restored word, kept for reuse up to a bound."""

    def __init__(self, costs: list, known: dict | None = None):
        super().__init__()
        self.costs, self.known = costs, known

    def __missing__(self, token: str) -> tuple:
        if len(self) >= MEMO_WORDS:
            self.clear()
        word = restore(token, self.costs)
        found = {word[:n] for n in PREFIXES if word}
        self[token] = found = tuple(found if self.known is None else (self.known[f] for f in found if f in self.known))
        return found

    def of(self, text: str) -> set:
        """The distinct beginnings in a text, letters spelled out with spaces between them joined as well."""
        text = text.lower()
        tokens = set(text.split())
        tokens.update(run.replace(" ", "") for run in SPACED.findall(f" {text} "))
        return {f for token in tokens for f in self[token]}


def _fit(rows: list[tuple[int, list[int]]], weights: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows of (label, features present), each row with its weight."""
    y = np.array([label for label, _ in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    col = np.array([f for _, found in rows for f in found], np.int64)
    w, m, v = np.zeros(width + 1), 0.0, 0.0
    for step in range(1, 401):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[col], len(y)) + w[-1], -30, 30)))
        error = (p - y) * weights / weights.sum()
        grad = np.append(np.bincount(col, error[row], width) + 1e-5 * w[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return w[:-1], float(w[-1])


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every document in ``doc_id``, ``text``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are
    left out.  Without examples of both labels every score is their share.
    Empty and null texts hold no words and get the score of such texts; rows
    with a null or repeated ``doc_id`` are each scored.
    """
    spark = documents.sparkSession
    costs = letter_costs(count_letters(documents))
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = dict.fromkeys((0, 1), 0) | dict(known.groupBy("toxic").count().collect())
    if not (total[0] and total[1]):
        return documents.select("doc_id", F.lit(float(total[1] > 0)).alias("score"))
    # At most about FIT_ROWS of each label, chosen by hash; so few rows can be broadcast.
    chosen = known.where(" OR ".join(
        f"toxic = {k} AND pmod(xxhash64(doc_id, 'fit'), {max(n, 1)}) < {FIT_ROWS}" for k, n in total.items()))
    shared = spark.sparkContext.broadcast(costs)

    @F.arrow_udf("array<string>")
    def beginnings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Beginnings(shared.value)
        for batch in batches:
            yield pa.array([sorted(memo.of(text)) for text in texts(batch)], pa.list_(pa.string()))

    examples = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .select("toxic", beginnings("text").alias("found")), "toxicity-examples")
    seen = {k: max(1, n) for k, n in examples.groupBy("toxic").count().collect()}
    share = [f"(n{k} + 0.5) / {seen.get(k, 1) + 1}" for k in (0, 1)]
    telling = (examples.select("toxic", F.explode("found").alias("word")).groupBy("word")
               .agg(F.sum(1 - F.col("toxic")).alias("n0"), F.sum("toxic").alias("n1"))
               .where(f"n1 >= 3 AND {share[1]} > 3 * {share[0]}")
               .orderBy(F.expr(f"n1 * ln(({share[1]}) / ({share[0]}))").desc(), "word").limit(FIT_FEATURES))
    place = {r.word: k for k, r in enumerate(telling.select("word").collect())}
    kept = F.array_intersect("found", F.array(*map(F.lit, place)) if place else F.array().cast("array<string>"))
    rows = [(r.toxic, [place[f] for f in r.kept]) for r in examples.select("toxic", kept.alias("kept")).collect()]
    weights = np.array([total[label] / seen[label] for label, _ in rows])
    weight, constant = _fit(rows, weights, len(place))
    model = spark.sparkContext.broadcast((costs, {f: (k, float(weight[k])) for f, k in place.items()}))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memo = Beginnings(*model.value)
        for batch in batches:
            sums = [constant + math.fsum(w for _, w in memo.of(text)) for text in texts(batch)]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return documents.select("doc_id", score("text").alias("score"))
