"""Document quality from trusted positives and unlabelled web text.

Only good documents are known; the rest of the corpus holds good and bad ones
alike.  The classifier minimises the non-negative positive-unlabelled risk
(Kiryo et al., 2017) with an estimate of the share of good documents.

It looks at how a text is written, not at its words: how often each kind of
character follows each other kind, and how much the text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.llm.tables import stored, texts, thrifty

KINDS = 8
WIDTH = KINDS * KINDS + 2
# At most about this many documents of either group fit the model; everything else uses all documents.
FIT_ROWS = 20_000
STEPS, RATE = 600, 0.05


def _byte_kinds() -> np.ndarray:
    """Kind of each UTF-8 byte: lower, upper, digit, space, line end, sentence mark, other symbol, beyond ASCII."""
    kinds = np.full(256, 6, np.uint8)
    for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                    b" \t", b"\r\n", b".,;:'\"()-?")):
        kinds[list(members)] = kind
    kinds[128:] = 7
    return kinds


BYTE_KINDS = _byte_kinds()


def describe(text: str) -> np.ndarray:
    """The features of one text: the shares of kind pairs and of repeated neighbours, and how few its words are."""
    kinds = BYTE_KINDS[np.frombuffer(text.encode(), np.uint8)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / max(1, len(kinds) - 1)
    words = text.split()
    again = sum(map(str.__eq__, words, words[1:])) / max(1, len(words) - 1)
    # Short of words for their number: Heaps' law expects distinct words to grow by about the square root.
    few = min(1.0, len(words) ** 0.5 / max(1, len(set(words))))
    return np.array([*pairs, again, few if len(words) > 20 else 0.0], np.float32)


def features(text: Column | str) -> Column:
    """:func:`describe` of every whole text, as ``array<float>``; null is the empty text."""

    @F.arrow_udf("array<float>")
    @thrifty
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.concatenate([describe(text) for text in texts(batch)] or [np.empty(0, np.float32)])
            yield pa.ListArray.from_arrays(np.arange(0, len(rows) + 1, WIDTH, dtype=np.int32), pa.array(rows))

    return described(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, floor: bool) -> np.ndarray:
    """Weights that minimise the risk of a linear logistic classifier, by Adam on whole batches.

    With ``floor``, the risk on negatives (unlabelled less the positives' part)
    is held at zero or more: where it falls below, the step raises it again.
    Without it, the two groups are simply told apart.
    """
    w, m, v = np.zeros(positive.shape[1]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, u = sigmoid(positive @ w), sigmoid(unlabelled @ w)
        up = -(1 - p) @ positive / len(p)
        if floor:
            risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
            down = u @ unlabelled / len(u) - prior * (p @ positive) / len(p)
            grad = prior * up + down if risk >= 0 else -down
        else:
            grad = up + u @ unlabelled / len(u)
        grad = grad + 1e-4 * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled: the purest top of their scores (Garg et al., 2021).

    Both groups are scored by a classifier that tells them apart.  Above a
    threshold that only positives pass, the share of unlabelled rows is the
    prior times the share of positives; the smallest such ratio, with an
    allowance for small counts, is the estimate.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    top_p = np.array([(positive >= c).mean() for c in cuts])
    top_u = np.array([(unlabelled >= c).mean() for c in cuts])
    slack = np.sqrt(np.log(100) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((top_u + slack) / top_p)
    return float(np.clip(top_u[best] / top_p[best], 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights (the last one constant) of the classifier."""
    # The floor keeps a single rare sign, such as that of a mail address, from deciding about a text.
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    p, u = (np.c_[(x - centre) / scale, np.ones(len(x))] for x in (positive, unlabelled))
    apart = _fit(p, u, 0.5, floor=False)
    return centre, scale, _fit(p, u, class_prior(p @ apart, u @ apart), floor=True)


def quality_scores(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document in ``doc_id``, ``text``.

    ``trusted`` lists the ``doc_id`` of documents known to be good.  Without
    any the score is 0.5 everywhere.  Empty and null texts are scored like
    others; rows with a null or repeated ``doc_id`` are each scored.
    """
    described = stored(documents.select("doc_id", features("text").alias("features")), "quality-features")

    def sample(rows: DataFrame) -> np.ndarray:
        n = rows.count()
        if n > FIT_ROWS:  # chosen by hash, so a rerun fits the same rows
            rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(n)) < FIT_ROWS)
        found = rows.select("features").toArrow()["features"].combine_chunks()
        return found.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, WIDTH)

    positive = sample(described.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi"))
    if not len(positive):
        return described.select("doc_id", F.lit(0.5).alias("score"))
    centre, scale, weights = fit(positive, sample(described))
    slope = weights[:-1] / scale
    constant = float(weights[-1] - slope @ centre)
    factors = F.array(*(F.lit(float(x)) for x in slope))
    total = F.aggregate(F.zip_with("features", factors, lambda x, w: x * w), F.lit(constant), lambda a, x: a + x)
    return described.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
