"""Properties: counts are conserved, partitioning changes nothing, alarms follow failing windows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rill.operators import failure_alarms, outcome_counts, parse_access_log
from tests.helpers import BASE_MS, lines, log_line, ts


def feed(spark, rng, n):
    # Made-up lines for the test: a few packages, mixed statuses, some junk and rejects.
    rows = []
    for seq in range(n):
        kind = rng.random()
        if kind < 0.05:
            value = "junk"
        elif kind < 0.08:
            value = log_line(target="/")
        else:
            value = log_line(status=rng.choice(["200", "404", "500", "206"]), target=f"/apk/p{rng.randrange(4)}.apk")
        rows.append((seq, rng.randrange(120_000), value))
    return lines(spark, rows)


def test_counts_conserved_and_independent_of_partitioning(spark):
    rng = random.Random(9)
    df = parse_access_log(feed(spark, rng, 400))
    counted = df.where("parse_status = 'ok'").count()
    for policy in ("first", "mean", "pairwise"):
        results = []
        for parts in (1, 3, 8):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            out = outcome_counts(df, "10 seconds", policy)
            results.append(sorted(tuple(r) for r in out.collect()))
            assert sum(r.success + r.failure for r in out.collect()) == counted
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert results[0] == results[1] == results[2]


def window_counts(spark, windows):
    rows = [("p", ts(i * 10000), ts(i * 10000 + 10000), BASE_MS + i * 10000, s, f) for i, (s, f) in windows.items()]
    return spark.createDataFrame(rows, "package string, window_start timestamp, window_end timestamp, "
                                       "time_ms long, success long, failure long")


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.integers(0, 60), st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=25))
def test_n_failing_windows_give_n_minus_one_relaxed_alarms(spark, windows):
    counts = window_counts(spark, windows)
    failing = sum(1 for s, f in windows.values() if s < f)
    relaxed = failure_alarms(counts, "relaxed").collect()
    strict = failure_alarms(counts, "strict").collect()
    assert len(relaxed) == max(failing - 1, 0)
    assert {tuple(r) for r in strict} <= {tuple(r) for r in relaxed}
