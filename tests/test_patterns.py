from rill.operators import alarms_json, counts_json, failure_alarms, parse_tokens, sequence_matches, totals_text
from tests.helpers import BASE_MS, lines, ts

WINDOWS = {0: (1, 2), 1: (3, 0), 2: (0, 2), 3: (0, 1), 4: (1, 1), 9: (0, 4), 11: (0, 1)}


def window_counts(spark, windows=WINDOWS, package="p"):
    rows = [(package, ts(i * 10000), ts(i * 10000 + 10000), BASE_MS + i * 10000 + 5, s, f)
            for i, (s, f) in windows.items()]
    return spark.createDataFrame(rows, "package string, window_start timestamp, window_end timestamp, "
                                       "time_ms long, success long, failure long")


def pairs(df):
    return sorted(((int(r.first_window_start.timestamp() * 1000) - BASE_MS) // 10000,
                   (int(r.second_window_start.timestamp() * 1000) - BASE_MS) // 10000,
                   round(r.failure_rate, 6), r.failure_rate_int) for r in df.collect())


def test_relaxed_and_strict_alarms(spark):
    counts = window_counts(spark)
    assert pairs(failure_alarms(counts, "relaxed")) == [(0, 2, 0.8, 0), (2, 3, 1.0, 1), (3, 9, 1.0, 1),
                                                         (9, 11, 1.0, 1)]
    assert pairs(failure_alarms(counts, "strict")) == [(2, 3, 1.0, 1), (9, 11, 1.0, 1)]


def test_strict_is_subset_of_relaxed_and_sentinels_never_alarm(spark):
    counts = window_counts(spark).unionByName(window_counts(spark, {0: (0, 0), 1: (0, 0)}, "Illegal_MSG"))
    relaxed = set(pairs(failure_alarms(counts, "relaxed")))
    strict = set(pairs(failure_alarms(counts, "strict")))
    assert strict <= relaxed
    assert failure_alarms(counts).where("package = 'Illegal_MSG'").count() == 0


def test_exports(spark):
    counts = window_counts(spark, {0: (1, 2)})
    assert counts_json(counts).collect()[0].value == \
        '{"time":%d,"package":"p","success":1,"failure":2}' % (BASE_MS + 5)
    alarms = failure_alarms(window_counts(spark, {0: (1, 2), 2: (0, 2)}))
    assert alarms_json(alarms).collect()[0].value == '{"time":%d,"package":"p","failureRate":0}' % (BASE_MS + 5)
    totals = spark.createDataFrame([("u,1 é", 70)], "user string, byte_diff long")
    assert totals_text(totals).collect()[0].value == "(u,1 é,70)"


def matches(spark, values, partitions=None):
    df = parse_tokens(lines(spark, [(i, i * 10, v) for i, v in enumerate(values)]))
    return [r.result for r in sequence_matches(df, partitions=partitions).orderBy("first_seq").collect()]


def test_sequence_cases(spark):
    # Made-up token lines for the test; "oops" and "a x" are deliberately malformed.
    assert matches(spark, ["a 1", "b 2"]) == ["a1b2"]
    assert matches(spark, ["a 3", "a 4", "b 5"]) == ["a4b5"]
    assert matches(spark, ["a 1", "b 2", "b 3"]) == ["a1b2"]
    assert matches(spark, ["a 6", "c 0", "b 7"]) == []
    assert matches(spark, ["a 8", "oops", "b 9"]) == []
    assert matches(spark, ["a 1", "a x", "b 2"]) == []
    assert matches(spark, ["a 007", "b -1"]) == ["a7b-1"]
    assert matches(spark, ["A 1", "b 2"]) == []


def test_sequence_independent_of_partitioning(spark):
    values = ["a 1", "b 2", "a 3", "b 4", "c 5", "a 6", "b 7", "a 8", None, "b 9", "a 10", "b 11"] * 7
    expected = matches(spark, values, partitions=1)
    for parts in (2, 5, 13, 40):
        assert matches(spark, values, partitions=parts) == expected


def test_outages_merge_consecutive_failing_windows(spark):
    from rill.operators.patterns import outages
    got = sorted(((int(r.outage_start.timestamp() * 1000) - BASE_MS) // 10000,
                  (int(r.outage_end.timestamp() * 1000) - BASE_MS) // 10000, r.windows, r.successes, r.failures)
                 for r in outages(window_counts(spark)).collect())
    # Windows 0 | 2, 3 | 9, 11: healthy windows 1 and 4 split runs; empty windows 5-8 and 10 do not.
    assert got == [(0, 1, 1, 1, 2), (2, 4, 2, 0, 3), (9, 12, 2, 0, 5)]
