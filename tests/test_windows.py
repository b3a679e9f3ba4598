import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rill.operators import outcome_counts, parse_access_log
from rill.operators.windows import edit_totals, pairwise_fold_reference
from tests.helpers import BASE_MS, lines, log_line, ts


def counts(spark, rows, policy, size="10 seconds", partitions=None):
    df = lines(spark, [(seq, ms, log_line(status=str(st_))) for seq, ms, st_ in rows])
    out = outcome_counts(parse_access_log(df), size, policy, partitions=partitions)
    return sorted((int(r.window_start.timestamp() * 1000) - BASE_MS, r.time_ms - BASE_MS, r.success, r.failure)
                  for r in out.collect())


ROWS = [(1, 1000, 200), (2, 2000, 404), (3, 9000, 404), (4, 10000, 200)]


def test_first_pairwise_and_mean_times(spark):
    assert counts(spark, ROWS, "first") == [(0, 1000, 1, 2), (10000, 10000, 1, 0)]
    assert counts(spark, ROWS, "pairwise") == [(0, 5250, 1, 2), (10000, 10000, 1, 0)]
    assert counts(spark, ROWS, "mean") == [(0, 4000, 1, 2), (10000, 10000, 1, 0)]


def test_order_is_by_seq_not_by_time(spark):
    # Late row: arrives (seq 2) after a later time.
    rows = [(1, 9000, 200), (2, 1000, 404), (3, 5000, 404)]
    assert counts(spark, rows, "first")[0][1] == 9000
    assert counts(spark, rows, "pairwise")[0][1] == pairwise_fold_reference([9000, 1000, 5000])


def test_sentinels_counted_rejects_not(spark):
    df = lines(spark, [(1, 0, "junk"), (2, 100, log_line(target="/")), (3, 200, log_line())])
    got = {(r.package, r.success, r.failure) for r in outcome_counts(parse_access_log(df)).collect()}
    assert got == {("Illegal_MSG", 0, 0), ("app-1.0.apk", 1, 0)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9999), st.sampled_from([200, 404])), min_size=1, max_size=120),
       st.integers(1, 9))
def test_pairwise_fold_matches_step_by_step(spark, events, partitions):
    rows = [(i, ms, status) for i, (ms, status) in enumerate(events)]
    got = counts(spark, rows, "pairwise", partitions=partitions)
    expected_time = pairwise_fold_reference([BASE_MS + ms for ms, _ in events]) - BASE_MS
    assert got == [(0, expected_time, sum(s == 200 for _, s in events), sum(s != 200 for _, s in events))]


def test_pairwise_fold_long_hot_window_split_over_many_tasks(spark):
    rng = random.Random(7)
    times = [rng.randrange(3_600_000) for _ in range(3000)]
    rows = [(i, ms, 200) for i, ms in enumerate(times)] + [(i + 5000, ms, 200) for i, ms in enumerate(times[:50])]
    expected = pairwise_fold_reference([BASE_MS + ms for _, ms, _ in rows]) - BASE_MS
    for parts in (1, 7, 32):
        assert counts(spark, rows, "pairwise", size="1 hour", partitions=parts)[0][1] == expected


def test_edit_totals_example(spark):
    df = spark.createDataFrame([(ts(0), "u1", 100), (ts(1000), "u2", 5), (ts(2999), "u1", -30), (ts(3000), "u1", -7),
                                (ts(10), None, 5), (ts(20), "u1", None), (ts(30), "U1", 1)],
                               "ts timestamp, user string, byte_diff int")
    got = sorted((r.user, int(r.window_start.timestamp() * 1000) - BASE_MS, r.byte_diff)
                 for r in edit_totals(df, "3 seconds").collect())
    assert got == [("U1", 0, 1), ("u1", 0, 70), ("u1", 3000, -7), ("u2", 0, 5)]


def test_pairwise_fold_across_many_seq_chunks(spark):
    from rill.operators.windows import SEQ_CHUNK_BITS
    rng = random.Random(11)
    # Arrival numbers far apart, so one window spans many seq chunks and tasks.
    rows = [((i << (SEQ_CHUNK_BITS - 2)) + rng.randrange(100), rng.randrange(10_000), rng.choice([200, 404]))
            for i in range(400)]
    expected = pairwise_fold_reference([BASE_MS + ms for _, ms, _ in sorted(rows)]) - BASE_MS
    for parts in (1, 3, 16):
        got = counts(spark, rows, "pairwise", partitions=parts)
        assert got[0][1] == expected
        assert got[0][2:] == (sum(s == 200 for *_, s in rows), sum(s != 200 for *_, s in rows))


def test_editor_activity(spark):
    from rill.operators.windows import editor_activity
    rows = [(ts(0), "u1", 50, False), (ts(1000), "u1", -50, False), (ts(2000), "u1", None, False),
            (ts(3000), "bot", 3, True), (ts(4000), "bot", -2, True), (ts(5000), None, 9, False)]
    df = spark.createDataFrame(rows, "ts timestamp, user string, byte_diff int, is_bot boolean")
    got = {r.user: (r.edits, r.bot_edits, r.net_bytes, r.bytes_added, r.bytes_removed, r.largest_change)
           for r in editor_activity(df).collect()}
    assert got == {"u1": (3, 0, 0, 50, 50, -50), "bot": (2, 2, 1, 3, 2, 3)}
