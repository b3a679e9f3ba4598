"""Stopping and restarting the streaming jobs from their checkpoints loses and repeats nothing."""

from collections import Counter

from rill import schemas
from rill.session import run_dir
from rill.sources.streams import stream_folder
from rill.streaming import jobs
from tests.helpers import BASE_MS, lines, log_line, ts

# Made-up feed: one package failing in windows 0, 1 and 3 (10-second windows),
# a sentinel line and a reject, in arrival order with ascending times, so
# no row is late whichever slice it arrives in.
FEED = [
    (1, 1000, log_line(status="404", target="/apk/p.apk")),
    (2, 2000, log_line(status="500", target="/apk/p.apk")),
    (3, 3000, "junk"),
    (4, 11000, log_line(status="404", target="/apk/p.apk")),
    (5, 12000, log_line(status="200", target="/apk/q.apk")),
    (6, 21000, log_line(status="200", target="/apk/p.apk")),
    (7, 22000, log_line(status="-", target="/apk/p.apk")),
    (8, 31000, log_line(status="404", target="/apk/p.apk")),
    (9, 52000, log_line(status="200", target="/apk/q.apk")),
]
SLICES = [FEED[:3], FEED[3:6], FEED[6:]]


def run_monitor(spark, slices, stop_between: bool):
    paths = jobs.RunPaths(run_dir(spark, "restart-test"))
    landing = paths.out("landing")
    for i, part in enumerate(slices):
        lines(spark, part).write.parquet(f"{landing}/slice={i}")
        if stop_between:
            jobs.monitor_queries(spark, stream_folder(spark, landing, schemas.LINE), paths)
    if not stop_between:
        jobs.monitor_queries(spark, stream_folder(spark, landing, schemas.LINE), paths)
    return Counter(tuple(r) for r in jobs.monitor_outputs(spark, paths).collect()), paths


def test_monitor_restart_equals_uninterrupted_run(spark):
    restarted, paths = run_monitor(spark, SLICES, stop_between=True)
    whole, _ = run_monitor(spark, [FEED], stop_between=False)
    assert restarted == whole
    alarms = sorted(v for (o, v), n in restarted.items() if o == "alarms")
    # Windows 0-1 pair inside the first slices; 1-3 spans the second stop.
    assert alarms == sorted(['{"time":%d,"package":"p.apk","failureRate":1}' % (BASE_MS + 1500),
                             '{"time":%d,"package":"p.apk","failureRate":1}' % (BASE_MS + 11000)])
    assert all(n == 1 for n in restarted.values())
    quarantine = jobs.quarantine_from(spark, paths.out("parsed")).collect()
    assert [r.seq for r in quarantine] == [7]


def test_sequence_detector_restart_keeps_pairs_across_stops(spark):
    feed = [(1, 0, "a 1"), (2, 1000, "b 2"), (3, 5000, "a 3"), (4, 9000, "b 4"), (5, 12000, "a 5"),
            (6, 13000, "x"), (7, 14000, "b 6"), (8, 20000, "c 0")]
    paths = jobs.RunPaths(run_dir(spark, "detector-restart-test"))
    landing = paths.out("landing")
    # Stops fall between "a 3" and "b 4" and between "a 5" and the junk line.
    for i, part in enumerate([feed[:3], feed[3:5], feed[5:]]):
        lines(spark, part).write.parquet(f"{landing}/slice={i}")
        jobs.sequence_detector_queries(stream_folder(spark, landing, schemas.LINE), paths)
    assert sorted(r.value for r in jobs.sequence_labels(spark, paths).collect()) == ["a1b2", "a3b4"]


def test_edit_volume_restart_keeps_open_window_sums(spark):
    paths = jobs.RunPaths(run_dir(spark, "edit-restart-test"))
    landing = paths.out("landing")
    edits = [[(1, 0, "u1", 100), (2, 1000, "u2", 5)], [(3, 2999, "u1", -30), (4, 3000, "u1", -7)],
             [(5, 9000, "u3", 1)]]
    for i, part in enumerate(edits):
        rows = [(e, ts(ms), "#en.wiki", "T", "d", user, diff, None, False, False, False, False, False, False)
                for e, ms, user, diff in part]
        spark.createDataFrame(rows, schemas.EDIT).write.parquet(f"{landing}/slice={i}")
        jobs.edit_volume_queries(spark, stream_folder(spark, landing, schemas.EDIT), paths, console=False)
    got = sorted(r.value for r in spark.read.text(paths.out("totals")).collect())
    assert got == ["(u1,-7)", "(u1,70)", "(u2,5)"]
