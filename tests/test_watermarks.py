"""Every row moves the watermark, and sinks show every row.  The feeds are made up for the tests."""

import subprocess
import sys
from pathlib import Path

from rill import schemas
from rill.operators import parse_edit_feed
from rill.session import run_dir
from rill.sinks.batch import read_text_folder, write_console, write_text
from rill.sources.streams import stream_folder
from rill.streaming import jobs
from tests.helpers import BASE_MS, lines, log_line, ts


def test_edit_without_a_user_closes_earlier_windows(spark):
    paths = jobs.RunPaths(run_dir(spark, "skipped-edit-test"))
    rows = [(k, ts(ms), "#en.wiki", "T", "d", user, 5, None, False, False, False, False, False, False)
            for k, (ms, user) in enumerate([(0, "u"), (60_000, None)])]
    spark.createDataFrame(rows, schemas.EDIT).write.parquet(paths.out("landing"))
    edits = stream_folder(spark, paths.out("landing"), schemas.EDIT)
    found = read_text_folder(spark, jobs.edit_volume_queries(spark, edits, paths, console=False))
    assert [r.value for r in found.collect()] == ["(u,5)"]


def test_reject_closes_earlier_windows_of_the_monitor(spark):
    for last, outputs in ((60_000, {"counts", "counts_pairwise"}), (1, set())):
        paths = jobs.RunPaths(run_dir(spark, "late-reject-test"))
        lines(spark, [(1, 0, log_line()), (2, last, None)]).write.parquet(paths.out("landing"))
        jobs.monitor_queries(spark, stream_folder(spark, paths.out("landing"), schemas.LINE), paths)
        assert {r.output for r in jobs.monitor_outputs(spark, paths).collect()} == outputs


def test_console_prints_every_row_where_it_lies():
    """In a session of its own, whose tasks print to a stream that can be read."""
    job = """
from rill.session import build_session
from rill.sinks.batch import write_console
write_console(build_session("local[2]").range(50).selectExpr("concat('row ', id)", "id % 2"))
"""
    done = subprocess.run([sys.executable, "-c", job], capture_output=True, text=True, timeout=300,
                          cwd=Path(__file__).resolve().parent.parent)
    shown = [line for line in (done.stdout + done.stderr).splitlines() if line.startswith("row")]
    assert sorted(shown) == sorted(f"row {k}\t{k % 2}" for k in range(50)), done.stderr[-2000:]


def test_message_with_an_impossible_time_is_rejected(spark):
    feed = lines(spark, [(k, 0, f'{{"ts": {t}, "user": "u", "byte_diff": 1}}') for k, t in
                         enumerate([BASE_MS, BASE_MS * 1_000_000, -(2**63)])])
    found = {r.seq: r.parse_status for r in parse_edit_feed(feed).collect()}
    assert found == {0: "ok", 1: "reject", 2: "reject"}


def test_carriage_return_stays_within_a_line(spark):
    path = write_text(spark.createDataFrame([("(a\rb,1)",)], "value string"), f"{run_dir(spark, 'cr-test')}/text")
    assert [r.value for r in read_text_folder(spark, path).collect()] == ["(a\rb,1)"]
