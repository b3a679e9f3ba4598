"""Late lines get a table of their own, and what batches carry on takes a constant number of folders."""

import os

from rill import schemas
from rill.session import run_dir
from rill.sources.streams import stream_folder
from rill.streaming import late, sequence
from rill.streaming.carried import Carried
from tests.helpers import lines, log_line, ts


def held(folder):
    return os.listdir(f"{folder.removeprefix('file:')}/state")


def deliver(spark, batches):
    """Count made-up batches of lines, with a stop after each."""
    root = run_dir(spark, "late-test")
    for k, batch in enumerate(batches):
        lines(spark, batch).write.parquet(f"{root}/landing/slice={k}")
        late.start_counts(stream_folder(spark, f"{root}/landing", schemas.LINE), f"{root}/out", f"{root}/check").awaitTermination()
    return f"{root}/out"


def test_late_lines_are_kept_apart_and_open_windows_go_on(spark):
    p, q = log_line(target="/apk/p.apk"), log_line(status="404", target="/apk/q.apk")
    folder = deliver(spark, [
        [(1, 1000, p), (2, 12000, q)],  # 3.5 s are allowed, so the first window is still open
        [(3, 2000, p), (4, 13500, "junk")],  # closes the first window
        [(5, 3000, q), (6, 14000, q), (7, 4000, log_line(status="-")), (8, 40000, p)],
    ])
    found = {(r.package, r.window_start.timestamp() - ts(0).timestamp()): (r.success, r.failure)
             for r in late.window_counts(spark, folder).collect()}
    assert found == {("p.apk", 0): (2, 0), ("q.apk", 10): (0, 2), ("Illegal_MSG", 10): (0, 0)}
    # The reject was late as well, but is no download.
    assert [(r.seq, r.package, r.failure, r.value) for r in late.late_lines(spark, folder).collect()] == [(5, "q.apk", 1, q)]


def test_repeated_batch_counts_once_and_state_folders_stay_few(spark):
    folder = run_dir(spark, "late-folders")
    count = late.count_batches(folder, "10 seconds", "0 seconds")
    batches = [lines(spark, [(k, 10000 * k, log_line(target="/apk/p.apk"))]) for k in range(5)]
    seen = []
    for k, batch in enumerate(batches):
        count(batch, k)
        seen.append(len(held(folder)))
    late.count_batches(folder, "10 seconds", "0 seconds")(batches[4], 4)  # a new run repeats the last batch
    assert len(set(seen[1:])) == 1
    assert [r.success for r in late.window_counts(spark, folder).collect()] == [1] * 4


def test_detector_removes_only_what_its_own_run_carried(spark):
    folder = run_dir(spark, "detector-folders")
    events = [spark.createDataFrame([(ts(5000 * k), 0, k, None, k % 2 == 0, k % 2 == 1, k)], sequence.EVENT) for k in range(6)]
    for run in (range(3), range(3, 6)):  # stopped and started again
        work = sequence.match_batches(folder, ("a", "b"), "1 second", False)
        for k in run:
            work(events[k], k)
    assert sorted(r.result for r in sequence.detected(spark, folder).collect()) == ["a0b1", "a2b3"]
    left = {name.split("-")[1] for name in held(folder) if "-" in name}
    assert left == {"2", "5"}


def test_batch_that_died_before_it_was_listed_is_listed_on_return(spark):
    folder = run_dir(spark, "carried-test")
    state = Carried(folder, "x long", "n long")
    state._count = lambda *_: None  # the run ends here
    state.finish(0, "one", spark.range(3).toDF("x"), 7)
    again = Carried(folder, "x long", "n long")
    assert again.done(spark, 0)
    row, rows = again.before(spark, 1)
    assert (row.n, rows.count()) == (7, 3)
    assert spark.read.parquet(f"{folder}/counted").count() == 1
