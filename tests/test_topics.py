"""Records of a topic with several partitions keep their order."""

import itertools

from rill.session import run_dir
from rill.sources.streams import record_lines, stream_folder
from rill.streaming import jobs, topic_log
from tests.helpers import ts

RECORD = "partition int, offset long, timestamp timestamp, value binary"


def records(spark, rows):
    return spark.createDataFrame([(p, o, ts(ms), v and v.encode()) for p, o, ms, v in rows], RECORD)


def test_equal_times_keep_the_order_of_partition_and_offset(spark):
    """The offsets pass 4,194,304; in any other order some pairs would break or new ones form."""
    first = 4194302
    rows = [(p, first + k, 1000, f"{'ab'[k % 2]} {10 * p + k}") for p in (0, 1) for k in range(6)]
    paths = jobs.RunPaths(run_dir(spark, "topic-order"))
    records(spark, rows[::-1] + [(0, first + 9, 9000, "c 0")]).write.parquet(paths.out("landing"))
    jobs.sequence_detector_queries(record_lines(stream_folder(spark, paths.out("landing"), RECORD)), paths)
    assert sorted(r.value for r in jobs.sequence_labels(spark, paths).collect()) == [
        "a0b1", "a10b11", "a12b13", "a14b15", "a2b3", "a4b5"]


def test_log_has_one_order_however_records_come(spark):
    rows = [(p, 4194300 + k, 1000 * (k % 5), None if k == 3 else f"é {k}") for p in range(3) for k in range(12)]
    expected = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    for name, parts in (("ahead", [rows[12:24], rows[:12] + rows[24:]]), ("mixed", [rows[::2], rows[1::2]])):
        paths = jobs.RunPaths(run_dir(spark, f"topic-log-{name}"))
        for k, part in enumerate(parts):  # stopped and resumed between the parts
            records(spark, part).write.parquet(f"{paths.out('landing')}/part={k}")
            topic_log.keep_log(stream_folder(spark, paths.out("landing"), RECORD), paths.out("log"), paths.checkpoint("log"))
        found = topic_log.replay(spark, paths.out("log")).orderBy("position").collect()
        assert [r.position for r in found] == list(itertools.islice(itertools.count(1), len(rows)))
        assert [(r.partition, r.offset, r.value) for r in found] == [(p, o, v) for p, o, _, v in expected]
