"""Physical plans: no row-at-a-time Python, pruned scans, no job funnelled through one task."""

import os

import pytest

from rill.plans import downloads, edits, tokens


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    (downloads, "access_log_parse"), (downloads, "download_counts_first"), (downloads, "download_counts_pairwise"),
    (downloads, "download_counts_log_time"), (downloads, "download_rollup_sql"), (downloads, "failure_alarms_relaxed"),
    (downloads, "failure_alarms_strict"), (downloads, "package_outages"), (downloads, "access_log_quality"),
    (tokens, "token_parse"), (tokens, "sequence_a_then_b"), (edits, "edit_bytes_per_user"),
]


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_no_row_at_a_time_python(spark, data_root, module, name):
    text = plan(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["download_counts_first", "download_counts_pairwise", "failure_alarms_relaxed",
                                  "download_rollup_sql", "package_outages"])
def test_counts_and_alarms_never_use_a_single_partition(spark, data_root, name):
    text = plan(getattr(downloads, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(edits.edit_bytes_per_user(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("summary" not in line and "title" not in line for line in scans)


def test_sequence_reads_and_parses_the_feed_once(spark, data_root):
    text = plan(tokens.sequence_a_then_b(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("FileScan") == 1 and "InPandas" not in text


def test_pairwise_time_stays_out_of_python(spark, data_root):
    text = plan(downloads.download_counts_pairwise(spark, os.path.join(data_root, "sf0.001")))
    assert "InPandas" not in text and "InArrow" not in text
