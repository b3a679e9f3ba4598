"""Every job by name: the batch reports and the continuous jobs, each a function of ``(spark, root)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rill.plans import downloads, edits, tokens, traffic
from rill.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

BATCH_MODULES = (downloads, tokens, edits, traffic)


def registry() -> dict[str, Job]:
    """Job name -> function, for the command line."""
    names = {
        downloads: ["access_log_parse", "access_log_rejects", "access_log_quality", "access_log_time", "feed_lateness",
                    "download_counts_first", "download_counts_hourly", "download_counts_minute",
                    "download_counts_log_time", "download_counts_mean", "download_counts_pairwise",
                    "download_sums_table", "download_rollup_sql", "download_sums_csv", "rollup_csv", "counts_json",
                    "counts_json_pairwise", "failing_windows", "failure_alarms_relaxed", "failure_alarms_strict",
                    "failure_alarms_first_time", "failure_alarms_minute", "failure_alarms_log_time",
                    "failing_packages", "package_outages", "alarms_json", "alarms_json_true_rate",
                    "download_monitor_backfill"],
        tokens: ["token_parse", "token_rejects", "token_quality", "sequence_a_then_b", "sequence_labels_text",
                 "sequence_matches_hourly", "sequence_detector_backfill"],
        edits: ["edit_bytes_per_user", "edit_bytes_per_user_daily", "editor_daily_activity", "edit_totals_text", "edit_volume_backfill",
                "edit_feed_parse", "editor_sessions", "lookalike_editors"],
        traffic: ["downloads_load", "bandwidth_report", "download_recovery", "failure_surges", "version_adoption",
                  "late_count_corrections"],
        streams: ["access_lines_landing", "stream_access_parse", "stream_download_counts",
                  "stream_download_counts_pairwise", "stream_download_rollup_sql", "stream_failure_alarms",
                  "stream_failure_alarms_strict", "download_monitor", "counts_topic", "fan_out_counts",
                  "stream_sequence", "sequence_detector", "stream_edit_bytes", "stream_edit_bytes_ascending",
                  "edit_volume", "edit_volume_from_feed", "edit_totals_console", "edit_volume_idle_close"],
    }
    return {name: getattr(module, name) for module, listed in names.items() for name in listed}
