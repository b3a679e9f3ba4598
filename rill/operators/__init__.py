"""DataFrame -> DataFrame operators: parsers, window aggregations, patterns, exports."""

from rill.operators.access_log import access_log_rejects, log_time, parse_access_log, with_log_time
from rill.operators.edit_feed import edit_feed_rejects, feed_edits, parse_edit_feed
from rill.operators.export import alarms_json, counts_json, labels_text, rollup_rows, sums_rows, totals_text
from rill.operators.fence import fence
from rill.operators.lateness import arrival_lateness, lateness_profile
from rill.operators.ordered import with_order_bucket
from rill.operators.patterns import (
    adjacent_pairs,
    failing_packages,
    failing_windows,
    failure_alarms,
    outages,
    sequence_matches,
)
from rill.operators.quality import access_log_quality, matches_per_hour, token_quality
from rill.operators.tokens import parse_tokens, token_rejects
from rill.operators.windows import edit_totals, editor_activity, mean_time_rollup, outcome_counts

__all__ = [
    "access_log_quality", "access_log_rejects", "adjacent_pairs", "alarms_json", "arrival_lateness", "counts_json",
    "editor_activity", "fence", "lateness_profile", "outages", "with_order_bucket",
    "edit_feed_rejects", "edit_totals", "failing_packages", "failing_windows", "failure_alarms",
    "feed_edits", "labels_text", "log_time", "matches_per_hour", "mean_time_rollup", "outcome_counts",
    "parse_access_log", "parse_edit_feed", "parse_tokens", "rollup_rows", "sequence_matches",
    "sums_rows", "token_quality", "token_rejects", "totals_text", "with_log_time",
]
