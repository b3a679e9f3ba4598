import random

from rill.operators.lateness import arrival_lateness, lateness_profile
from tests.helpers import lines


def brute_force(rows):
    """behind_ms per row: largest time of strictly smaller seq minus the row's time, floored at 0."""
    out = []
    for seq, ms, _ in rows:
        earlier = [m for s, m, _ in rows if s < seq]
        out.append((seq, max(max(earlier) - ms, 0) if earlier else 0))
    return sorted(out)


def test_lateness_matches_brute_force_for_any_range_count(spark):
    rng = random.Random(5)
    rows = []
    for seq in range(300):
        ms = seq * 1000 + (rng.choice([0, 0, 0, -4000, -70_000, -4_000_000]) if seq > 5 else 0)
        rows.append((seq, ms, "x"))
        if rng.random() < 0.05:  # a redelivered copy with the same seq and time
            rows.append((seq, ms, "x"))
    expected = brute_force(rows)
    for ranges in (1, 4, 17, 64):
        got = sorted((r.seq, r.behind_ms) for r in arrival_lateness(lines(spark, rows), partitions=ranges).collect())
        assert got == expected


def test_profile_classes_add_up(spark):
    rows = [(1, 0, "x"), (2, 10_000, "x"), (3, 9_000, "x"), (4, 5_000, "x"), (5, 20_000, "x"), (6, 100, "x")]
    profile = lateness_profile(arrival_lateness(lines(spark, rows))).collect()
    assert len(profile) == 1
    p = profile[0]
    assert (p.lines, p.in_order, p.behind_3500ms, p.behind_1min, p.behind_1h, p.behind_more) == (6, 3, 1, 2, 0, 0)
    assert p.max_behind_ms == 19_900
