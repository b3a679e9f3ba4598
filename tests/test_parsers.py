import datetime as dt

from pyspark.sql import functions as F

from rill.operators import access_log_rejects, edit_feed, parse_access_log, parse_tokens, token_rejects
from rill.operators.access_log import with_log_time
from tests.helpers import lines, log_line


def parse_one(spark, value):
    row = parse_access_log(lines(spark, [(1, 0, value)])).collect()[0]
    return row.parse_status, row.package, row.success, row.failure


def test_access_log_rules(spark):
    # Made-up log lines for the test; many are deliberately malformed.
    cases = [
        (log_line(), ("ok", "app-1.0.apk", 1, 0)),
        (log_line(status="404"), ("ok", "app-1.0.apk", 0, 1)),
        (log_line(status="206"), ("ok", "app-1.0.apk", 0, 1)),
        (log_line(status="+200"), ("ok", "app-1.0.apk", 1, 0)),
        (log_line(status="٢٠٠"), ("ok", "app-1.0.apk", 1, 0)),  # Arabic-Indic 200
        (log_line(target="/apk/app-1.0.apk?ch=x"), ("ok", "app-1.0.apk?ch=x", 1, 0)),
        (log_line(target="/apk/beta/"), ("ok", "beta", 1, 0)),
        (log_line(target="/APK/Big.APK"), ("ok", "Big.APK", 1, 0)),
        (log_line(tail=" 1024"), ("sentinel", "Illegal_MSG", 0, 0)),
        (log_line(tail=' 1024 ""'), ("sentinel", "Illegal_MSG", 0, 0)),
        ("garbage", ("sentinel", "Illegal_MSG", 0, 0)),
        ("", ("sentinel", "Illegal_MSG", 0, 0)),
        (log_line(target="/"), ("reject", None, None, None)),
        (log_line(target="//"), ("reject", None, None, None)),
        ('192.0.2.1 - - [20/Jun/2017:09:30:00 +0800] "-" 408 0 "-" "agent"', ("reject", None, None, None)),
        (log_line(status="-"), ("reject", None, None, None)),
        (log_line(status="2000000000000"), ("reject", None, None, None)),
        (log_line(time="2017-06-20T09:30:00Z"), ("reject", None, None, None)),
        (log_line(time="[[20/Jun/2017]"), ("reject", None, None, None)),
        ("  " + log_line() + "\t\r", ("ok", "app-1.0.apk", 1, 0)),
    ]
    for value, expected in cases:
        assert parse_one(spark, value) == expected, value


def test_null_line_is_reject_and_quarantined(spark):
    # Made-up lines for the test, including a null and a malformed one.
    df = lines(spark, [(1, 0, None), (2, 0, log_line()), (3, 0, log_line(target="/")), (4, 0, "junk")])
    assert [r.parse_status for r in parse_access_log(df).orderBy("seq").collect()] == ["reject", "ok", "reject",
                                                                                        "sentinel"]
    q = access_log_rejects(df).orderBy("seq").collect()
    assert [(r.seq, r.reason) for r in q] == [(1, "null_line"), (3, "no_target")]
    assert q[1].value == log_line(target="/")


def test_log_time_uses_24_hour_clock(spark):
    df = with_log_time(lines(spark, [(1, 0, log_line(time="[20/Jun/2017:12:30:00 +0800]")),
                                     (2, 0, log_line(time="[20/Jun/2017:09:30:00 +0800]")),
                                     (3, 0, log_line(time="[99/Xyz/2017:09:30:00 +0800]"))]))
    got = [r.log_ts for r in df.orderBy("seq").collect()]
    assert int(got[0].timestamp() * 1000) == 1497933000000
    assert int(got[1].timestamp() * 1000) == 1497922200000
    assert got[2] is None


def test_token_rules(spark):
    # Made-up token lines for the test; many are deliberately malformed.
    cases = [("a 1", ("ok", "a", 1)), ("a 007", ("ok", "a", 7)), ("b -1", ("ok", "b", -1)), ("b +5", ("ok", "b", 5)),
             ("a 1 ", ("ok", "a", 1)), (" 1", ("ok", "", 1)), ("A 1", ("ok", "A", 1)),
             ("a ١٢", ("ok", "a", 12)),
             ("a  1", ("sentinel", "error", 0)), ("a\t1", ("sentinel", "error", 0)), ("", ("sentinel", "error", 0)),
             ("a", ("sentinel", "error", 0)), ("a 1 2", ("sentinel", "error", 0)),
             ("a x", ("reject", None, None)), ("a 1.5", ("reject", None, None)), ("a 1\r", ("reject", None, None)),
             ("a 3000000000", ("reject", None, None)), (None, ("reject", None, None))]
    df = lines(spark, [(i, i, v) for i, (v, _) in enumerate(cases)])
    got = {r.seq: (r.parse_status, r.event_type, r.value) for r in parse_tokens(df).collect()}
    for i, (value, expected) in enumerate(cases):
        assert got[i] == expected, value
    rejected = {r.seq for r in token_rejects(df).collect()}
    assert rejected == {i for i, (_, e) in enumerate(cases) if e[0] == "reject"}


def test_edit_feed_validation(spark):
    # Made-up feed messages for the test; most are deliberately broken or mistyped.
    good = '{"ts": 1772466639477, "channel": "#en.wiki", "title": "T", "user": "U", "byte_diff": -17, ' \
           '"is_bot": false, "is_minor": true}'
    cases = [
        (good, "ok"),
        ('{"user":"x","ts":5,"extra":{"a":[1,2]}}', "ok"),
        ('{"ts": 5, "user": null, "byte_diff": null}', "ok"),
        ('{"ts": "2026-03-07T23:00:00Z"}', "reject"),
        ('{"ts": 5, "byte_diff": "12"}', "reject"),
        ('{"ts": 5, "byte_diff": 3000000000}', "reject"),
        ('{"ts": 5, "is_bot": "true"}', "reject"),
        ('{"ts": 5, "user": 12}', "reject"),
        ('{"ts": 1.5}', "reject"),
        ('{"byte_diff": 3}', "reject"),
        ('{"ts": 5} trailing', "reject"),
        ('{"ts": 5', "reject"),
        ("keep-alive", "reject"),
        ("", "reject"),
        (None, "reject"),
        ("[1, 2]", "reject"),
    ]
    df = lines(spark, [(i, 0, v) for i, (v, _) in enumerate(cases)])
    got = {r.seq: r for r in edit_feed.parse_edit_feed(df).collect()}
    for i, (value, expected) in enumerate(cases):
        assert got[i].parse_status == expected, value
    first = got[0]
    assert (first.channel, first.title, first.user, first.byte_diff, first.is_bot, first.is_minor) == \
        ("#en.wiki", "T", "U", -17, False, True)
    assert first.ts == dt.datetime.fromtimestamp(1772466639.477, tz=dt.timezone.utc).replace(tzinfo=None) or \
        int(first.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == 1772466639477
    assert got[3].ts is None and got[3].user is None
    q = edit_feed.edit_feed_rejects(df)
    assert q.count() == sum(1 for _, e in cases if e == "reject")
    assert q.where(F.col("value") == "keep-alive").count() == 1
