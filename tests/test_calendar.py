"""UTC calendar parts of epoch milliseconds against Python's datetime, at awkward instants."""

import datetime as dt

from starmart.functions.calendar import calendar_parts, epoch_ms_to_timestamp, iso_week_monday, utc_date, utc_hour

EPOCH = dt.datetime(1970, 1, 1)
INSTANTS = [
    0, -1, -86_400_001, 1609632000999, 1609718399999, 1609718400000, 1704067199999, 1704067200000,
    951782400000, 1798934474233, 253402300799999,
]


def expected(ms):
    t = EPOCH + dt.timedelta(seconds=ms // 1000)  # the whole second at or before the instant
    iso = t.date().isocalendar()
    return (t.hour, t.day, iso[1], t.month, t.year, t.isoweekday() % 7)


def test_parts_match_python(spark):
    df = spark.createDataFrame([(m,) for m in INSTANTS], "ms bigint")
    rows = df.select("ms", *calendar_parts("ms"), utc_date("ms").alias("d"), utc_hour("ms").alias("h"),
                     epoch_ms_to_timestamp("ms").alias("t"), iso_week_monday("ms").alias("mon")).collect()
    for r in rows:
        assert (r.hour, r.day, r.week, r.month, r.year, r.weekday) == expected(r.ms), r
        whole = EPOCH + dt.timedelta(seconds=r.ms // 1000)
        assert r.t == whole and r.d == whole.date() and r.h == whole.hour
        assert r.mon == whole.date() - dt.timedelta(days=whole.date().weekday())


def test_parts_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(m,) for m in INSTANTS], "ms bigint")
    before = df.select(*calendar_parts("ms"), epoch_ms_to_timestamp("ms")).collect()
    tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = df.select(*calendar_parts("ms"), epoch_ms_to_timestamp("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert before == after
