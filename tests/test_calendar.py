"""The shift calendar, checked minute by minute against its stated rules."""

import datetime as dt

from pyspark.sql import functions as F

from tipline.functions import calendar as cal


def test_every_minute_of_the_day(spark):
    base = dt.datetime(2024, 2, 28, 0, 0, 59)
    stamps = [base + dt.timedelta(minutes=m) for m in range(1440)]
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    rows = df.select("t", cal.period_col(F.col("t")).alias("p"),
                     cal.business_date_col(F.col("t")).alias("d"),
                     cal.clock_checkpoint_col(F.col("t")).alias("c")).collect()
    dead = 0
    for r in rows:
        assert r.p == cal.period_of(r.t)
        assert r.d == cal.business_date_of(r.t)
        assert r.c == cal.clock_checkpoint_of(r.t)
        labels = [cp.label for cp in cal.period_checkpoints(r.p)]
        dead += r.c not in labels
    # 05:01-06:59 and 17:01-17:59 show the other period's checkpoint.
    assert dead == 178


def test_seconds_are_ignored_and_boundaries():
    assert cal.clock_checkpoint_of(dt.datetime(2024, 1, 1, 10, 0, 59)) == "10-00"
    assert cal.clock_checkpoint_of(dt.datetime(2024, 1, 1, 10, 1)) == "14-00"
    assert cal.clock_checkpoint_of(dt.datetime(2024, 1, 1, 0, 20)) == "00-20"
    assert cal.clock_checkpoint_of(dt.datetime(2024, 1, 1, 0, 21)) == "03-00"
    assert cal.business_date_of(dt.datetime(2024, 3, 1, 6, 59)) == dt.date(2024, 2, 29)
    assert cal.business_date_of(dt.datetime(2025, 1, 1, 3, 0)) == dt.date(2024, 12, 31)
    night = cal.period_checkpoints("night")
    assert cal.cutoff_of(dt.date(2024, 12, 31), night[1]) == dt.datetime(2025, 1, 1, 0, 20)


def test_iso_week_bounds_cross_year():
    start, end = cal.iso_week_bounds(2025, 1)
    assert start == dt.datetime(2024, 12, 30) and end == dt.datetime(2025, 1, 6)
