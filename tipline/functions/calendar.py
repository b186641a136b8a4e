"""The packhouse shift calendar.

Hours 7 to 17 belong to the day period, the rest to the night.  A night
belongs to the date on which it began, so every instant has a business date
``date(t - 7 hours)``.  Each period has three checkpoints, cumulative cutoffs
measured from the business date's midnight, each with a target of weighted
bins (crates).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_HOUR = 7
DAY_LAST_HOUR = 17
BUSINESS_DAY_OFFSET_HOURS = 7

# Years whose weeks a filter without a year names to the file scan one by one.
RANGED_YEARS = range(2000, 2050)


@dataclass(frozen=True)
class Checkpoint:
    label: str
    period: str
    offset_minutes: int
    target: int


# The six shift checkpoints: label, period, minutes after the business date's
# midnight, and cumulative crates target at that cutoff.
CHECKPOINTS: tuple[Checkpoint, ...] = (
    Checkpoint("10-00", "day", 600, 200),
    Checkpoint("14-00", "day", 840, 350),
    Checkpoint("17-00", "day", 1020, 750),
    Checkpoint("21-00", "night", 1260, 200),
    Checkpoint("00-20", "night", 1460, 350),
    Checkpoint("03-00", "night", 1620, 750),
)

# Which checkpoint the clock shows: label and the inclusive range of minutes
# of the day (hour * 60 + minute, seconds ignored) for which it is current.
CLOCK_CHECKPOINTS: tuple[tuple[str, int, int], ...] = (
    ("10-00", 301, 600),
    ("14-00", 601, 840),
    ("17-00", 841, 1020),
    ("21-00", 1021, 1260),
    ("00-20", 1261, 1439),
    ("00-20", 0, 20),
    ("03-00", 21, 300),
)


def period_checkpoints(period: str, schedule=CHECKPOINTS) -> list[Checkpoint]:
    return [cp for cp in schedule if cp.period == period]


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, date or ISO text for a time parameter."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


# ---- scalar forms, for parameters such as as_of -------------------------------

def period_of(ts: dt.datetime) -> str:
    return "day" if DAY_FIRST_HOUR <= ts.hour <= DAY_LAST_HOUR else "night"


def business_date_of(ts: dt.datetime) -> dt.date:
    return (ts - dt.timedelta(hours=BUSINESS_DAY_OFFSET_HOURS)).date()


def cutoff_of(business_date: dt.date, cp: Checkpoint) -> dt.datetime:
    midnight = dt.datetime(business_date.year, business_date.month, business_date.day)
    return midnight + dt.timedelta(minutes=cp.offset_minutes)


def clock_checkpoint_of(ts: dt.datetime) -> str:
    minute = ts.hour * 60 + ts.minute
    for label, low, high in CLOCK_CHECKPOINTS:
        if low <= minute <= high:
            return label
    raise AssertionError(minute)


def iso_week_bounds(iso_year: int, week: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range of one ISO week, for filters that reach the scan."""
    monday = dt.date.fromisocalendar(iso_year, week, 1)
    start = dt.datetime(monday.year, monday.month, monday.day)
    return start, start + dt.timedelta(days=7)


# ---- column forms ------------------------------------------------------------

def period_col(ts: Column) -> Column:
    return F.when(F.hour(ts).between(DAY_FIRST_HOUR, DAY_LAST_HOUR), F.lit("day")) \
        .when(ts.isNotNull(), F.lit("night"))


def business_date_col(ts: Column) -> Column:
    return F.to_date(ts - F.make_dt_interval(hours=F.lit(BUSINESS_DAY_OFFSET_HOURS)))


def cutoff_col(business_date: Column, offset_minutes) -> Column:
    """Cutoff timestamp ``business_date + offset``, crossing midnight as needed."""
    minutes = offset_minutes if isinstance(offset_minutes, Column) else F.lit(offset_minutes)
    return business_date.cast("timestamp_ntz") + F.make_dt_interval(mins=minutes)


def clock_checkpoint_col(ts: Column) -> Column:
    """Checkpoint label the clock shows at ``ts``; 10:00:59 is still ``10-00``."""
    minute = F.hour(ts) * 60 + F.minute(ts)
    expr = None
    for label, low, high in CLOCK_CHECKPOINTS:
        cond = minute.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def iso_week_col(ts: Column) -> Column:
    return F.weekofyear(ts)


def in_iso_weeks(ts: Column, weeks, years=RANGED_YEARS) -> Column:
    """Whether ``ts`` lies in one of the ISO week numbers ``weeks`` of any year.

    The week test itself can't reach a file scan, so the time ranges that it
    implies are stated besides: one for each week of ``years``, and all time
    outside them.
    """
    weeks = sorted(set(weeks))
    spans = [iso_week_bounds(year, week) for year in years for week in weeks
             if week <= dt.date(year, 12, 28).isocalendar()[1]]
    first, last = iso_week_bounds(years[0], 1)[0], iso_week_bounds(years[-1] + 1, 1)[0]
    ranges = (ts < F.lit(first).cast("timestamp_ntz")) | (ts >= F.lit(last).cast("timestamp_ntz"))
    for start, end in _joined(spans):
        ranges = ranges | ((ts >= F.lit(start).cast("timestamp_ntz"))
                           & (ts < F.lit(end).cast("timestamp_ntz")))
    return iso_week_col(ts).isin(weeks) & ranges


def _joined(spans: list[tuple[dt.datetime, dt.datetime]]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Sorted time spans, those that touch made one."""
    joined = []
    for start, end in spans:
        if joined and joined[-1][1] == start:
            joined[-1] = (joined[-1][0], end)
        else:
            joined.append((start, end))
    return joined


def iso_year_col(ts: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), ts)


def shift_calendar(df, ts: str, prefix: str = ""):
    """Add the period and business date of timestamp column ``ts``."""
    col = F.col(ts)
    return df.withColumn(f"{prefix}period", period_col(col)) \
             .withColumn(f"{prefix}business_date", business_date_col(col))


def checkpoint_bucket(df, ts: str, name: str = "checkpoint"):
    """D3: add the clock checkpoint label of ``ts``."""
    return df.withColumn(name, clock_checkpoint_col(F.col(ts)))


def checkpoint_times(df, business_date: str, schedule=CHECKPOINTS):
    """One row per input row and checkpoint, with its cutoff timestamp."""
    items = F.array(*[
        F.struct(F.lit(i + 1).alias("cp_index"), F.lit(cp.label).alias("checkpoint"),
                 F.lit(cp.period).alias("cp_period"), F.lit(cp.target).alias("target"),
                 F.lit(cp.offset_minutes).alias("offset_minutes"))
        for i, cp in enumerate(schedule)])
    out = df.withColumn("_cp", F.explode(items)).select("*", "_cp.*").drop("_cp")
    return out.withColumn("cutoff", cutoff_col(F.col(business_date), F.col("offset_minutes")))
