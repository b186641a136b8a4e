"""Numeric measures and the dashboard number rules, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rejection_percent(rejected: Column, total: Column) -> Column:
    """A4: whole percent ``100 * rejected / total``, halves rounded up, in exact integers.

    NULL when ``total`` is 0.  Counts are non-negative, so
    ``(200 r + n) div 2n`` is the half-up rounding of ``100 r / n``.
    """
    r = rejected.cast("long")
    n = total.cast("long")
    return F.when(n != 0, F.floor((F.lit(200) * r + n) / (F.lit(2) * n)).cast("int"))


def packout_percent(packed: Column, tipped: Column) -> Column:
    """M1: carton weight as a whole percent of tipped weight.

    A NULL divisor counts as 1.  Decimal arithmetic, rounded half away from
    zero; NULL for a NULL dividend, a zero divisor, or a result of three
    digits' magnitude or more (1000 or above), which does not fit.
    """
    divisor = F.coalesce(tipped, F.lit(1).cast("decimal(14,2)"))
    ratio = F.try_divide(packed * F.lit(100), divisor)
    rounded = F.round(ratio, 0)
    return F.when(F.abs(rounded) < 1000, rounded.cast("int"))


def measure_or_zero(value: Column) -> Column:
    """M2: a measure as a double, NULL as 0.0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def clamp_measure(value: Column, low, high) -> Column:
    """M3: bound a gauge value to ``[low, high]``; NULL stays NULL."""
    return F.when(value.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), value)))


def change_direction(current: Column, previous: Column) -> Column:
    """W3 arrow: 'up' if the truncated current exceeds the truncated previous, else 'down'.

    A tie is 'down'.  NULL when the previous value is NULL or exactly 0, or
    there is no current value.
    """
    c = current.cast("double").cast("long")
    p = previous.cast("double").cast("long")
    usable = previous.isNotNull() & (previous != 0) & current.isNotNull()
    return F.when(usable, F.when(c > p, F.lit("up")).otherwise(F.lit("down")))


def change_percent(current: Column, previous: Column) -> Column:
    """W3 percent: ``|round_half_up((c - p) / p * 100)|`` of truncated values.

    Both inputs are truncated toward zero first; halves round toward
    positive infinity before the sign is dropped.  NULL when the previous
    value is NULL or 0, or truncates to 0.
    """
    c = current.cast("double").cast("long")
    p = previous.cast("double").cast("long")
    usable = previous.isNotNull() & (previous != 0) & current.isNotNull() & (p != 0)
    # (c - p) * 100 / p rounded half toward +inf is floor(((c - p) * 200 + p) / 2p)
    # for p > 0; for p < 0 negate numerator and denominator first.
    num = (c - p) * F.lit(200)
    sign = F.when(p > 0, F.lit(1)).otherwise(F.lit(-1))
    rounded = F.floor((num * sign + F.abs(p)) / (F.lit(2) * F.abs(p)))
    return F.when(usable, F.abs(rounded).cast("int"))


def strict_meets(value: Column, direction: Column, threshold: Column) -> Column:
    """M5: ``value > threshold`` for 'above', ``value < threshold`` for 'below'; NULL stays NULL."""
    return F.when(direction == "above", value > threshold) \
            .when(direction == "below", value < threshold)


def metric_label(name: Column, overrides: dict[str, str] | None = None) -> Column:
    """Title-case a snake_case name and show the first 'Percent' as '%'.

    An override map, when given, wins for the names it lists.
    """
    spaced = F.initcap(F.regexp_replace(name, "_", " "))
    label = F.regexp_replace(spaced, "^(.*?)Percent", "$1%")
    if overrides:
        mapping = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        return F.coalesce(F.try_element_at(mapping, name), label)
    return label


def format_measure(value: Column, prefix: str = "", suffix: str = "") -> Column:
    """Two decimals, halves rounded away from zero, with optional unit text around it.

    NULL for NULL and for numbers that have no such decimal, as infinity.
    """
    text = value.try_cast("decimal(38,2)").cast("string")
    return F.concat(F.lit(prefix), text, F.lit(suffix))
