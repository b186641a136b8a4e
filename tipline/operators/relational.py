"""Filters, top-one per key, zero-fill, unpivot and series helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_at(df: DataFrame, as_of, start: str = "start_date_time",
              end: str = "end_date_time") -> DataFrame:
    """rows whose closed interval ``[start, end]`` contains ``as_of``.

    A NULL end never matches.  Both comparisons are plain column predicates,
    so they reach the Parquet scan.
    """
    t = F.lit(as_of).cast("timestamp_ntz")
    return df.where((F.col(start) <= t) & (F.col(end) >= t))


def keep_keys(df: DataFrame, key: str, allowed) -> DataFrame:
    """keep rows whose ``key`` is in ``allowed``.

    ``allowed`` is a list of values (an ``isin`` filter that can reach the
    scan) or a one-column DataFrame (a left-semi join).
    """
    if isinstance(allowed, DataFrame):
        domain = allowed.select(F.col(allowed.columns[0]).alias(key)).distinct()
        return df.join(domain, key, "left_semi")
    return df.where(F.col(key).isin(list(allowed)))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``, the one lowest by ``order`` with NULLs last.

    Written as a ``min`` over a struct so that the choice is a partial
    aggregate: each task reduces its rows per key before the shuffle, so a
    key with very many rows never lands whole in one task.  ``order`` must end
    with a unique column to make the choice deterministic.
    """
    fields = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"_null{i}"))
        fields.append(F.col(name).alias(f"_ord{i}"))
    fields.extend(F.col(p).alias(p) for p in payload)
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def missing_keys(domain: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Keys of ``domain`` that ``df`` does not have."""
    present = df.select(key).distinct()
    return domain.select(key).distinct().join(present, key, "left_anti")


def zero_fill(df: DataFrame, domain: DataFrame, key: str | Sequence[str],
              defaults: Sequence[dict]) -> DataFrame:
    """Add the ``defaults`` rows for each ``domain`` key missing from ``df``.

    Existing rows, NULLs included, are left alone.  Each default is a mapping
    from column name to a literal value or Column; columns not named become
    NULL of the right type.  The defaults are unioned in for every domain key
    and dropped again where the key has real rows, using a window over the
    result rows only, so ``df`` is computed once rather than once more for an
    anti-join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    structs = []
    for row in defaults:
        fields = []
        for field in df.schema.fields:
            if field.name in keys:
                continue
            value = row.get(field.name)
            col = value if isinstance(value, Column) else F.lit(value)
            fields.append(col.cast(field.dataType).alias(field.name))
        structs.append(F.struct(*fields))
    seeds = domain.select(*keys).distinct().select(*keys, F.explode(F.array(*structs)).alias("_d")) \
                  .select(*keys, "_d.*", F.lit(True).alias("_seed"))
    both = df.withColumn("_seed", F.lit(False)).unionByName(seeds)
    both = both.withColumn("_has", F.max(~F.col("_seed")).over(Window.partitionBy(*keys)))
    return both.where(~F.col("_seed") | ~F.col("_has")).drop("_seed", "_has")


def unpivot_metrics(df: DataFrame, keys: Sequence[str], labels: Sequence[tuple[str, str]],
                    value_type: str = "double") -> DataFrame:
    """Turn ``(column, label)`` pairs into ordered ``(position, label, value)`` rows.

    NULL values are kept, unlike SQL ``UNPIVOT``.
    """
    items = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"),
                 F.col(column).cast(value_type).alias("value"))
        for i, (column, label) in enumerate(labels)])
    return df.select(*keys, F.inline(items))


def order_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """O1: order by ``keys`` ascending, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def latest_reading(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   override: Column | None = None) -> DataFrame:
    """The last reading of each series, unless a non-empty, non-zero override is set.

    The latest row is chosen by a ``max`` over a struct of the order columns,
    a partial aggregate that needs no sort of the series.
    """
    struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in df.columns if c not in keys])
    latest = df.groupBy(*keys).agg(F.max(struct).alias("_l"))
    out = latest.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in df.columns if c not in keys])
    if override is None:
        return out.withColumn("value", F.col(value))
    usable = override.isNotNull() & (override != 0)
    return out.withColumn("value", F.when(usable, override).otherwise(F.col(value)))


def previous_in_series(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       value: str, name: str = "previous") -> DataFrame:
    """The value of the nearest earlier row of the same series (``lag``).

    Series here are one row per key and calendar day or week, so a window
    partition is bounded by the calendar, not by the fact rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.lag(value).over(w))


def outcome_share(df: DataFrame, keys: Sequence[str], value: str, name: str = "share") -> DataFrame:
    """M4: each row's share of its group's total; NULL when the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total.cast("double")))
