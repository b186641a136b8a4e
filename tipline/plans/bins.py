"""Bin-level reports: cleaning, calendar, lateness, backlog and tipping profiles.

Bins is the largest table.  Reports here filter and join it to size-checked
broadcast dimensions before anything is shuffled, and de-duplicate re-sent
copies only after narrowing to the columns they need: copies are identical,
so filtering first and de-duplicating the survivors gives the same rows as
de-duplicating the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.functions.measures import change_direction, change_percent
from tipline.operators.joins import pallet_key_col, shift_dimension, weighted_bins
from tipline.operators.relational import active_at, latest_reading
from tipline.sources.tables import PlantTables


def dedupe_bins(bins: DataFrame) -> DataFrame:
    """One row per bin: re-sent copies of a row collapse.

    Rows with equal ``id`` are identical copies, so de-duplicating on ``id``
    alone gives the distinct rows while hashing one column instead of the
    long ``notes`` text.  Map-side partial de-duplication drops most copies
    before the shuffle.
    """
    return bins.dropDuplicates(["id"])


def weighted_bins_report(tables: PlantTables) -> DataFrame:
    """Each bin with shift, packhouse, kind and weight; repeats stay, orphans drop."""
    return weighted_bins(tables).select(
        "bin_id", "shift_id", "packhouse_code", F.col("shift_kind").cast("int"),
        "tipped_date_time", F.col("weight").cast("decimal(12,4)"))


def bin_shift_calendar(tables: PlantTables) -> DataFrame:
    """Period, business date and clock checkpoint of every tipped bins row."""
    t = F.col("tipped_date_time")
    return tables.bins.where(t.isNotNull()).select(
        F.col("id").alias("bin_id"), "tipped_date_time",
        cal.period_col(t).alias("period"), cal.business_date_col(t).alias("business_date"),
        cal.clock_checkpoint_col(t).alias("checkpoint"))


def bins_outside_shift(tables: PlantTables) -> DataFrame:
    """Distinct bins tipped before their shift's start or after its (known) end."""
    shifts = (tables.shifts.select(
        F.col("id").alias("shift_id"), "start_date_time", "end_date_time"))
    t = F.col("tipped_date_time")
    rows = tables.bins.where(t.isNotNull()).select(
        F.col("id").alias("bin_id"), "shift_id", "tipped_date_time").join(shifts, "shift_id")
    before = t < F.col("start_date_time")
    after = F.col("end_date_time").isNotNull() & (t > F.col("end_date_time"))
    outside = rows.where(before | after).withColumn(
        "minutes_outside",
        F.when(before, F.timestamp_diff("MINUTE", F.col("start_date_time"), t))
         .otherwise(F.timestamp_diff("MINUTE", F.col("end_date_time"), t)).cast("long"))
    return outside.dropDuplicates(["bin_id"]).select(
        "bin_id", "shift_id", "tipped_date_time", "start_date_time", "end_date_time",
        "minutes_outside")


def _arrivals(tables: PlantTables) -> DataFrame:
    """Distinct tipped bins of known shifts with site, business date and delay in seconds."""
    dim = shift_dimension(tables).select("shift_id", "packhouse_code")
    t = F.col("tipped_date_time")
    rows = tables.bins.where(t.isNotNull()).select(
        F.col("id").alias("bin_id"), "shift_id", "tipped_date_time", "recorded_at") \
        .join(dim, "shift_id")
    rows = rows.select("bin_id", "packhouse_code",
                       cal.business_date_col(t).alias("business_date"),
                       F.timestamp_diff("SECOND", t, F.col("recorded_at")).alias("delay"))
    return rows.dropDuplicates(["bin_id"])


def late_bin_arrivals(tables: PlantTables) -> DataFrame:
    """How late tipped bins reach the database, per packhouse and business date."""
    return _arrivals(tables).groupBy("packhouse_code", "business_date").agg(
        F.count(F.lit(1)).alias("bins"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("delay") > 86400, 1)).alias("late_1d"),
        F.max("delay").cast("long").alias("max_delay_s"))


def approx_arrival_delay_quantiles(tables: PlantTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 99th and 99.9th percentile of arrival delay per packhouse.

    ``percentile_approx`` with ``accuracy`` 10,000 bounds the rank error by
    n/10,000, inside the 0.1% needed for the 99.9th percentile.
    """
    qs = F.percentile_approx("delay", [0.5, 0.99, 0.999], accuracy)
    out = _arrivals(tables).groupBy("packhouse_code").agg(
        F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return out.select("packhouse_code", "n", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p99"),
                      F.col("q")[2].cast("long").alias("p999"))


def untipped_backlog(tables: PlantTables, as_of) -> DataFrame:
    """Bins delivered by ``as_of`` but not tipped, per active shift."""
    as_of = cal.as_datetime(as_of)
    dim = shift_dimension(tables, active_at(tables.shifts, as_of)) \
        .select("shift_id", "packhouse_code")
    t = F.lit(as_of).cast("timestamp_ntz")
    waiting = tables.bins.where(F.col("tipped_date_time").isNull() & (F.col("recorded_at") <= t)) \
        .select(F.col("id").alias("bin_id"), "shift_id", "recorded_at") \
        .join(dim, "shift_id").dropDuplicates(["bin_id"])
    return waiting.groupBy("packhouse_code", "shift_id").agg(
        F.count(F.lit(1)).alias("waiting"), F.min("recorded_at").alias("oldest"))


def shift_idle_gaps(tables: PlantTables) -> DataFrame:
    """Longest pause between consecutive distinct tip times within each shift.

    A shift may hold a large share of all bins, so consecutive times are
    never ordered over a whole shift at once.  Distinct times are first
    grouped into clock hours: gaps inside an hour come from a window over
    that hour's times only, and gaps across hours from a window over the
    shift's hourly summaries (at most one row per hour).  The largest gap
    wins; ties go to the earliest start.
    """
    t = F.col("tipped_date_time")
    times = tables.bins.where(t.isNotNull()).select("shift_id", "tipped_date_time") \
        .distinct().withColumn("hour", F.date_trunc("hour", t).cast("timestamp_ntz"))
    w_in = Window.partitionBy("shift_id", "hour").orderBy("tipped_date_time")
    inner = times.withColumn("prev", F.lag("tipped_date_time").over(w_in)) \
        .withColumn("gap", F.timestamp_diff("MICROSECOND", F.col("prev"), t))
    hourly = inner.groupBy("shift_id", "hour").agg(
        F.count(F.lit(1)).alias("tips"),
        F.min("tipped_date_time").alias("first"), F.max("tipped_date_time").alias("last"),
        F.min(F.when(F.col("gap").isNotNull(),
                     F.struct((-F.col("gap")).alias("neg"), F.col("prev").alias("start"))))
        .alias("best_inner"))
    w_hours = Window.partitionBy("shift_id").orderBy("hour")
    hourly = hourly.withColumn("prev_last", F.lag("last").over(w_hours)) \
        .withColumn("cross_gap", F.timestamp_diff("MICROSECOND", F.col("prev_last"),
                                                  F.col("first")))
    cross = F.when(F.col("cross_gap").isNotNull(),
                   F.struct((-F.col("cross_gap")).alias("neg"), F.col("prev_last").alias("start")))
    best = F.least(F.col("best_inner"), cross)
    per_shift = hourly.groupBy("shift_id").agg(
        F.sum("tips").alias("tips"), F.min(best).alias("best"))
    return per_shift.where(F.col("tips") >= 2).select(
        "shift_id", F.col("tips").cast("long"),
        (-F.col("best.neg") / F.lit(60_000_000.0)).alias("max_gap_minutes"),
        F.col("best.start").alias("gap_start"))


def _tipped_weighted(tables: PlantTables) -> DataFrame:
    return weighted_bins(tables).where(F.col("tipped_date_time").isNotNull())


def daily_site_crates(tables: PlantTables) -> DataFrame:
    """Weighted bins tipped per packhouse, business date and period."""
    t = F.col("tipped_date_time")
    rows = _tipped_weighted(tables).withColumns(
        {"business_date": cal.business_date_col(t), "period": cal.period_col(t)})
    return rows.groupBy("packhouse_code", "business_date", "period").agg(
        F.count(F.lit(1)).alias("bins"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("crates"))


def daily_crates(tables: PlantTables) -> DataFrame:
    """Crates per packhouse and business date, both periods together."""
    rows = _tipped_weighted(tables).withColumn(
        "business_date", cal.business_date_col(F.col("tipped_date_time")))
    return rows.groupBy("packhouse_code", "business_date").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("crates"))


def daily_crates_change(tables: PlantTables) -> DataFrame:
    """Day-on-day change of each site's crates with the number widget's percent and arrow."""
    w = Window.partitionBy("packhouse_code").orderBy("business_date")
    series = daily_crates(tables).withColumn("previous", F.lag("crates").over(w))
    return series.withColumn("percent", change_percent(F.col("crates"), F.col("previous"))) \
                 .withColumn("direction", change_direction(F.col("crates"), F.col("previous")))


def latest_daily_crates(tables: PlantTables,
                        overrides: Mapping[str, float] | None = None) -> DataFrame:
    """Each site's latest daily crates, unless a non-zero override is set for it."""
    series = daily_crates(tables)
    override = None
    if overrides:
        mapping = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        override = F.try_element_at(mapping, F.col("packhouse_code")).cast("double")
    out = latest_reading(series, ["packhouse_code"], ["business_date"], "crates", override)
    return out.select("packhouse_code", "business_date", "crates", "value")


def hourly_tip_profile(tables: PlantTables) -> DataFrame:
    """Average crates tipped per clock hour for each packhouse over its working days."""
    t = F.col("tipped_date_time")
    rows = _tipped_weighted(tables).withColumns(
        {"hour": F.hour(t), "business_date": cal.business_date_col(t)})
    hours = rows.groupBy("packhouse_code", "business_date", "hour").agg(F.sum("weight").alias("weight"))
    site = Window.partitionBy("packhouse_code")
    return hours.withColumn("days", F.size(F.collect_set("business_date").over(site)).cast("long")) \
        .groupBy("packhouse_code", "hour", "days").agg(
            F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("crates")) \
        .select("packhouse_code", F.col("hour").cast("int"), "days", "crates",
                (F.col("crates") / F.col("days")).alias("avg_crates"))


def top_products_monthly(tables: PlantTables, top: int = 10) -> DataFrame:
    """The ``top`` raw products by crates per packhouse and business month."""
    rows = _tipped_weighted(tables).withColumn(
        "month", F.trunc(cal.business_date_col(F.col("tipped_date_time")), "month"))
    per = rows.groupBy("packhouse_code", "month", "rmt_product_id").agg(
        F.count(F.lit(1)).alias("bins"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("crates"))
    w = Window.partitionBy("packhouse_code", "month").orderBy(
        F.desc("crates"), F.desc("bins"), F.asc("rmt_product_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "packhouse_code", "month", F.col("rank").cast("int"), "rmt_product_id", "bins", "crates")


def commodity_mix_weekly(tables: PlantTables) -> DataFrame:
    """Crates per packhouse, ISO week and commodity, with each commodity's share of the week."""
    t = F.col("tipped_date_time")
    rows = _tipped_weighted(tables).withColumns(
        {"iso_year": cal.iso_year_col(t).cast("int"), "iso_week": cal.iso_week_col(t).cast("int")})
    per = rows.groupBy("packhouse_code", "iso_year", "iso_week", "commodity_code").agg(
        F.count(F.lit(1)).alias("bins"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("crates"))
    total = F.sum("crates").over(Window.partitionBy("packhouse_code", "iso_year", "iso_week"))
    return per.withColumn("share", F.try_divide(F.col("crates"), total))


def _reference_flags(fact: DataFrame, refs: Sequence[tuple[str, object, DataFrame]]) -> DataFrame:
    """Count rows, NULL references and orphans of several references of one fact, one pass.

    ``refs`` holds ``(name, reference column, key DataFrame)``; each key set is
    joined once as a left join on a distinct key column.
    """
    df = fact
    aggs = []
    for i, (name, col, keys) in enumerate(refs):
        ref = f"_ref{i}"
        df = df.withColumn(ref, col)
        key_df = keys.select(F.col(keys.columns[0]).alias(ref)).distinct() \
            .withColumn(f"_hit{i}", F.lit(True))
        df = df.join(key_df, ref, "left")
        aggs.append(F.struct(F.lit(name).alias("reference"), F.count(F.lit(1)).alias("rows"),
                             F.count(F.when(F.col(ref).isNull(), 1)).alias("null_refs"),
                             F.count(F.when(F.col(ref).isNotNull() & F.col(f"_hit{i}").isNull(), 1))
                             .alias("orphans")))
    return df.agg(F.array(*aggs).alias("_r")).select(F.inline("_r"))


def orphan_rows(tables: PlantTables) -> DataFrame:
    """Rows whose references are NULL or point at missing rows, per table and reference."""
    bins = _reference_flags(tables.bins.select("shift_id", "rmt_product_id"), [
        ("bins.shift_id", F.col("shift_id"), tables.shifts.select("id")),
        ("bins.rmt_product_id", F.col("rmt_product_id"), tables.rmt_products.select("id")),
    ])
    shifts = _reference_flags(tables.shifts.select("shift_type_id"), [
        ("shifts.shift_type_id", F.col("shift_type_id"), tables.shift_types.select("id")),
    ])
    products = _reference_flags(tables.rmt_products.select("rmt_variety_id"), [
        ("rmt_products.rmt_variety_id", F.col("rmt_variety_id"),
         tables.rmt_varieties.select("id")),
    ])
    seqs = _reference_flags(
        tables.pallet_sequences.select("production_run_id", "fg_product_id", "pallet_number",
                                       "scrapped_pallet_number"), [
            ("pallet_sequences.production_run_id", F.col("production_run_id"),
             tables.production_runs.select("id")),
            ("pallet_sequences.fg_product_id", F.col("fg_product_id"),
             tables.fg_products.select("id")),
            ("pallet_sequences.pallet_number", pallet_key_col(),
             tables.pallets.select("pallet_number")),
        ])
    return bins.unionByName(shifts).unionByName(products).unionByName(seqs)
