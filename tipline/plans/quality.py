"""Pallet quality: weekly inspection outcomes and rejection rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.functions.measures import change_direction, change_percent, rejection_percent
from tipline.operators.aggregates import outcome_counts
from tipline.operators.joins import pallet_contents, sequence_sites
from tipline.operators.relational import first_per_key, order_report, zero_fill
from tipline.sources.tables import PlantTables

FULL = "FULL"
PASSED = "PASSED"
FAILED = "FAILED"


def full_pallets(pallets: DataFrame) -> DataFrame:
    """pallets whose build status is exactly ``FULL``."""
    return pallets.where(F.col("build_status") == FULL)


def qc_flags(pallets: DataFrame) -> DataFrame:
    """three independent 0/1 flags: passed, rejected (FAILED), not inspected.

    Matching is exact, so ``passed`` or ``Failed`` count as neither; a pallet
    can be in zero or two of the buckets.
    """
    return pallets.withColumns({
        "passed": F.when(F.col("qc_result_status") == PASSED, 1).otherwise(0),
        "rejected": F.when(F.col("qc_result_status") == FAILED, 1).otherwise(0),
        "not_inspected": F.when(F.col("ppecb_inspection_id").isNull(), 1).otherwise(0),
    })


def pallet_qc_flags(tables: PlantTables) -> DataFrame:
    return qc_flags(tables.pallets).select("pallet_number", "passed", "rejected",
                                           "not_inspected")


def in_iso_week(df: DataFrame, ts: str, week: int, iso_year: int | None = None) -> DataFrame:
    """rows whose timestamp falls in ISO week ``week``.

    Without a year every year's week ``week`` is pooled.  Both forms reach the
    Parquet scan as half-open time ranges.
    """
    if iso_year is None:
        return df.where(cal.in_iso_weeks(F.col(ts), [week]))
    start, end = cal.iso_week_bounds(iso_year, week)
    return df.where((F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
                    & (F.col(ts) < F.lit(end).cast("timestamp_ntz")))


def first_sequences(candidates: DataFrame, keys: Sequence[str] = ("pallet_key",)) -> DataFrame:
    """Per pallet key, the lowest sequence number (NULL last), then lowest id."""
    return first_per_key(candidates, keys, ["pallet_sequence_number", "sequence_id"],
                         ["sequence_id", "pallet_sequence_number", "packhouse_code",
                          "packed_date_time"])


def _candidates(tables: PlantTables, sequences: DataFrame) -> DataFrame:
    seqs = sequence_sites(tables, sequences)
    return seqs.select(F.col("id").alias("sequence_id"), "pallet_key", "pallet_sequence_number",
                       "packhouse_code", "packed_date_time")


def _counted_pallets(tables: PlantTables, sequences: DataFrame,
                     keys: Sequence[str] = ("pallet_key",)) -> DataFrame:
    """Full pallets with flags, placed at the site of their first surviving sequence.

    The first sequence is chosen before the pallet join: the choice depends
    only on sequences (the pallet filter is per key), and reducing sequences
    to one row per key first shrinks the fact-to-fact shuffle.
    """
    first = first_sequences(_candidates(tables, sequences), keys)
    pallets = qc_flags(full_pallets(tables.pallets)).select(
        F.col("pallet_number").alias("pallet_key"), "passed", "rejected", "not_inspected")
    return first.join(pallets, "pallet_key")


def with_percent(counts: DataFrame) -> DataFrame:
    total = F.col("passed") + F.col("rejected") + F.col("not_inspected")
    return counts.withColumn("percent_rejected", rejection_percent(F.col("rejected"), total))


def weekly_quality(tables: PlantTables, week: int, sites: Sequence[str],
                   iso_year: int | None = None) -> DataFrame:
    """Full pallets packed in ISO week ``week`` per listed packhouse, ordered by site.

    Counts passed, rejected and not-inspected pallets and the whole-number
    rejected percentage of their sum.  Listed sites without pallets get zeros
    and percent 0.
    """
    seqs = in_iso_week(tables.pallet_sequences, "packed_date_time", week, iso_year)
    counted = _counted_pallets(tables, seqs)
    counts = outcome_counts(counted, ["packhouse_code"]) \
        .where(F.col("packhouse_code").isin(list(sites)))
    rows = with_percent(counts).select(
        "packhouse_code", "pallets_packed", "passed", "rejected", "not_inspected",
        "percent_rejected")
    domain = tables.spark.createDataFrame([(s,) for s in dict.fromkeys(sites)],
                                          "packhouse_code string")
    filled = zero_fill(rows, domain, "packhouse_code", [{
        "pallets_packed": 0, "passed": 0, "rejected": 0, "not_inspected": 0,
        "percent_rejected": 0}])
    return order_report(filled, ["packhouse_code"])


def weekly_quality_history(tables: PlantTables) -> DataFrame:
    """Weekly quality for every packhouse and ISO week with at least one counted pallet.

    The pallet-to-site choice is made within each week, so the first-sequence
    key is (ISO year, ISO week, pallet key).
    """
    seqs = tables.pallet_sequences.where(F.col("packed_date_time").isNotNull()) \
        .withColumn("iso_year", cal.iso_year_col(F.col("packed_date_time")).cast("int")) \
        .withColumn("iso_week", cal.iso_week_col(F.col("packed_date_time")).cast("int"))
    cands = sequence_sites(tables, seqs).select(
        F.col("id").alias("sequence_id"), "pallet_key", "pallet_sequence_number",
        "packhouse_code", "packed_date_time", "iso_year", "iso_week")
    keys = ["iso_year", "iso_week", "pallet_key"]
    first = first_sequences(cands, keys)
    pallets = qc_flags(full_pallets(tables.pallets)).select(
        F.col("pallet_number").alias("pallet_key"), "passed", "rejected", "not_inspected")
    counted = first.join(pallets, "pallet_key")
    counts = outcome_counts(counted, ["packhouse_code", "iso_year", "iso_week"])
    return with_percent(counts).select(
        "packhouse_code", "iso_year", "iso_week", "pallets_packed", "passed", "rejected",
        "not_inspected", "percent_rejected")


def outcome_shares(tables: PlantTables, week: int, sites: Sequence[str],
                   iso_year: int | None = None) -> DataFrame:
    """M4: each outcome's share of its site's outcome total in one week (pie slices)."""
    q = weekly_quality(tables, week, sites, iso_year)
    items = F.array(*[F.struct(F.lit(label).alias("outcome"), F.col(col).alias("count"))
                      for label, col in (("Passed", "passed"), ("Rejected", "rejected"),
                                         ("Not Inspected", "not_inspected"))])
    total = F.col("passed") + F.col("rejected") + F.col("not_inspected")
    return q.select("packhouse_code", total.alias("_total"), F.inline(items)).select(
        "packhouse_code", "outcome", F.col("count").cast("long"),
        F.try_divide(F.col("count").cast("double"), F.col("_total").cast("double"))
        .alias("share"))


def rolling_rejection_rate(tables: PlantTables, weeks: int = 4) -> DataFrame:
    """Rejected percentage over each week and the three ISO weeks before it.

    Weeks are numbered by their Monday, so the range frame counts calendar
    weeks across year ends, and missing weeks add nothing.  The window is
    partitioned by packhouse over weekly rows: bounded by the calendar.
    """
    hist = weekly_quality_history(tables)
    # Monday of ISO week 1 is the Monday on or before 4 January.
    jan4 = F.make_date(F.col("iso_year"), F.lit(1), F.lit(4))
    week1 = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    week_start = F.date_add(week1, (F.col("iso_week") - 1) * 7)
    index = F.floor(F.datediff(week_start, F.lit("1970-01-05").cast("date")) / 7)
    w = Window.partitionBy("packhouse_code").orderBy("_wk").rangeBetween(-(weeks - 1), 0)
    out = hist.withColumn("_wk", index.cast("long")).select(
        "packhouse_code", "iso_year", "iso_week",
        F.sum("passed").over(w).alias("passed_4w"),
        F.sum("rejected").over(w).alias("rejected_4w"),
        F.sum("not_inspected").over(w).alias("not_inspected_4w"))
    total = F.col("passed_4w") + F.col("rejected_4w") + F.col("not_inspected_4w")
    return out.withColumn("percent_4w", rejection_percent(F.col("rejected_4w"), total))


def weekly_rejection_change(tables: PlantTables) -> DataFrame:
    """Week-on-week change of each site's rejected percentage, with the number widget rules."""
    hist = weekly_quality_history(tables)
    w = Window.partitionBy("packhouse_code").orderBy("iso_year", "iso_week")
    out = hist.select("packhouse_code", "iso_year", "iso_week",
                      F.col("percent_rejected").alias("value"))
    out = out.withColumn("previous", F.lag("value").over(w))
    return out.withColumn("percent", change_percent(F.col("value"), F.col("previous"))) \
              .withColumn("direction", change_direction(F.col("value"), F.col("previous")))


def first_sequence_per_pallet(tables: PlantTables) -> DataFrame:
    """The sequence that decides each pallet's packhouse, over all history."""
    cands = pallet_contents(tables).select("sequence_id", "pallet_key", "pallet_sequence_number",
                                           "packhouse_code", "packed_date_time")
    return first_sequences(cands).select("pallet_key", "sequence_id", "pallet_sequence_number",
                                         "packhouse_code")


def multi_site_pallets(tables: PlantTables) -> DataFrame:
    """Pallets whose sequences come from two or more packhouses, with the site they count at."""
    contents = pallet_contents(tables)
    spread = contents.groupBy("pallet_key").agg(
        F.count_distinct("packhouse_code").alias("sites"),
        F.count(F.lit(1)).alias("sequences"),
        F.min(F.struct(F.col("pallet_sequence_number").isNull().alias("n"),
                       F.col("pallet_sequence_number").alias("s"),
                       F.col("sequence_id").alias("i"),
                       F.col("packhouse_code").alias("site"))).alias("_first"))
    return spread.where(F.col("sites") >= 2).select(
        "pallet_key", "sites", "sequences", F.col("_first.site").alias("assigned_site"))


def _all_counted(tables: PlantTables) -> DataFrame:
    """Full pallets over all history at their first sequence's site, with flags."""
    return _counted_pallets(tables, tables.pallet_sequences)


def qc_bucket_anomalies(tables: PlantTables) -> DataFrame:
    """Full pallets counted in no inspection bucket or in two, per packhouse."""
    counted = _all_counted(tables)
    buckets = F.col("passed") + F.col("rejected") + F.col("not_inspected")
    return counted.groupBy("packhouse_code").agg(
        F.count(F.lit(1)).alias("pallets"),
        F.count(F.when(buckets == 0, 1)).alias("no_bucket"),
        F.count(F.when(buckets == 2, 1)).alias("two_buckets"))


def daily_pallets_packed(tables: PlantTables) -> DataFrame:
    """Full pallets per packhouse and business date of their first sequence, with outcomes."""
    counted = _all_counted(tables).where(F.col("packed_date_time").isNotNull()) \
        .withColumn("business_date", cal.business_date_col(F.col("packed_date_time")))
    return counted.groupBy("packhouse_code", "business_date").agg(
        F.count(F.lit(1)).alias("pallets"),
        F.sum("passed").cast("long").alias("passed"),
        F.sum("rejected").cast("long").alias("rejected"),
        F.sum("not_inspected").cast("long").alias("not_inspected"))


def inspection_outcomes(tables: PlantTables) -> DataFrame:
    """Per inspection id: pallets covered, passed, failed, other, first and last update."""
    p = tables.pallets.where(F.col("ppecb_inspection_id").isNotNull())
    return p.groupBy("ppecb_inspection_id").agg(
        F.count(F.lit(1)).alias("pallets"),
        F.count(F.when(F.col("qc_result_status") == PASSED, 1)).alias("passed"),
        F.count(F.when(F.col("qc_result_status") == FAILED, 1)).alias("failed"),
        F.count(F.when(F.col("qc_result_status").isNull()
                       | ~F.col("qc_result_status").isin(PASSED, FAILED), 1)).alias("other"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"))


def approx_distinct_pallets_weekly(tables: PlantTables, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct pallets per packhouse and ISO week, from theta sketches.

    A theta sketch is exact until it holds ``2**lg_nom_entries`` keys and then
    has a relative standard error of about ``1/sqrt(2**lg_nom_entries)``
    (0.8% at 14).  Sketches merge, so weekly sketches can be stored and
    unioned for any longer span without rescanning sequences.
    """
    rows = pallet_contents(tables).where(F.col("packed_date_time").isNotNull())
    rows = rows.withColumn("iso_year", cal.iso_year_col(F.col("packed_date_time")).cast("int")) \
               .withColumn("iso_week", cal.iso_week_col(F.col("packed_date_time")).cast("int"))
    sketches = rows.groupBy("packhouse_code", "iso_year", "iso_week").agg(
        F.theta_sketch_agg("pallet_key", lg_nom_entries).alias("sketch"))
    return sketches.select("packhouse_code", "iso_year", "iso_week",
                           F.theta_sketch_estimate("sketch").cast("double")
                           .alias("pallets_estimate"))



def pallet_contents_report(tables: PlantTables) -> DataFrame:
    """Each surviving pallet sequence with its pallet and producing packhouse."""
    return pallet_contents(tables)


def farm_quality(tables: PlantTables) -> DataFrame:
    """How much of each farm's packed fruit was rejected or found defective, per month of packing.

    Cartons on full pallets count for the farm of their run.  A pallet's fruit
    samples are divided among its rows by cartons; percentages without a divisor
    are NULL.
    """
    farms = tables.production_runs.select(F.col("id").alias("production_run_id"), "farm_code")
    samples = tables.pallet_samples.where("fruit_defective IS NOT NULL") \
        .groupBy(F.col("pallet_number").alias("pallet_key")).agg(
            F.sum("fruit_checked").alias("_checked"), F.sum("fruit_defective").alias("_defective"))
    verdicts = full_pallets(tables.pallets).select(F.col("pallet_number").alias("pallet_key"), "qc_result_status")
    rows = sequence_sites(tables).select("pallet_key", "production_run_id", "packed_date_time", "carton_quantity") \
        .join(farms, "production_run_id").join(verdicts, "pallet_key").join(samples, "pallet_key", "left")
    share = F.try_divide(F.col("carton_quantity"), F.sum("carton_quantity").over(Window.partitionBy("pallet_key")))
    cartons, verdict = F.col("carton_quantity"), F.col("qc_result_status")
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    return rows.withColumn("_share", share) \
        .groupBy("farm_code", F.trunc("packed_date_time", "month").alias("month")).agg(
            total(cartons, "long").alias("cartons"),
            total(F.when(verdict.isin(PASSED, FAILED), cartons), "long").alias("judged"),
            total(F.when(verdict == FAILED, cartons), "long").alias("rejected"),
            total(F.col("_checked") * F.col("_share"), "double").alias("checked"),
            total(F.col("_defective") * F.col("_share"), "double").alias("defective")) \
        .select("farm_code", "month", "cartons", "judged", "rejected",
                (100 * F.try_divide(F.col("rejected"), F.col("judged"))).alias("percent_rejected"), "checked",
                "defective", (100 * F.try_divide(F.col("defective"), F.col("checked"))).alias("percent_defective"))
