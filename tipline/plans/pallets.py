"""Pallet history: states over time, repacked cartons and recalls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.functions import calendar as cal
from tipline.operators.graph import connected_components, fewest_steps
from tipline.operators.history import state_periods
from tipline.operators.joins import pallet_key_col
from tipline.plans.quality import FAILED, FULL, PASSED, first_sequence_per_pallet
from tipline.sources.tables import PlantTables

PALLET_STATE = ("build_status", "qc_result_status", "ppecb_inspection_id", "carton_quantity")


def carton_moves(tables: PlantTables) -> DataFrame:
    """``(source, target)``: pallets between which cartons were moved, each pair once."""
    return tables.pallet_sequences.where(F.col("pallet_number") != F.col("scrapped_pallet_number")) \
        .select(F.col("scrapped_pallet_number").alias("source"), F.col("pallet_number").alias("target")) \
        .distinct()


def pallet_repack_chains(tables: PlantTables) -> DataFrame:
    """Group pallet numbers linked by sequences moved from a scrapped pallet to a new one.

    Every sequence carrying both a pallet number and a different scrapped
    pallet number links the two; a chain is a connected group, named by its
    smallest pallet number (byte-wise order).
    """
    comps = connected_components(carton_moves(tables), "source", "target")
    return comps.select(F.col("node").alias("pallet_number"), F.col("component").alias("chain_id"),
                        F.col("size").alias("chain_size"))


def recall_trace(tables: PlantTables, farms: Sequence[str] | None = None) -> DataFrame:
    """Every pallet that a farm's fruit is on or may have come to, for a recall.

    A farm reaches the pallets that hold cartons from its runs (0 moves), and
    every pallet that took cartons from a pallet it reaches.  ``moves`` is the
    fewest moves from a pallet holding the farm; ``cartons`` counts the farm's
    own cartons on the pallet.  All farms are traced unless ``farms`` lists some.
    """
    runs = tables.production_runs.where(F.col("farm_code").isNotNull()).select(
        F.col("id").alias("production_run_id"), "farm_code")
    if farms is not None:
        runs = runs.where(F.col("farm_code").isin(list(farms)))
    own = tables.pallet_sequences.select(pallet_key_col().alias("pallet_number"), "production_run_id",
                                         "carton_quantity") \
        .where(F.col("pallet_number").isNotNull()).join(runs, "production_run_id") \
        .groupBy("farm_code", "pallet_number").agg(F.sum("carton_quantity").alias("cartons"))
    reached = fewest_steps(own.select("farm_code", "pallet_number"), carton_moves(tables))
    return own.select("farm_code", "pallet_number", F.lit(0).alias("moves"),
                      F.coalesce("cartons", F.lit(0)).cast("long").alias("cartons")) \
        .unionByName(reached.select("farm_code", "pallet_number", F.col("steps").alias("moves"),
                                    F.lit(0).cast("long").alias("cartons")))


def pallet_state_periods(tables: PlantTables) -> DataFrame:
    """How long each pallet was in each state: status, verdict, inspection and cartons."""
    return state_periods(tables.pallet_changes, ["pallet_number"], "changed_at", "id", PALLET_STATE)


def pallets_at(periods: DataFrame, at) -> DataFrame:
    """The ``pallets`` table as it stood at an instant, from stored state periods.

    Put it into :meth:`PlantTables.with_frames` to run any quality report as of then.
    """
    t = F.lit(cal.as_datetime(at)).cast("timestamp_ntz")
    return periods.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))) \
        .select("pallet_number", *PALLET_STATE, F.col("valid_from").alias("updated_at"))


def inspection_turnaround(tables: PlantTables) -> DataFrame:
    """Wait from a full pallet to its verdict, per packhouse and ISO week of filling up.

    A pallet is full from its first ``FULL`` change on, and judged by the changes
    from then on that carry a PASSED or FAILED verdict.  ``overturned`` pallets
    have had both.  The median is exact, over the distinct waits of one packhouse
    and week.
    """
    at, verdict = F.col("changed_at"), F.col("qc_result_status")
    filled = tables.pallet_changes.where(F.col("build_status") == FULL) \
        .groupBy("pallet_number").agg(F.min(at).alias("full_at"))
    judged = tables.pallet_changes.where(verdict.isin(PASSED, FAILED)) \
        .join(filled, "pallet_number").where(at >= F.col("full_at")) \
        .groupBy("pallet_number").agg(F.min(at).alias("judged_at"), F.min(verdict).alias("_low"),
                                      F.max(verdict).alias("_high"))
    sites = first_sequence_per_pallet(tables).select(F.col("pallet_key").alias("pallet_number"),
                                                     "packhouse_code")
    wait = F.timestamp_diff("MICROSECOND", F.col("full_at"), F.col("judged_at"))
    return filled.join(sites, "pallet_number").join(judged, "pallet_number", "left").groupBy(
        "packhouse_code", cal.iso_year_col(F.col("full_at")).cast("int").alias("iso_year"),
        cal.iso_week_col(F.col("full_at")).cast("int").alias("iso_week")).agg(
        F.count(F.lit(1)).alias("pallets"), F.count("judged_at").alias("judged"),
        (F.median(wait) / 3_600_000_000).alias("median_wait_hours"),
        F.count(F.when(F.col("_low") != F.col("_high"), 1)).alias("overturned"))
