"""The domain joins: shift sites, weighted bins, pallet contents, run details.

Fact tables (bins, pallet sequences) are joined to dimensions that are usually
small; Spark broadcasts them by their measured size, or shuffles.  The one
fact-to-fact join, sequences to pallets, is a shuffle join on the pallet key.

Streams are planned from estimates, which for tables joined to each other are their
sizes multiplied.  So streamed rows are joined to one table after another: each is
then broadcast or shuffled by its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.sources.tables import PlantTables


def pallet_key_col(pallet_number: str = "pallet_number",
                   scrapped: str = "scrapped_pallet_number"):
    """A sequence's pallet key: its pallet number, else the scrapped pallet number."""
    return F.coalesce(F.col(pallet_number), F.col(scrapped))


def shift_sites(shifts: DataFrame, shift_types: DataFrame, resources: DataFrame) -> DataFrame:
    """Each shift with its packhouse code and shift kind (inner joins)."""
    st = shift_types.select(F.col("id").alias("shift_type_id"), "packhouse_resource_id",
                            F.col("day_night_or_custom").alias("shift_kind"))
    rs = resources.select(F.col("id").alias("packhouse_resource_id"),
                          F.col("resource_code").alias("packhouse_code"))
    return shifts.join(st, "shift_type_id").join(rs, "packhouse_resource_id") \
                 .drop("packhouse_resource_id")


def site_kinds(tables: PlantTables, rows: DataFrame | None = None) -> DataFrame:
    """Shift type id to packhouse code and kind, or ``rows`` with those of their shift type."""
    st = tables.shift_types.select(F.col("id").alias("shift_type_id"), "packhouse_resource_id",
                                   F.col("day_night_or_custom").alias("shift_kind"))
    rs = tables.resources.select(F.col("id").alias("packhouse_resource_id"),
                                 F.col("resource_code").alias("packhouse_code"))
    kinds = st if rows is None else rows.join(st, "shift_type_id")
    return kinds.join(rs, "packhouse_resource_id").drop("packhouse_resource_id")


def shift_dimension(tables: PlantTables, shifts: DataFrame | None = None,
                    sites=None) -> DataFrame:
    """Shifts (all, or the given subset) with site and kind, optionally only listed sites.

    ``shifts`` may also be streamed bins with the columns of their shift.
    """
    base = (tables.shifts if shifts is None else shifts).withColumnRenamed("id", "shift_id")
    dim = site_kinds(tables, base) if base.isStreaming else base.join(site_kinds(tables), "shift_type_id")
    if sites is not None:
        dim = dim.where(F.col("packhouse_code").isin(list(sites)))
    return dim


def product_weights(tables: PlantTables, rows: DataFrame | None = None) -> DataFrame:
    """Raw product id to commodity code and weight in equivalent bins (inner joins).

    Given ``rows``, these are returned with the code and weight of their product.
    """
    products = tables.rmt_products.select(F.col("id").alias("rmt_product_id"),
                                          F.col("rmt_variety_id"))
    varieties = tables.rmt_varieties.select(F.col("id").alias("rmt_variety_id"),
                                            F.col("commodity_id"))
    commodities = tables.commodities.select(F.col("id").alias("commodity_id"), "commodity_code",
                                            F.col("equivalent_bins").alias("weight"))
    known = products if rows is None else rows.join(products, "rmt_product_id")
    return known.join(varieties, "rmt_variety_id").join(commodities, "commodity_id") \
                .drop("rmt_variety_id", "commodity_id")


def weighted_bins(tables: PlantTables, shift_dim: DataFrame | None = None,
                  bins: DataFrame | None = None, bin_columns: tuple[str, ...] = ()) -> DataFrame:
    """Bins with shift, packhouse, kind and equivalent-bin weight; orphans drop.

    The shift comes from ``shift_id``, never from the tip time.  ``shift_dim``
    is a shift dimension from :func:`shift_dimension` (all shifts by default),
    reduced to the columns the caller needs.  Repeated bins rows stay repeated.
    """
    dim = shift_dimension(tables).select("shift_id", "packhouse_code", "shift_kind") \
        if shift_dim is None else shift_dim
    facts = (tables.bins if bins is None else bins).select(
        F.col("id").alias("bin_id"), "shift_id", "rmt_product_id", "tipped_date_time",
        *bin_columns)
    placed = facts.join(dim, "shift_id")
    return product_weights(tables, placed) if placed.isStreaming else \
        placed.join(product_weights(tables), "rmt_product_id")


def run_sites(tables: PlantTables) -> DataFrame:
    """Production run id to the code of its packhouse (runs whose packhouse exists)."""
    runs = tables.production_runs.select(F.col("id").alias("production_run_id"),
                                         "packhouse_resource_id")
    rs = tables.resources.select(F.col("id").alias("packhouse_resource_id"),
                                 F.col("resource_code").alias("packhouse_code"))
    return runs.join(rs, "packhouse_resource_id").select("production_run_id", "packhouse_code")


def known_products(sequences: DataFrame, tables: PlantTables) -> DataFrame:
    """Sequences whose finished-goods product exists (a semi-join)."""
    products = tables.fg_products.select(F.col("id").alias("fg_product_id"))
    return sequences.join(products, "fg_product_id", "left_semi")


def sequence_sites(tables: PlantTables, sequences: DataFrame | None = None) -> DataFrame:
    """Sequences with their pallet key and producing packhouse, known products only."""
    seqs = (tables.pallet_sequences if sequences is None else sequences) \
        .withColumn("pallet_key", pallet_key_col())
    seqs = known_products(seqs, tables)
    return seqs.join(run_sites(tables), "production_run_id")


def pallet_contents(tables: PlantTables, sequences: DataFrame | None = None,
                    pallets: DataFrame | None = None) -> DataFrame:
    """Each surviving sequence joined to its pallet and producing packhouse.

    A sequence survives when its pallet key (pallet number, else scrapped
    number) names a pallet, its run's packhouse exists and its product
    exists.  Pallet columns come from the matched pallet.
    """
    seqs = sequence_sites(tables, sequences)
    pal = (tables.pallets if pallets is None else pallets).select(
        F.col("pallet_number").alias("pallet_key"), "build_status", "qc_result_status",
        "ppecb_inspection_id")
    return seqs.join(pal, "pallet_key").select(
        F.col("id").alias("sequence_id"), "pallet_key", "pallet_sequence_number",
        "packhouse_code", "packed_date_time", "build_status", "qc_result_status",
        "ppecb_inspection_id")


def run_details(tables: PlantTables, runs: DataFrame | None = None) -> DataFrame:
    """Runs with their statistics row, if any (left join keeps every run).

    The lookup tables for class, treatment, track indicator and size are not
    part of the plant extract, so their ids stand in for the codes.
    """
    base = tables.production_runs if runs is None else runs
    stats = tables.production_run_stats.select(
        "production_run_id", "bins_tipped", "bins_tipped_weight", "cartons_printed",
        "cartons_weight", "pallets_completed")
    return base.withColumnRenamed("id", "production_run_id") \
               .join(stats, "production_run_id", "left")
