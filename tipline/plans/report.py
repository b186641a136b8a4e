"""Run report texts with bound parameters, and turn report rows into labelled items."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipline.functions.measures import format_measure, metric_label
from tipline.sources.tables import PLANT_TABLES, PlantTables

# Example report: tipped bins and crates per packhouse and shift kind on the
# business date of :as_of.
DAILY_SITE_REPORT = """
SELECT r.resource_code AS packhouse_code, st.day_night_or_custom AS shift_kind,
       count(*) AS bins, CAST(coalesce(sum(c.equivalent_bins), 0) AS DOUBLE) AS crates
FROM bins b
JOIN shifts s ON s.id = b.shift_id
JOIN shift_types st ON st.id = s.shift_type_id
JOIN resources r ON r.id = st.packhouse_resource_id
JOIN rmt_products p ON p.id = b.rmt_product_id
JOIN rmt_varieties v ON v.id = p.rmt_variety_id
JOIN commodities c ON c.id = v.commodity_id
WHERE b.tipped_date_time >= to_date(:as_of - INTERVAL 7 HOURS) + INTERVAL 7 HOURS
  AND b.tipped_date_time < to_date(:as_of - INTERVAL 7 HOURS) + INTERVAL 31 HOURS
GROUP BY r.resource_code, st.day_night_or_custom
"""


def sql_report(tables: PlantTables, text: str, **params) -> DataFrame:
    """Run ``text`` with named parameters (``:name``) over the plant tables under their names.

    Parameters are bound as literals by Spark, never spliced into the text, and
    the statement is planned by Catalyst like any DataFrame query.  The names are
    views only while the text is resolved; views that the session had under them
    are put back.
    """
    catalog = tables.spark.catalog
    before = {name: tables.spark.table(name) for name in PLANT_TABLES
              if catalog.tableExists(name) and catalog.getTable(name).isTemporary}
    for name in PLANT_TABLES:
        tables[name].createOrReplaceTempView(name)
    try:
        return tables.spark.sql(text, args=params)
    finally:
        for name in PLANT_TABLES:
            catalog.dropTempView(name)
        for name, view in before.items():
            view.createOrReplaceTempView(name)


def report_items(report: DataFrame, keys: Sequence[str], labels: Mapping[str, str] | None = None) -> DataFrame:
    """One ``(position, label, value)`` row per row of ``report`` and column that is no key.

    Labels come from the column names (``percent_packed`` gives ``% Packed``)
    unless ``labels`` has one.  Whole numbers are shown as they are, other
    numbers with two decimals; NULL keeps its row.
    """
    items = []
    for field in report.schema.fields:
        if field.name in keys:
            continue
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.FractionalType) or \
                isinstance(field.dataType, T.DecimalType) and field.dataType.scale > 0:
            value = F.coalesce(format_measure(value), value.cast("string"))
        items.append(F.struct(F.lit(len(items) + 1).alias("position"),
                              metric_label(F.lit(field.name), labels).alias("label"),
                              value.cast("string").alias("value")))
    return report.select(*keys, F.inline(F.array(*items)))
