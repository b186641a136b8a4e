"""JSON payload builders for keyed KPI events.

Dashboard payloads mix strings and numbers inside one array, which a Spark
array cannot hold, so each value is rendered to JSON text by Spark's own JSON
writer and the texts are joined.  All of it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(value: Column) -> Column:
    """JSON text of one scalar (string, number, boolean or NULL as ``null``)."""
    wrapped = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))


def json_text(text: str) -> Column:
    return json_value(F.lit(text))


def json_array(*items: Column) -> Column:
    """JSON array text from JSON texts."""
    return F.concat(F.lit("["), F.concat_ws(",", *items), F.lit("]"))


def json_object(**fields: Column) -> Column:
    """JSON object text from field names and JSON texts, in the given order."""
    parts = [F.concat(F.lit(f'"{name}":'), value) for name, value in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def label_value_items(pairs: list[tuple[str, Column]]) -> Column:
    """``[{"label": ..., "value": ...}, ...]`` as JSON text, values as given JSON texts."""
    return json_array(*[json_object(label=json_text(label), value=value) for label, value in pairs])


def event_id(metric: str, key: Column) -> Column:
    """The event id ``<metric>_<key>``."""
    return F.concat(F.lit(f"{metric}_"), key)


def ordered_json_array(items: Column, position: Column) -> Column:
    """N1 as an aggregate: JSON array of ``items`` texts ordered by ``position``.

    Use inside ``groupBy(...).agg``; one array per group.
    """
    collected = F.array_sort(F.collect_list(F.struct(position.alias("p"), items.alias("j"))))
    return F.concat(F.lit("["), F.array_join(F.transform(collected, lambda x: x["j"]), ","),
                    F.lit("]"))
