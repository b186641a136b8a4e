"""Build small plant tables from partial rows (made-up data for tests)."""

from tipline.sources.tables import SCHEMAS, PlantTables


def frame(spark, name, rows):
    """``rows`` are dicts naming some columns; the rest are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows):
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return PlantTables.from_frames(spark, frames)
