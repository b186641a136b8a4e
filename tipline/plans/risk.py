"""Rejection risk of full pallets that still await an inspection verdict."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.operators.joins import pallet_contents
from tipline.plans.quality import FAILED, FULL, PASSED, first_sequences
from tipline.sources.tables import PlantTables

FEATURES = ("site_rate", "farm_rate", "run_rate", "sequences", "sites", "runs", "cartons",
            "pack_hour")


def pallet_features(tables: PlantTables) -> DataFrame:
    """One row per full pallet: its verdict label (if any) and descriptive features."""
    contents = pallet_contents(tables).where(F.col("build_status") == FULL)
    seqs = tables.pallet_sequences.select(F.col("id").alias("sequence_id"), "production_run_id")
    runs = tables.production_runs.select(F.col("id").alias("production_run_id"), "farm_code")
    rows = contents.join(seqs, "sequence_id").join(runs, "production_run_id", "left")
    per = rows.groupBy("pallet_key").agg(
        F.count(F.lit(1)).cast("double").alias("sequences"),
        F.count_distinct("packhouse_code").cast("double").alias("sites"),
        F.count_distinct("production_run_id").cast("double").alias("runs"),
        F.first("qc_result_status").alias("status"),
        F.first("ppecb_inspection_id").alias("inspection"))
    first = first_sequences(contents.select("sequence_id", "pallet_key", "pallet_sequence_number",
                                            "packhouse_code", "packed_date_time"))
    main = first.join(seqs, "sequence_id").join(runs, "production_run_id", "left")
    pallets = tables.pallets.select(F.col("pallet_number").alias("pallet_key"),
                                    F.col("carton_quantity").cast("double").alias("cartons"))
    out = per.join(main.select("pallet_key", "packhouse_code", "farm_code", "production_run_id",
                               F.hour("packed_date_time").cast("double").alias("pack_hour")),
                   "pallet_key").join(pallets, "pallet_key")
    label = F.when(F.col("status") == FAILED, 1.0).when(F.col("status") == PASSED, 0.0)
    return out.withColumn("label", label)


def _rates(train: DataFrame, key: str, name: str) -> DataFrame:
    """Failure sums and counts per key value, from training pallets only."""
    return train.groupBy(key).agg(F.sum("label").alias(f"{name}_s"),
                                  F.count(F.lit(1)).alias(f"{name}_n"))


def _encode(df: DataFrame, train: DataFrame, prior: float, own_label: bool,
            weight: float = 50.0) -> DataFrame:
    """Smoothed failure rate of each pallet's site, farm and run.

    For training pallets (``own_label``) the pallet's own verdict is left out
    of its rates, so the model cannot learn from its own label.
    """
    for key, name in (("packhouse_code", "site_rate"), ("farm_code", "farm_rate"),
                      ("production_run_id", "run_rate")):
        df = df.join(_rates(train, key, name), key, "left")
        s = F.coalesce(F.col(f"{name}_s"), F.lit(0.0))
        n = F.coalesce(F.col(f"{name}_n"), F.lit(0))
        if own_label:
            own = F.col(f"{name}_n").isNotNull()  # a null key has no rate to leave the label out of
            s, n = F.when(own, s - F.col("label")).otherwise(s), F.when(own, n - 1).otherwise(n)
        df = df.withColumn(name, (s + F.lit(prior * weight)) / (n + F.lit(weight))) \
               .drop(f"{name}_s", f"{name}_n")
    return df.fillna(0.0, subset=["cartons", "pack_hour"])


def fit_rejection_model(train: DataFrame):
    """Regularised logistic regression on leave-one-out rates plus pallet shape."""
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    encoded = _encode(train, train, prior, own_label=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1,
                           standardization=True)])
    return pipeline.fit(encoded), prior


def score(model, prior: float, train: DataFrame, rows: DataFrame) -> DataFrame:
    scored = model.transform(_encode(rows, train, prior, own_label=False))
    return scored.withColumn("failure_probability", vector_to_array("probability")[1])


def pallet_rejection_risk(tables: PlantTables) -> DataFrame:
    """Chance of failing inspection for each full pallet that has not been inspected.

    Trained on full pallets judged exactly PASSED or FAILED; the encodings
    and the model are fitted on those alone.
    """
    feats = pallet_features(tables)
    train = feats.where(F.col("label").isNotNull()).cache()
    model, prior = fit_rejection_model(train)
    pending = feats.where(F.col("label").isNull() & F.col("inspection").isNull())
    return score(model, prior, train, pending).select(
        F.col("pallet_key").alias("pallet_number"), "packhouse_code", "farm_code",
        "failure_probability")
