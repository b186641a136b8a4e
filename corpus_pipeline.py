"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.  ``run`` stores the result of each
stage as Parquet in the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipline.llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from tipline.llm.common import read_table, tokenizer_file, unused
from tipline.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = jobs.toxicity_model(spark, tables_dir, docs)
    score = unused(docs, "toxicity")
    return toxicity.score_texts(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages; those left without any text are dropped."""
    removed = unused(docs, "n_removed")
    return line_dedup.remove_repeated_lines(docs, removed) \
        .where((F.col(removed) == 0) | F.col("text").rlike(r"\S")) \
        .withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast("long"))
                    .otherwise(F.col("n_chars"))).drop(removed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all remaining text in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
