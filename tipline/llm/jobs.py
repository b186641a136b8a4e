"""Ready-to-run text jobs taking ``(spark, tables_dir)`` with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipline.llm import (collocations, decontamination, line_dedup, packing, quality, secret_scan, sharding,
                         simhash, token_counts, token_files, toxicity, whitening)
from tipline.llm.common import read_table, tokenizer_file
from tipline.session import run_folder

# Every fifth document by a hash of its id; a row without an id is not held out.
HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.report_secrets(read_table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and describe each document as read back from them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).drop("ids")


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """The model learnt from ``docs`` and the labels that are not held out."""
    return toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(f"NOT {HELD_OUT}"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth label is held out for evaluation."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.score_texts(docs, toxicity_model(spark, tables_dir, docs)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_texts(read_table(spark, tables_dir, "documents"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24, of near equal bytes, and its place there."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    rows, fit, error = whitening.whiten(read_table(spark, tables_dir, "embeddings"), 8)
    explained = F.array(*[F.lit(float(v) / fit.trace) for v in fit.variances]).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                       F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of each language."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
