"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipline.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later steps read the stored rows, so costly work before this point runs
    once and survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def settled(value: Column) -> Column:
    """``value``, worked out in the step that it is selected in and not again.

    Spark copies plain expressions into every filter that comes after them, and
    their parts with them.  It leaves alone what looks as if it could change.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
