"""Removal of passages of lines that an earlier document already has.

Three consecutive lines form a window.  The first occurrence of a window in
the corpus, in order of ``doc_id`` and place, stays; the lines that later
occurrences cover are removed.  Windows overlap, so a repeated passage of any
length of three lines or more goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _lines(text: Column) -> Column:
    """``number, words`` of the lines with words, white space around them removed."""
    numbered = F.transform(F.split(text, "\n"), lambda line, k: F.struct(
        k.alias("number"), F.regexp_replace(line, r"^\s+|\s+$", "").alias("words")))
    return F.filter(numbered, lambda line: line["words"] != "")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, removed``: line numbers (from 0) that repeat an earlier passage.

    Blank lines take no part in windows and are never removed.  A text of one
    or two lines is one window.  Documents without repeated lines have no row.
    Rows equal in id and text count as one document.
    """
    hashed = docs.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines")) \
        .select("doc_id", "text_hash", F.transform("lines", lambda s: s["number"]).alias("numbers"),
                F.transform("lines", lambda s: F.xxhash64(s["words"])).alias("hashes"))
    # A window is known by the hash of its middle line and one of all its lines.
    starts = F.when(F.size("hashes") > 0, F.sequence(
        F.lit(1), F.greatest(F.size("hashes") - WINDOW + 1, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    windows = hashed.select("doc_id", "text_hash", "numbers", "hashes", F.explode(starts).alias("at")) \
        .select("doc_id", "text_hash", F.slice("numbers", F.col("at"), F.lit(WINDOW)).alias("numbers"),
                F.slice("hashes", F.col("at"), F.lit(WINDOW)).alias("own")) \
        .select("doc_id", "text_hash", "numbers", F.xxhash64("own").alias("window"),
                F.get("own", F.lit(1)).alias("middle"))
    place = F.struct("doc_id", "text_hash", F.get("numbers", F.lit(0)).alias("number"))
    first = windows.groupBy("window", "middle") \
        .agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first != last").drop("last")
    later = windows.join(first, (windows.window == first.window)
                         & windows.middle.eqNullSafe(first.middle)).where(place != F.col("first"))
    return later.select("doc_id", "text_hash", F.explode("numbers").alias("number")) \
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("number")).alias("removed"))


def remove_repeated_lines(docs: DataFrame, count: str = "n_removed") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the number of lines removed.

    Every row is returned.  Texts without repeated passages, null and empty
    texts stay as they are; a text that repeats others entirely becomes empty
    but for its blank lines.  The column ``count`` replaces one of that name.
    """
    own = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    found = repeated_lines(docs)
    kept = F.array_join(F.transform(F.filter(
        F.transform(F.split("row.text", "\n"), lambda line, k: F.struct(line.alias("line"), k.alias("k"))),
        lambda s: ~F.array_contains("removed", s["k"])), lambda s: s["line"]), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return own.join(found, own["row.doc_id"].eqNullSafe(found["doc_id"])
                    & (own["text_hash"] == found["text_hash"]), "left").select(
        *[text.alias("text") if c == "text" else F.col("row")[c].alias(c)
          for c in docs.columns if c != count],
        F.coalesce(F.size("removed"), F.lit(0)).alias(count))
