"""Quality rules for web text, evaluated in plain Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import settled

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Frequent words of English, German, French and Spanish.
STOP_WORDS = """
a an and are at be by for from in is it of on or that the this to was with
auf das dem den der die ein eine für ist mit nicht sich und von zu
au ce dans de des du en est et il la le les pas que qui un une
como con del el los las no para por se su una y
""".split()

# Measure of a text, lowest and highest value that is accepted.
RULES = [
    ("n_words", 20, None),
    ("repeated_word_share", None, 0.3),
    ("mean_word_chars", 2, 15),
    ("symbols_per_word", None, 0.3),
    ("shouted_word_share", None, 0.3),
    ("stop_word_share", 0.03, None),
    ("repeated_line_share", None, 0.5),
]


def _pairs(items: str, step: int, join) -> Column:
    """``join`` of each element with the one ``step`` places on."""
    n = F.greatest(F.size(items) - step, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(1 + step), n), join)


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and shares that the rules are about.

    ``n_repeat_words`` counts the words that lie in a window of eight words
    found at least twice in the text.  A null text has no words.
    """
    own = docs.columns
    text = F.coalesce("text", F.lit(""))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words",
              "n_shouted"]
    # Each step uses the arrays of the one before more than once, so it is a projection of its own.
    d = docs.select(*own, text.alias("_text")) \
        .select(*own, "_text", F.array_remove(F.split("_text", f"[{SPACE}]+"), "").alias("_words"),
                F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE}]")).alias("_lines"))
    d = d.select(
        *own, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long")
        .alias("n_stop_words"),
        F.size(F.filter("_words", lambda w: w.rlike(r"^\p{Lu}{2,}"))).cast("long").alias("n_shouted"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    for step in (1, 2, 4):
        d = d.select(*own, *counts, _pairs("_hashes", step, lambda a, b: F.xxhash64(a, b))
                     .alias("_hashes"))
    repeated = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    d = d.select(*own, *counts, F.when(repeated, F.sort_array(F.transform(
        "_hashes", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))).alias("_sorted"))
    d = d.select(*own, *counts, F.sort_array(F.array_distinct(F.flatten(_pairs(
        "_sorted", 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["k"], b["k"]))
        .otherwise(F.array().cast("array<int>")))))).alias("_starts"))
    covered = F.aggregate(_pairs("_starts", 1, lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW))),
                          F.lit(REPEAT_WINDOW), lambda n, k: n + k)
    d = d.select(*own, *counts, settled(F.coalesce(covered, F.lit(0)).cast("long"))
                 .alias("n_repeat_words"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return d.select(
        "*", (F.col("n_repeat_words") / words).alias("repeated_word_share"),
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_shouted") / words).alias("shouted_word_share"),
        (F.col("n_stop_words") / words).alias("stop_word_share"),
        (F.col("n_dup_lines") / lines).alias("repeated_line_share"))


def broken_rules(rules: list[tuple[str, float | None, float | None]] = RULES) -> Column:
    """The names of the rules that a measured text breaks, as one array expression."""
    broken = []
    for name, lowest, highest in rules:
        if lowest is not None:
            broken.append(F.when(F.col(name) < lowest, F.lit(f"{name} below {lowest}")))
        if highest is not None:
            broken.append(F.when(F.col(name) > highest, F.lit(f"{name} above {highest}")))
    return F.array_compact(F.array(*broken))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measures of each row's text, ``broken`` rules, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30% of their words
    in repeated windows.  Columns of ``docs`` that share a name with a measure
    are left out, as is the text.  An empty table gives no rows.
    """
    return measure_texts(docs.select("doc_id", "text")).drop("text") \
        .withColumn("broken", broken_rules()) \
        .withColumn("base_failed", (F.col("n_words") < 20)
                    | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
