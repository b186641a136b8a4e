"""Small made-up documents, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the river of stone and a lamp in green fields where Idle ships, sleep under cold rain".split()


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    found = ["\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 9)))
             for _ in range(n)]
    found += [found[3], found[3], found[5] + " end", "\n\n\n", "", None, None, " \t ", "é" * 40 + " ß́",
              "\U0001f600 ​\x00 \xa0x\x1cy " * 9, " ".join(rng.choices(WORDS, k=9000)), "x" * 30_000]
    return found


def documents(spark: SparkSession, rows: list[str | None], clash: str = "length") -> DataFrame:
    """Documents numbered from 0, one without an id, two equal rows and a column named ``clash``."""
    data = [(k, text, "x") for k, text in enumerate(rows)]
    return spark.createDataFrame(data + [(None, "no id here", "x"), data[0]],
                                 f"doc_id bigint, text string, {clash} string").repartition(3)
