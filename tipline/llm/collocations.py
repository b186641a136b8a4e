"""Phrases whose words occur together far more often than by chance.

Words are counted first, and each frequent one gets a number: 1 for the most
frequent.  A phrase belongs to its rarest word, the leftmost if that comes more than
once.  So every place of a text sends its word with the words around it, up to four
on each side and only as far as they are more frequent; most places send few or none.
Equal places of a task travel as one, and what travels grows with the text.

All places of a word meet in one group, which counts the phrases that hold the word.
Frequent words have few different places, as few words are more frequent, and rare
ones few places at all, so no word makes its group large.  Words are compared by
64-bit hashes of language and word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipline.llm.common import durable

DEPTH = 5
NO_LANGUAGE = "und"
# Upper-case ASCII letters become small, tabs spaces, and what ends a piece of text a byte that UTF-8 never has.
_END = b"\xff"
_FOLD = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else 32 if b == 9 else b for b in range(256))
# Words read at once, different words remembered, and places gathered before they are sent or counted.
READ_WORDS, KNOWN_WORDS, HELD_PLACES = 500_000, 500_000, 1_000_000
# Groups that the places are dealt to by their word; each is counted at once.
GROUPS = 1024
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HASH_SEED = 42  # that of Spark's xxhash64


def split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of ``(lang, text)`` rows, with ``_END`` after each piece; long texts come a part at a time."""
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            for part in _parts((text.as_py() + _END).translate(_FOLD)):
                yield lang.as_py(), part.replace(_END, b" \xff ").split()


def _parts(text: bytes, length: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in parts of about ``length`` bytes, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + length)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def count_words(texts: DataFrame, least: int) -> DataFrame:
    """``lang, word, times`` of words that a language has ``least`` times; the others are summed under a null word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for lang, words in split_words(batches):
            found[lang].update(words)
            if sum(map(len, found.values())) > KNOWN_WORDS:
                yield rows(found)
                found.clear()
        yield rows(found)

    def rows(found: dict[str, Counter]) -> pa.RecordBatch:
        listed = [(lang, word, n) for lang, words in found.items() for word, n in words.items() if word != _END]
        langs, words, times = zip(*listed) if listed else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()),
                                           pa.array(times, pa.int64())], ["lang", "word", "times"])

    counted = texts.mapInArrow(count, "lang string, word binary, times bigint") \
        .groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("times").alias("times"))
    return counted.groupBy("lang", F.when(F.col("times") >= least, F.col("word")).alias("word")) \
        .agg(F.sum("times").alias("times"))


def number_words(counted: DataFrame) -> np.ndarray:
    """Hashes of the words that ``count_words`` found frequent, the most frequent at 1; 0 stands for no word."""
    ordered = counted.where("word IS NOT NULL").select(word_hash().alias("hash"), "times") \
        .orderBy(F.desc("times"), "hash").select("hash").toArrow()
    return np.concatenate([[0], ordered.column(0).to_numpy()]).astype(np.int64).view(np.uint64)


def word_hash() -> Column:
    return F.xxhash64(F.concat_ws(" ", "lang", "word"))


class WordNumbers(dict):
    """Number of each word of one language; 0 for rare words and the end of a piece."""

    def __init__(self, lang: str, hashes: np.ndarray, numbers: np.ndarray):
        super().__init__({_END: 0})
        self.lang, self.hashes, self.numbers = lang.encode() + b" ", hashes, numbers

    def __missing__(self, word: bytes) -> int:
        found = np.uint64(xxhash.xxh64_intdigest(self.lang + word, _HASH_SEED))
        at = min(int(self.hashes.searchsorted(found)), len(self.hashes) - 1)
        number = self[word] = int(self.numbers[at]) if self.hashes[at] == found else 0
        return number


def read_numbers(batches: Iterator[pa.RecordBatch], hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of all words in runs that end with a 0, so that every frequent phrase lies in one run.

    ``hashes`` holds the hash of each numbered word, and 0 at first.
    """
    numbers = np.argsort(hashes)
    ordered, langs, parts, size = hashes[numbers], {}, [], 0
    for lang, words in split_words(batches):
        if lang not in langs:
            langs[lang] = WordNumbers(lang, ordered, numbers)
        parts.append(np.fromiter(map(langs[lang].__getitem__, words), np.uint32, len(words)))
        size += len(words)
        if size >= READ_WORDS:
            run = np.concatenate(parts)
            whole = 0 if run.all() else len(run) - int(np.argmin(run[::-1] != 0))
            if whole:
                yield run[:whole]
            parts, size = [run[whole:]], len(run) - whole
            if sum(map(len, langs.values())) > KNOWN_WORDS:
                langs.clear()
    if size:
        yield np.concatenate(parts)


def places(run: np.ndarray) -> list[np.ndarray]:
    """The word of each place, the four before it and the four after it, nearest first.

    The words around end before one that is rarer, on the left also before an equal
    one, and are 0 from there on.  Places without any are left out.
    """
    gap = np.zeros(DEPTH - 1, np.uint32)
    padded, columns = np.concatenate([gap, run, gap]), [run]
    for step, limit in ((-1, run), (1, run + np.uint32(1))):
        within = run > 0
        for k in range(1, DEPTH):
            other = padded[DEPTH - 1 + step * k:][:len(run)]
            within = within & (other > 0) & (other < limit)
            columns.append(np.where(within, other, np.uint32(0)))
    kept = np.flatnonzero(columns[1] | columns[DEPTH])
    return [c[kept] for c in columns]


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """One well-mixed number for each row of ``columns``."""
    mixed = reduce(lambda a, c: (a ^ a >> np.uint64(32)) * _FACTOR + c, columns[1:], columns[0].astype(np.uint64))
    mixed = (mixed ^ mixed >> np.uint64(32)) * _FACTOR
    return mixed ^ mixed >> np.uint64(32)


def _combined(columns: list[np.ndarray], times: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Each distinct row of ``columns`` once, with the sum of its ``times``."""
    keys = _keys(columns)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return [c[order[starts]] for c in columns], np.add.reduceat(times[order], starts)


def pack(columns: list[np.ndarray]) -> bytes:
    """Columns of small numbers, compressed; their first bytes come first, then their second ones and so on."""
    return zstandard.compress(np.stack(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes, size: int) -> np.ndarray:
    """The columns that ``pack`` was given, ``size`` numbers each, as rows of an array."""
    found = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(found.T).view("<u4").reshape(-1, size)


def send_places(texts: DataFrame, hashes) -> DataFrame:
    """``part, size, places``: the places of each group of words, packed, with how often a task met them.

    ``hashes`` is the broadcast array of the numbered words' hashes.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for run in read_numbers(batches, hashes.value):
            held.append(places(run))
            size += len(held[-1][0])
            if size >= HELD_PLACES:
                yield grouped(held)
                held, size = [], 0
        if size:
            yield grouped(held)

    def grouped(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held)]
        columns, times = _combined(columns, np.ones(len(columns[0]), np.uint32))
        part = (columns[0] % GROUPS).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        columns = [c[order] for c in (*columns, times)]
        parts, starts = np.unique(part[order], return_index=True)
        ends = [*starts[1:].tolist(), len(order)]
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), pa.array(ends - starts, pa.int32()),
             pa.array([pack([c[a:b] for c in columns]) for a, b in zip(starts, ends)], pa.binary())],
            ["part", "size", "places"])

    return texts.mapInArrow(send, "part int, size int, places binary")


def sort_suffixes(columns: list[np.ndarray], times: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(row, depth, count)`` of every prefix that at least ``least`` suffixes share.

    ``columns`` hold the words at each depth, 0 after the last one, and ``times`` how
    many suffixes a row stands for.  ``row`` is one that begins with the prefix.
    """
    todo = [(np.arange(len(times)), 0)]
    while todo:
        at, depth = todo.pop()
        if times[at].sum() < least:
            continue
        word = columns[depth][at]
        pivot = word[len(word) // 2]
        same = at[word == pivot]
        todo += [(at[word < pivot], depth), (at[word > pivot], depth)]
        count = int(times[same].sum())
        if pivot and count >= least:
            yield int(same[0]), depth + 1, count
            if depth + 1 < len(columns):
                todo.append((same, depth + 1))


def frequent_phrases(places: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Words and count of each phrase that at least ``least`` of a group's ``places`` hold.

    Phrases with as many words before their rarest one are found together: sorted by
    that word, then the words before it, nearest first, then those after it.
    """
    word, before, after, times = places[0], places[1:DEPTH], places[DEPTH:2 * DEPTH - 1], places[-1].astype(np.int64)
    for left in range(DEPTH):
        rows = np.flatnonzero(before[left - 1] if left else after[0])
        columns = [c[rows] for c in (word, *before[:left], *after[:DEPTH - 1 - left])]
        for row, depth, count in sort_suffixes(columns, times[rows], least):
            if depth > max(left, 1):
                found = [int(c[row]) for c in columns[:depth]]
                yield found[left:0:-1] + found[:1] + found[left + 1:], count


def count_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """``words, times, lang, word``: phrases of up to five words that a language has ``least`` times.

    ``words`` holds the hashes of a phrase's words; single words come with language
    and text.  Rows without words count all words of a language.  Every task holds
    16 bytes for each word that is frequent in a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = durable(count_words(texts, least))
    totals = counted.groupBy("lang").agg(F.sum("times").alias("times")) \
        .select(F.expr("cast(array() AS array<bigint>)").alias("words"), "times", "lang", F.lit("").alias("word"))
    singles = counted.where("word IS NOT NULL").select(
        F.array(word_hash()).alias("words"), "times", "lang", "word")
    shared = docs.sparkSession.sparkContext.broadcast(number_words(counted))

    def count(group: pa.Table) -> pa.Table:
        held = [unpack(packed.as_py(), size.as_py()) for packed, size in zip(group["places"], group["size"])]
        found = list(frequent_phrases(np.concatenate(held, axis=1), least))
        known = shared.value.view(np.int64)
        return pa.table({"words": pa.array([known[words].tolist() for words, _ in found], pa.list_(pa.int64())),
                         "times": pa.array([n for _, n in found], pa.int64())})

    found = send_places(texts, shared).groupBy("part").applyInArrow(count, "words array<bigint>, times bigint")
    return totals.unionByName(singles).unionByName(found, allowMissingColumns=True)


def mine_collocations(docs: DataFrame, least: int = 100, most: int = 2_000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` tightest phrases of each language.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line ends;
    words are what spaces and tabs separate.  A phrase of two to five words that
    occurs ``a >= least`` times is scored against chance, ``1000 a n / (l r)``, at the
    cut into two parts where that is lowest: ``l`` and ``r`` count the parts, ``n`` all
    words of the language.  A phrase that never occurs but inside one longer phrase
    is left out.  A null text has no words and a null language is ``und``; repeated rows
    count each time, and a table without frequent phrases gives no rows.
    """
    counted = durable(count_phrases(docs, least))
    totals = counted.where(F.size("words") == 0).groupBy("lang").agg(F.sum("times").alias("n"))
    singles = counted.where(F.size("words") == 1).select(F.col("words")[0].alias("_word"), "lang", "word")
    phrases = counted.where(F.size("words") > 0).select("words", "times")
    found = phrases.where(F.size("words") > 1)

    shorter = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    inside = found.where(F.size("words") > 2).select(F.explode(shorter).alias("words"), F.col("times").alias("_longer")) \
        .groupBy("words").agg(F.max("_longer").alias("_longer"))
    kept = found.join(inside, "words", "left").where("_longer IS NULL OR _longer < times").drop("_longer")

    texts = kept.select("words", F.posexplode("words").alias("_at", "_word")).join(singles, "_word") \
        .groupBy("words").agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(
            F.collect_list(F.struct("_at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    cuts = kept.select("words", F.col("times").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")) \
        .withColumns({"_left": F.expr("slice(words, 1, k)"), "_right": F.expr("slice(words, k + 1, size(words) - k)")}) \
        .join(phrases.select(F.col("words").alias("_left"), F.col("times").alias("l")), "_left") \
        .join(phrases.select(F.col("words").alias("_right"), F.col("times").alias("r")), "_right")
    exact = "(1000 * cast(a AS decimal(15)) * cast(n AS decimal(17))) div (cast(l AS decimal(19)) * cast(r AS decimal(19)))"
    scored = cuts.join(texts, "words").join(totals, "lang").withColumn("score", F.expr(exact)) \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    ranked = scored.select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score").withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"))
    return ranked.where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
