"""Token counts by merging the symbols of many words at once.

A byte-pair tokenizer turns a word into tokens by merging, again and again,
the neighbouring pair of lowest rank.  Here all distinct words of a batch lie
in one flat array, and each step merges every word's own lowest-ranked pair.
What survives is counted.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tipline.llm.tokens import MOST_KNOWN, in_groups

SPACE = "▁"
_NEVER = np.iinfo(np.int64).max


class PieceCounter:
    """Counts the pieces of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        self.processor = sp = SentencePieceProcessor(model_proto=model)
        every = range(len(sp))
        if not any(map(sp.is_byte, every)):
            raise ValueError("the model has no byte fallback")
        pieces = {sp.id_to_piece(i): sp.get_score(i) for i in every
                  if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        longer = [p for p in pieces if len(p) > 1]
        joined = set("".join(longer))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            raise ValueError("a piece of the model reaches over a space")
        # A text can be cut where no piece joins the characters on both sides: before spaces,
        # and around characters that occur in no longer piece.
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in joined))
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|[{alone}]")

        symbols = {s: k for k, s in enumerate(dict.fromkeys([*pieces, *joined]), 1)}
        self.symbol_of = np.zeros(0x110000, np.int64)
        self.cost_of = np.repeat(np.array([1, 2, 3, 4]), [0x80, 0x780, 0xF800, 0x100000])
        for text, k in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = k
                if text in pieces:
                    self.cost_of[ord(text)] = 1
        ranks = {s: k for k, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.width = len(symbols) + 1
        pairs = sorted((symbols[p[:k]] * self.width + symbols[p[k:]], ranks[pieces[p]], symbols[p])
                       for p in longer for k in range(1, len(p))
                       if p[:k] in symbols and p[k:] in symbols)
        self.pair, self.rank, self.merged = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        self.known: dict[str, int] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; the rank is ``_NEVER`` where none exists."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair, key), self.pair.size - 1)
        found = (self.pair[at] == key) & (left > 0) & (right > 0)
        return np.where(found, self.rank[at], _NEVER), self.merged[at]

    def count_words(self, words: list[str]) -> np.ndarray:
        """Number of pieces of each (not empty) word."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbol, cost = self.symbol_of[code], self.cost_of[code]
        counts = np.zeros(len(words), np.int64)
        while word.size:
            last = np.append(word[1:] != word[:-1], True)
            rank, merged = self._look_up(symbol, np.append(symbol[1:], 0))
            rank[last] = _NEVER
            starts = np.flatnonzero(np.append(True, last[:-1]))
            sizes = np.diff(np.append(starts, word.size))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == _NEVER
            if done.any():  # nothing left to merge in these words
                counts += np.bincount(word[done], cost[done], len(words)).astype(np.int64)
                word, symbol, cost, rank, merged, best = (
                    x[~done] for x in (word, symbol, cost, rank, merged, best))
            at = self._chosen(np.flatnonzero(rank == best), word, symbol, merged, best)
            symbol[at], cost[at] = merged[at], 1
            keep = np.ones(word.size, bool)
            keep[at + 1] = False
            word, symbol, cost = word[keep], symbol[keep], cost[keep]
        return counts

    def _chosen(self, at: np.ndarray, word: np.ndarray, symbol: np.ndarray, merged: np.ndarray,
                best: np.ndarray) -> np.ndarray:
        """The pairs among ``at`` to merge in this step.

        Merging from left to right takes every other pair of an overlapping
        run.  All pairs of a word go at once unless a merge makes a pair of
        still lower rank, which would come before the next one; then the word
        merges its leftmost pair only.
        """
        if not at.size:
            return at
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-9) != 1, at, 0))
        at = at[(at - run) % 2 == 0]
        first = np.diff(word[at], prepend=-1) != 0
        several = ~(first & np.append(first[1:], True))
        if several.any():
            some = at[several]
            new = np.zeros(word.size + 3, np.int64)
            new[:word.size] = symbol
            after = new[some + 2]
            before = np.where(some > 0, symbol[some - 1], 0)
            joined = np.zeros(word.size + 3, np.int64)
            joined[at + 1] = merged[at]
            low = np.full(some.size, _NEVER)
            for left, right in ((merged[some], after), (before, merged[some]),
                                (joined[some - 1], merged[some])):
                low = np.minimum(low, self._look_up(left, right)[0])
            single = np.unique(word[some[low < best[some]]])
            at = at[first | ~np.isin(word[at], single)]
        return at

    def count(self, texts: list[str]) -> list[int]:
        rows = [self.words.findall(text) for text in self.processor.normalize(texts)]
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        unseen = list(set(chain.from_iterable(rows)).difference(self.known))
        self.known.update(zip(unseen, self.count_words(unseen).tolist()))
        return [sum(map(self.known.__getitem__, row)) for row in rows]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text.

    A null or empty text has no bytes and no tokens.  Every row gets its own
    result, repeated ones too; extra columns are left out.
    """
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([n for group in in_groups(texts)
                         for n in _counter(model).count(group)], pa.int64())

    counted = F.arrow_udf(counts, "bigint").asNondeterministic()
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                       .alias("n_bytes"), counted(F.col("text")).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
