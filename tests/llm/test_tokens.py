"""Packing, token files and token counts against the tokenizer libraries."""

import math
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import documents, texts
from tipline.llm import packing, token_counts, token_files
from tipline.llm.common import tokenizer_file
from tipline.llm.tokens import ChunkEncoder
from tipline.session import run_folder


def encoded(name, rows, end):
    tokenizer = Tokenizer.from_str(tokenizer_file(name).decode())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in rows]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing(spark):
    rows = texts() + ["a <|endoftext|> b", "it's  \n 12 o'clock now"]
    placed = packing.pack_documents(documents(spark, rows, "offset"), tokenizer_file("word_bpe_49k.json"), 512)
    got = placed.collect()
    want = Counter()
    every = encoded("word_bpe_49k.json", rows + ["no id here", rows[0]], 1)
    for doc_id, ids in zip([*range(len(rows)), None, 0], every):
        want.update((doc_id, k, at, len(ids[at:at + 512]), crc(ids[at:at + 512]))
                    for k, at in enumerate(range(0, len(ids), 512)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= math.ceil(sum(map(len, every)) / 512) + 1


def test_packing_rule_prefers_two_that_fit():
    # 6 leaves a gap of 4; 3 fits, but then gives way to 2 and 2.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == ({6: 1, 2: 2}, 1)
    assert packing.plan_sequences({}, 10) == []
    assert packing.plan_sequences({10: 1_000_000_000_000}, 10) == [({10: 1}, 1_000_000_000_000)]


def test_packing_of_nothing(spark):
    docs = documents(spark, texts()).limit(0)
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_token_files(spark):
    rows = texts()
    path = run_folder(spark, "token-files-test")
    token_files.write_token_files(documents(spark, rows, "part"), tokenizer_file("byte_bpe_50k.json"), path,
                                  block_ids=1000, segment_ids=5000)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    every = encoded("byte_bpe_50k.json", ["no id here", rows[0]] + rows, 2)
    at = 0
    for r, doc_id, ids in zip(got, [None, 0, *range(len(rows))], every, strict=True):
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, at, len(ids), crc(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)


def test_token_files_of_nothing(spark):
    path = run_folder(spark, "token-files-test")
    token_files.write_token_files(documents(spark, texts()).where("false"), tokenizer_file("byte_bpe_50k.json"), path)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 999, 1000, 2001])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32).astype("<u4").tobytes()
    assert token_files.from_planes(*token_files.to_planes(ids, 1000)) == ids


def test_token_counts(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    rows = texts() + ["<s> a</s>", "a" * 5000, "ababab" * 900, "  x   y", "▁▁a ▁", "tab\tand\r\n", "0123456789" * 50,
                      "=-" * 700, "日本語 текст"]
    library = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, rows, "n_tokens"), model).collect()}
    for k, text in enumerate(rows):
        n = len(library.encode(text or ""))
        assert (got[k].n_bytes, got[k].n_tokens, got[k].over_limit) == (len((text or "").encode()), n, n > 4096)


def test_merges_equal_the_library_on_dense_text():
    model = tokenizer_file("piece_bpe_32k.model")
    library, counter = SentencePieceProcessor(model_proto=model), token_counts.PieceCounter(model)
    rng = np.random.default_rng(5)
    rows = ["".join(rng.choice(list(letters), size)) for letters in ("ab", "aeinrst", "thean", "-=*", "o0 ")
            for size in (1, 2, 5, 40, 900) for _ in range(12)]
    assert counter.count(rows) == [len(x) for x in library.encode(rows)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_a_full_stop_or_comma(name):
    letters = [c for c in map(chr, range(sys.maxunicode)) if c.isalpha()]
    rows = [f"x {c}{mark} a{c}{mark}" for c in letters for mark in ".,"]
    tokenizer = Tokenizer.from_str(tokenizer_file(name).decode())
    found = ChunkEncoder(tokenizer_file(name)).encode(rows)
    wrong = [row for row, ids, right in zip(rows, found, tokenizer.encode_batch_fast(rows, add_special_tokens=False))
             if np.frombuffer(ids, "<u4").tolist() != right.ids]
    assert wrong == []
