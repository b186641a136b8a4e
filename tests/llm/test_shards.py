"""Sharding: the packing against a plain search, and the laws of the result (made-up documents)."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from tests.llm.rows import documents, texts
from tipline.llm.sharding import pack_best_fit, pack_evenly, shard_documents, write_shards
from tipline.session import run_folder


def plain_best_fit(sizes, capacity):
    rooms, placed = [], []
    for size in sizes:
        fits = [(room, k) for k, room in enumerate(rooms) if room >= size and room > 0]
        if fits:
            room, k = min(fits)
        else:
            k = len(rooms)
            rooms.append(max(capacity, size))
        rooms[k] = rooms[k] - size
        placed.append(k)
    return placed


@pytest.mark.parametrize("seed", range(20))
def test_packing_equals_a_plain_search(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.choice([rng.randint(1, 9), rng.randint(1, 120)]) for _ in range(300)), reverse=True)
    assert pack_best_fit(sizes, 100) == plain_best_fit(sizes, 100)


def test_even_packing_gives_groups_above_a_fair_share_their_own_shard():
    placed = pack_evenly([1000, 400, *[10] * 100], 4)
    sizes = Counter()
    for size, shard in zip([1000, 400, *[10] * 100], placed):
        sizes[shard] += size
    assert sorted(sizes.values()) == [460, 470, 470, 1000]
    assert pack_evenly([], 3) == [] and set(pack_evenly([5], 3)) == {0}


def test_shards_hold_whole_groups_and_near_equal_bytes(spark):
    rng = random.Random(4)
    rows = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 90))) for _ in range(3_000)] + ["copied text"] * 200
    found = shard_documents(documents(spark, [*rows, None], clash="shard"), 6).collect()
    assert Counter(r.doc_id for r in found) == Counter([*range(3_201), None, 0])
    by_shard, of_text = defaultdict(list), defaultdict(set)
    for r in found:
        text = "no id here" if r.doc_id is None else [*rows, ""][r.doc_id]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 8, crc32(text.encode()))
        by_shard[r.shard].append(r)
        of_text[text].add(r.shard)
    assert set(by_shard) == set(range(6)) and all(len(s) == 1 for s in of_text.values())
    sizes = [sum(r.size for r in group) for group in by_shard.values()]
    assert max(sizes) - min(sizes) < max(sizes) / 100
    for group in by_shard.values():
        assert sorted(r.slot for r in group) == list(range(len(group)))


def test_written_shards_hold_every_row_with_its_columns(spark):
    rows = texts()
    docs = documents(spark, rows, clash="group")
    path = run_folder(spark, "shards")
    write_shards(docs, path, 3)
    stored = spark.read.parquet(path)
    assert stored.columns == [*docs.columns, "shard"]
    assert Counter(map(tuple, stored.drop("shard").collect())) == Counter(map(tuple, docs.collect()))
    assert shard_documents(docs.limit(0), 3).isEmpty()
