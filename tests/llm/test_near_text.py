"""Decontamination, line removal and near-duplicates against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.rows import WORDS, documents, texts
from tipline.llm import decontamination, line_dedup, simhash

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_UPPER))


def brute_hits(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        theirs = words(other)
        size = min(13, len(theirs))
        windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if size and tuple(own[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_contamination(spark):
    rng = random.Random(3)
    long = [" ".join(rng.choices(WORDS + ["Moor", "7"], k=30)) for _ in range(6)]
    items = [*enumerate(long), (6, "Moor 7 lamp"), (7, None), (8, "?!"), (9, long[2]), (9, long[2])]
    rows = texts() + [f"{long[1]} and {' '.join(long[2].split()[3:17]).upper()}", "so moor, 7 LAMP!", long[4][:40]]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, rows, "hits")
    for size in (64_000_000, 400):  # one block, and several
        hits = decontamination.find_hits(docs.drop("hits"), benchmark, block_bytes=size).collect()
        for r in hits:
            n_words, n_hit, found = brute_hits(r.text, items)
            assert r.hits.n_words == n_words and sorted(r.hits["items"]) == found
            assert sum(s.end - s.start for s in r.hits.spans) == n_hit
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    clean = [t for t in rows + ["no id here", rows[0]]
             if not (h := brute_hits(t, items))[1] or 20 * h[1] < h[0]]
    assert sorted(r.text or "" for r in kept.collect()) == sorted(t or "" for t in clean)
    assert {r.hits for r in kept.collect()} == {"x"}


def test_removal_of_hit_words(spark):
    benchmark = spark.createDataFrame([(1, "green lamp"), (2, "cold")], "item_id bigint, text string")
    docs = documents(spark, ["A green, LAMP! in cold rain", "nothing here"])
    got = {r.doc_id: r.text for r in decontamination.remove_hits(docs, benchmark).collect()}
    assert got[0] == "A ! in  rain" and got[1] == "nothing here"
    assert decontamination.contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def brute_lines(rows):
    """The texts after removal; ``rows`` in order of id."""
    seen, result = {}, []
    for k, text in rows:
        lines = [(n, s.strip(" \t\n\x0b\f\r")) for n, s in enumerate((text or "").split("\n"))]
        lines = [x for x in lines if x[1]]
        gone = set()
        for at in range(max(1, len(lines) - 2) if lines else 0):
            own = lines[at:at + 3]
            if seen.setdefault(tuple(s for _, s in own), (k, at)) != (k, at):
                gone |= {n for n, _ in own}
        result.append((k, text if not gone else "\n".join(
            s for n, s in enumerate(text.split("\n")) if n not in gone), len(gone)))
    return result


def test_repeated_lines(spark):
    rng = random.Random(9)
    pool = [" ".join(rng.choices(WORDS, k=4)) for _ in range(25)]
    rows = texts() + ["\n".join(rng.choices(pool + ["", " "], k=rng.randint(1, 14))) for _ in range(150)]
    rows += ["\n".join(pool[:6])] * 3 + ["\n".join(pool[:3] * 4)]
    docs = documents(spark, rows, "removed")
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    want = brute_lines([(None, "no id here"), *enumerate(rows)])
    key = lambda r: (-1 if r[0] is None else r[0], r[1] or "")
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in got.collect()), key=key) == sorted(
        want + [want[1]], key=key)
    assert line_dedup.remove_repeated_lines(docs.where("false")).count() == 0


def brute_fingerprint(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_UPPER))
    size = min(3, len(own))
    hashes = [xxhash.xxh64_intdigest(" ".join(own[k:k + size]).encode(), 42)
              for k in range(len(own) - size + 1)] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values):
    """Smallest member index of each value's group."""
    root = list(range(len(values)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, b in combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= 3:
            a, b = sorted((top(a), top(b)))
            root[b] = a
    return [top(k) for k in range(len(values))]


def test_near_duplicates(spark):
    rng = random.Random(4)
    base = rng.choices(WORDS, k=300)
    rows = texts()
    for _ in range(60):  # near copies that differ in one place
        own = list(base)
        own[rng.randrange(300)] = rng.choice(["moor", "night", "Far"])
        rows.append(" ".join(own))
    docs = documents(spark, rows, "fingerprint")
    want = [brute_fingerprint(t) for t in rows]
    group = brute_groups(want)
    got = simhash.near_duplicates(docs).where("doc_id IS NOT NULL").collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.fingerprint % (1 << 64), r.component_id) == (want[r.doc_id], group[r.doc_id])
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_one_row_is_kept_where_ids_repeat(spark):
    rng = random.Random(5)
    one, two, three = (" ".join(rng.choices(WORDS, k=300)) for _ in range(3))
    rows = [(1, one, "a"), (2, one, "a"), (2, two, "a"), (3, three, "a"), (3, three, None), (3, three + " ", "a"),
            (4, three, "a"), (None, one, "a")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string, row string")).collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in kept) == sorted([(0, one), (1, one), (2, two), (3, three)])


def test_links_within_dense_runs():
    rng = np.random.default_rng(2)
    for bits, n in ((9, 300), (30, 300), (14, 3000)):
        places = rng.choice(64, bits, replace=False)
        value = np.unique((rng.integers(0, 2, (n, bits)).astype(np.uint64) << places.astype(np.uint64)).sum(1))
        for k, (mask, _, _) in list(enumerate(simhash.MASKS))[::7]:
            key = value & np.uint64(mask)
            order = np.lexsort((value, key))
            run, own = value[order], key[order]
            few = simhash.link_sorted(np.full(run.size, k), own, run, few=4)
            all_pairs = simhash.link_sorted(np.full(run.size, k), own, run, few=run.size + 1)
            assert np.array_equal(few, all_pairs)


def test_every_close_pair_meets_under_a_mask():
    rng = random.Random(8)
    for _ in range(3000):
        differ = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
        assert any(not differ & mask and (differ & two).bit_count() <= 1 and (differ & three).bit_count() <= 2
                   for mask, two, three in simhash.MASKS)
