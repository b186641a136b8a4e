"""Replay against per-tick brute force, components against union-find, model on held-out data."""

import datetime as dt

from pyspark.sql import functions as F

from tipline.plans import pallets, replay, risk, throughput
from tipline.sources.tables import PlantTables

SITES = ["PH1", "PH2", "PH9"]


def test_replay_equals_throughput_at_each_tick(spark, data_dir):
    t = PlantTables(spark, f"{data_dir}/sf0.001")
    start, end = dt.datetime(2024, 7, 9, 16, 0), dt.datetime(2024, 7, 10, 8, 0)
    step = dt.timedelta(minutes=95)
    got = replay.replay_throughput(t, start, end, SITES, step).collect()
    ticks = []
    tick = start
    while tick <= end:
        ticks.append(tick)
        tick += step
    expected = []
    for tick in ticks:
        for r in throughput.shift_throughput(t, tick, SITES, counted_until=tick).collect():
            expected.append((tick,) + tuple(r))
    norm = lambda rows: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                                for r in rows), key=repr)
    assert norm([tuple(r) for r in got]) == norm(expected)


def test_replay_without_cap_equals_live_throughput(spark, data_dir):
    t = PlantTables(spark, f"{data_dir}/sf0.001")
    tick = dt.datetime(2024, 7, 10, 1, 0)
    got = replay.replay_throughput(t, tick, tick, SITES, dt.timedelta(hours=1),
                                   cap_at_tick=False).drop("tick").collect()
    expected = throughput.shift_throughput(t, tick, SITES).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_repack_chains_match_union_find(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        t = PlantTables(spark, f"{data_dir}/{folder}")
        edges = [(r[0], r[1]) for r in t.pallet_sequences.where(
            F.col("pallet_number").isNotNull() & F.col("scrapped_pallet_number").isNotNull()
            & (F.col("pallet_number") != F.col("scrapped_pallet_number")))
            .select("pallet_number", "scrapped_pallet_number").collect()]
        expected = _union_find(edges)
        got = {r.pallet_number: (r.chain_id, r.chain_size)
               for r in pallets.pallet_repack_chains(t).collect()}
        assert got == expected


def test_repack_chains_long_path(spark):
    # Made-up chain 00 - 01 - ... - 39 plus a separate pair, in shuffled order.
    from tests.frames import tables
    nodes = [f"{i:02d}" for i in range(40)]
    links = [(nodes[i + 1], nodes[i]) for i in range(39)] + [("X2", "X1")]
    rows = [{"id": i, "pallet_number": a, "scrapped_pallet_number": b, "fg_product_id": 1,
             "carton_quantity": 1} for i, (a, b) in enumerate(reversed(links))]
    got = {r.pallet_number: (r.chain_id, r.chain_size)
           for r in pallets.pallet_repack_chains(tables(spark, pallet_sequences=rows)).collect()}
    assert got == _union_find(links)


def test_rejection_model_is_calibrated_on_held_out_pallets(spark, data_dir):
    """Held-out log loss is no worse than always predicting the training failure rate."""
    t = PlantTables(spark, f"{data_dir}/sf0.1")
    feats = risk.pallet_features(t).where(F.col("label").isNotNull())
    held = F.abs(F.xxhash64("pallet_key")) % 5 == 0
    train, test = feats.where(~held).cache(), feats.where(held)
    model, prior = risk.fit_rejection_model(train)
    scored = risk.score(model, prior, train, test)
    p = F.least(F.greatest(F.col("failure_probability"), F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    base = -(F.col("label") * F.log(F.lit(prior)) + (1 - F.col("label")) * F.log(F.lit(1 - prior)))
    model_loss, base_loss = scored.agg(F.avg(loss), F.avg(base)).first()
    assert model_loss <= base_loss * 1.02
    out = risk.pallet_rejection_risk(t)
    assert out.count() == out.select("pallet_number").distinct().count()
    assert out.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).isEmpty()
