"""Streaming jobs equal their batch forms, also after a stop and restart."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.frames import frame, tables
from tipline.plans import bins, quality, throughput
from tipline.session import checkpoint_root, run_folder
from tipline.sources.tables import PlantTables
from tipline.streaming import bins as bin_streams
from tipline.streaming import feed as feed_streams
from tipline.streaming import quality as quality_streams
from tipline.streaming.common import read_table_stream, run_to_end
from tipline.streaming.store import KeyedTable


def at(hour, day=9):
    return dt.datetime(2024, 7, day, hour)


def in_parts(df, folder, parts=3):
    """Store ``df`` as one file for each of ``parts`` micro-batches."""
    place = F.monotonically_increasing_id()
    rows = df.withColumn("_row", place).checkpoint()
    step = rows.count() // parts + 1
    for k in range(parts):
        rows.where((F.col("_row") >= k * step) & (F.col("_row") < (k + 1) * step)).drop("_row") \
            .coalesce(1).write.mode("append").parquet(folder)
    return folder


def same(a, b):
    norm = lambda df: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                              for r in df.collect()), key=repr)
    assert norm(a) == norm(b)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    """The odd tables, and their bins stored for streams."""
    t = PlantTables(spark, f"{data_dir}/odd")
    checkpoint_root(spark)
    return t, in_parts(t.bins, run_folder(spark, "stream-test-bins"))


def test_each_bin_passes_once(spark, odd):
    t, folder = odd
    out = run_folder(spark, "dedup")
    run_to_end(bin_streams.stream_bin_dedup(read_table_stream(spark, folder, "bins"), f"{out}/bins", f"{out}/cp"))
    same(spark.read.parquet(f"{out}/bins"), bins.dedupe_bins(t.bins))


def test_current_bins_survive_a_stop_at_any_step(spark, odd, monkeypatch):
    t, folder = odd
    out = run_folder(spark, "upsert")

    def start():
        return bin_streams.upsert_current_bins(read_table_stream(spark, folder, "bins"), f"{out}/bins", f"{out}/cp")

    switch, calls = KeyedTable._switch, []

    def stop_once(table, version, places):
        calls.append(version)
        if len(calls) in (2, 4):  # the new rows are written, but not yet in use
            raise RuntimeError("stopped")
        switch(table, version, places)
        if len(calls) == 3:  # in use, but the stream doesn't know yet
            raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "_switch", stop_once)
    for _ in range(3):
        with pytest.raises(Exception, match="stopped"):
            run_to_end(start())
    run_to_end(start())
    table = bin_streams.bins_table(spark, f"{out}/bins")
    same(table.read(), bins.dedupe_bins(t.bins))
    table.merge(t.bins.where("id % 3 = 0"))
    assert table.read().count() == t.bins.select("id").distinct().count()


def test_merge_keeps_the_row_recorded_last(spark):
    table = bin_streams.bins_table(spark, run_folder(spark, "merge"), block_ids=10)
    assert table.read().isEmpty()
    rows = lambda *found: frame(spark, "bins", [{"id": i, "shift_id": s, "recorded_at": f} for i, s, f in found])
    early, late = (at(6), at(9))
    table.merge(rows((1, 1, late), (11, 1, early), (25, 1, early)))
    table.merge(rows((1, 2, early), (11, 2, early), (11, 1, early), (12, 2, early)))
    found = {r.id: r.shift_id for r in table.read().collect()}
    assert found == {1: 1, 11: 2, 12: 2, 25: 1}
    assert {r.id for r in table.read([1]).collect()} == {11, 12}


def test_daily_crates_equal_batch(spark, odd):
    t, folder = odd
    out = run_folder(spark, "daily")
    run_to_end(bin_streams.stream_daily_crates(t, read_table_stream(spark, folder, "bins"), out, f"{out}/cp"))
    daily = bins.daily_site_crates(t).groupBy("packhouse_code", "business_date").agg(
        F.sum("crates").alias("crates"), F.sum("bins").alias("bins"))
    same(bin_streams.daily_crates_result(spark, out), daily)


def test_throughput_equals_history_after_restart(spark, odd):
    t, folder = odd
    out = run_folder(spark, "throughput")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.makedirs(f"{out}/in")
    for some in (files[:1], files[1:]):
        for name in some:
            os.link(f"{folder}/{name}", f"{out}/in/{name}")
        run_to_end(bin_streams.stream_throughput(t, read_table_stream(spark, f"{out}/in", "bins"), out, f"{out}/cp"))
    got = bin_streams.throughput_result(spark, out)
    same(got, throughput.shift_checkpoint_history(t, anchor="start").select(*got.columns))


def stream_quality(t, parts, out):
    streams = [read_table_stream(t.spark, in_parts(t[name], f"{out}/in/{name}", parts), name)
               for name in ("pallet_sequences", "pallets")]
    run_to_end(quality_streams.stream_quality(t, *streams, out, f"{out}/cp"))
    return quality_streams.quality_result(t.spark, out)


def test_quality_equals_history(spark, odd):
    t, _ = odd
    same(stream_quality(t, 3, run_folder(spark, "quality")), quality.weekly_quality_history(t))


def test_quality_follows_moved_sequences_and_later_verdicts(spark):
    """Made-up pallets: B is judged late, and the only sequence of A moves to the next week."""
    fixed = dict(resources=[{"id": 1, "resource_code": "PH1"}], fg_products=[{"id": 1}],
                 production_runs=[{"id": 1, "packhouse_resource_id": 1}])
    seq = lambda i, pallet, day: {"id": i, "pallet_number": pallet, "pallet_sequence_number": 1, "fg_product_id": 1,
                                  "production_run_id": 1, "packed_date_time": at(9, day), "carton_quantity": 1}
    pallet = lambda number, verdict, day: {"pallet_number": number, "build_status": "FULL", "carton_quantity": 1,
                                           "qc_result_status": verdict, "ppecb_inspection_id": 1, "updated_at": at(9, day)}
    filed = quality_streams.FiledWeeks(spark, run_folder(spark, "filed"))
    t = tables(spark, **fixed)

    def figures(sequences, pallets):
        weeks = filed.file(frame(spark, "pallet_sequences", sequences), frame(spark, "pallets", pallets))
        rows = quality.weekly_quality_history(filed.tables_of(t, weeks)).collect()
        return sorted(weeks), {(r.iso_week, r.passed, r.rejected) for r in rows}

    assert figures([seq(1, "A", 9), seq(2, "B", 9)], [pallet("A", "PASSED", 9)]) == ([202428], {(28, 1, 0)})
    assert figures([], [pallet("B", "FAILED", 10)]) == ([202428], {(28, 1, 1)})
    assert figures([seq(1, "A", 16)], []) == ([202428, 202429], {(28, 0, 1), (29, 1, 0)})
    assert figures([], [pallet("B", "PASSED", 8)]) == ([202428], {(28, 0, 1)})
    assert figures([], [pallet("C", "PASSED", 8)]) == ([], set())


def test_latest_payload_of_each_event(spark):
    out = run_folder(spark, "latest")
    rows = [("a", at(h), f"a{h}") for h in (9, 7, 11, 8)] + [("b", at(6), "b6")]
    in_parts(spark.createDataFrame(rows, feed_streams.FEED_SCHEMA).coalesce(1), f"{out}/in")
    stream = spark.readStream.schema(feed_streams.FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{out}/in")
    run_to_end(feed_streams.stream_latest_kpi(stream, f"{out}/latest", f"{out}/cp"))
    found = feed_streams.latest_kpi_table(spark, f"{out}/latest").collect()
    assert {(r.event_id, r.as_of, r.payload) for r in found} == {("a", at(11), "a11"), ("b", at(6), "b6")}


def stored_files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_merge_leaves_other_rows_where_they_are(spark):
    """A batch that comes back to keys all over the table writes only its own rows."""
    folder = run_folder(spark, "spread")
    table = bin_streams.bins_table(spark, folder, block_ids=10)
    rows = lambda ids, shift: spark.range(*ids).select(
        *[F.col("id") if c == "id" else F.lit(shift if c == "shift_id" else None).cast(t).alias(c)
          for c, t in table.read().dtypes])
    table.merge(rows((0, 1000), 1))
    before = stored_files(f"{folder}/rows")
    table.merge(rows((0, 1000, 100), 2))
    assert spark.read.parquet(*stored_files(f"{folder}/rows") - before).count() == 10
    assert table.read().where("shift_id = 2").count() == 10
    assert table.read().count() == 1000


def test_folders_are_folded_as_batches_add_up(spark):
    table = bin_streams.bins_table(spark, run_folder(spark, "fold"))
    for shift in range(7):
        table.merge(frame(spark, "bins", [{"id": i, "shift_id": shift, "recorded_at": at(6)} for i in (1, 2, 3 + shift)]))
    assert len(table._in_use()[1]) < 5
    assert {r.id: r.shift_id for r in table.read().collect()} == {1: 6, 2: 6} | {3 + shift: shift for shift in range(7)}


def bins_of_many_days(spark, out, days=40):
    """Made-up plant with one shift and one bin a day, and its bins as two micro-batches."""
    day = lambda d: dt.datetime(2024, 3, 1, 9) + dt.timedelta(days=d)
    t = tables(spark, resources=[{"id": 1, "resource_code": "PH1"}], shift_types=[{"id": 1, "packhouse_resource_id": 1}],
               shifts=[{"id": d, "shift_type_id": 1, "start_date_time": day(d)} for d in range(days)],
               commodities=[{"id": 1, "equivalent_bins": Decimal(2)}], rmt_varieties=[{"id": 1, "commodity_id": 1}],
               rmt_products=[{"id": 1, "rmt_variety_id": 1}])
    made = frame(spark, "bins", [{"id": d, "shift_id": d % days, "rmt_product_id": 1, "tipped_date_time": day(d % days)}
                                 for d in range(2 * days)]).coalesce(1)
    return t, read_table_stream(spark, in_parts(made, f"{out}/in", 2), "bins")


def test_daily_crates_of_many_days_take_few_files(spark):
    out = run_folder(spark, "many-days")
    t, stream = bins_of_many_days(spark, out)
    run_to_end(bin_streams.stream_daily_crates(t, stream, f"{out}/state", f"{out}/cp"))
    found = bin_streams.daily_crates_result(spark, f"{out}/state").collect()
    assert len(found) == 40 and {(r.crates, r.bins) for r in found} == {(4.0, 2)}
    assert len(stored_files(f"{out}/state")) < 40


def test_throughput_of_many_days_takes_few_files(spark):
    out = run_folder(spark, "many-shifts")
    t, stream = bins_of_many_days(spark, out)
    run_to_end(bin_streams.stream_throughput(t, stream, f"{out}/state", f"{out}/cp"))
    found = bin_streams.throughput_result(spark, f"{out}/state").collect()
    assert len({r.shift_id for r in found}) == 40 and len(found) == 240 and {r.crates for r in found} == {4.0}
    assert len(stored_files(f"{out}/state")) < 40


@pytest.mark.parametrize("job", [bin_streams.stream_daily_crates, bin_streams.stream_throughput])
def test_streamed_bins_are_shuffled_for_their_totals_only(spark, odd, capsys, job):
    t, folder = odd
    out = run_folder(spark, "plan")
    query = job(t, read_table_stream(spark, folder, "bins"), out, f"{out}/cp")
    run_to_end(query)
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_streamed_bins_without_shift_site_or_weight(spark):
    """Made-up bins: one comes twice, one has no weight, one no tip time, the others lack a reference."""
    out = run_folder(spark, "lacking")
    t = tables(spark, resources=[{"id": 1, "resource_code": "PH1"}],
               shift_types=[{"id": 1, "packhouse_resource_id": 1}, {"id": 2, "packhouse_resource_id": 9}],
               shifts=[{"id": i, "shift_type_id": kind, "start_date_time": at(8)} for i, kind in ((1, 1), (2, None), (3, 2))],
               commodities=[{"id": 1, "equivalent_bins": Decimal(2)}, {"id": 2}],
               rmt_varieties=[{"id": 1, "commodity_id": 1}, {"id": 2, "commodity_id": 2}],
               rmt_products=[{"id": 1, "rmt_variety_id": 1}, {"id": 2, "rmt_variety_id": 2}, {"id": 3}])
    found = [(1, 1, 1, at(9)), (1, 1, 1, at(9)), (2, 1, 2, at(9)), (3, 1, 1, None), (4, 1, 3, at(9)), (5, 1, None, at(9)),
             (6, None, 1, at(9)), (7, 99, 1, at(9)), (8, 2, 1, at(9)), (9, 3, 1, at(9))]
    made = frame(spark, "bins", [dict(zip(("id", "shift_id", "rmt_product_id", "tipped_date_time"), row)) for row in found])
    folder = in_parts(made.coalesce(1), f"{out}/in", 2)
    for job in (bin_streams.stream_daily_crates, bin_streams.stream_throughput):
        to = f"{out}/{job.__name__}"
        run_to_end(job(t, read_table_stream(spark, folder, "bins"), to, f"{to}/cp"))
    daily = bin_streams.daily_crates_result(spark, f"{out}/stream_daily_crates").collect()
    assert [tuple(r) for r in daily] == [("PH1", dt.date(2024, 7, 9), 4.0, 3)]
    shifts = bin_streams.throughput_result(spark, f"{out}/stream_throughput").collect()
    assert {(r.shift_id, r.packhouse_code, r.crates) for r in shifts} == {(1, "PH1", 4.0)} and len(shifts) == 6


def test_seen_bins_are_kept_on_disk(spark, odd):
    _, folder = odd
    out = run_folder(spark, "seen")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    run_to_end(bin_streams.stream_bin_dedup(read_table_stream(spark, folder, "bins"), f"{out}/bins", f"{out}/cp"))
    assert any(f.endswith(".changelog") for f in os.listdir(f"{out}/cp/state/0/0"))
    assert spark.conf.get(setting, None) == before


def test_filing_a_verdict_leaves_other_pallets_where_they_are(spark):
    """Made-up pallets of one week, one of which is judged later."""
    folder = run_folder(spark, "verdict")
    filed = quality_streams.FiledWeeks(spark, folder)
    pallet = lambda i, verdict: {"pallet_number": f"P{i}", "qc_result_status": verdict, "updated_at": at(9)}
    filed.file(frame(spark, "pallet_sequences", [{"id": i, "pallet_number": f"P{i}", "packed_date_time": at(9)}
                                                 for i in range(100)]),
               frame(spark, "pallets", [pallet(i, None) for i in range(100)]))
    before = stored_files(folder)
    assert filed.file(frame(spark, "pallet_sequences", []), frame(spark, "pallets", [pallet(7, "PASSED")])) == [202428]
    written = [f for f in stored_files(folder) - before if "/rows/" in f]
    assert sum(spark.read.parquet(f).count() for f in written) == 2
