"""The stored feed and its payloads on hand-worked rows (made up for the test)."""

import datetime as dt
import json
import re
from decimal import Decimal

from tests.frames import tables
from tipline.plans import feed, forecast, quality, throughput
from tipline.session import run_folder
from tipline.sources.feed_sink import read_kpi_feed
from tipline.sources.tables import PlantTables

NOON = dt.datetime(2024, 7, 10, 12, 0)


def plant(spark):
    """PH1 with one bin of weight 2 tipped at 09:00; PH2 runs a shift but has tipped nothing."""
    start, end = dt.datetime(2024, 7, 10, 7, 0), dt.datetime(2024, 7, 10, 18, 0)
    packed = dt.datetime(2024, 7, 10, 10, 30)
    return tables(
        spark,
        resources=[{"id": k, "resource_code": f"PH{k}", "resource_type": "packhouse"} for k in (1, 2)],
        shift_types=[{"id": k, "packhouse_resource_id": k, "day_night_or_custom": 0} for k in (1, 2)],
        shifts=[{"id": k, "shift_type_id": k, "start_date_time": start, "end_date_time": end,
                 "running_hours_at_10": Decimal(2)} for k in (1, 2)],
        commodities=[{"id": 1, "commodity_code": "AP", "equivalent_bins": Decimal(2)}],
        rmt_varieties=[{"id": 1, "commodity_id": 1}], rmt_products=[{"id": 1, "rmt_variety_id": 1}],
        bins=[{"id": 1, "shift_id": 1, "rmt_product_id": 1, "tipped_date_time": dt.datetime(2024, 7, 10, 9, 0)}],
        fg_products=[{"id": 1}],
        production_runs=[{"id": 1, "packhouse_resource_id": 1, "line_code": "41", "production_run_status": "active",
                          "production_run_stage": "bintipping_only"}],
        pallets=[{"pallet_number": "a", "build_status": "FULL", "qc_result_status": "FAILED", "ppecb_inspection_id": 1}],
        pallet_sequences=[{"id": 1, "pallet_number": "a", "pallet_sequence_number": 1, "production_run_id": 1,
                           "fg_product_id": 1, "packed_date_time": packed}],
        pallet_changes=[{"id": k, "pallet_number": "a", "build_status": "FULL", "qc_result_status": verdict,
                         "ppecb_inspection_id": 1, "changed_at": packed + dt.timedelta(hours=k)}
                        for k, verdict in enumerate(["FAILED", "PASSED"])],
        production_run_readings=[{"id": k, "production_run_id": 1, "production_run_status": status, "bins_tipped": k,
                                  "production_run_stage": "bintipping_only", "read_at": packed + dt.timedelta(hours=k)}
                                 for k, status in enumerate(["active", "completed"])])


def payloads(events):
    return {r.event_id: json.loads(r.payload) for r in events.collect()}


def test_payloads(spark):
    got = payloads(feed.kpi_feed(plant(spark), NOON, ["PH1", "PH2", "PH3"], ["41"]))
    head = ["Time", "Crates", "Short"]
    assert got["crateschart_PH1"]["points"] == [head, ["10-00", 2, 198], ["14-00", 2, 348], ["17-00", 2, 748]]
    assert got["crateschart_PH3"]["points"] == [head, ["10-00", 0, 0], ["14-00", 0, 0], ["17-00", 0, 0]]
    assert got["crateschart_1_PH3"]["points"] == [["Packed", "Crates", "Short"], ["This Shift", 0, 0]]
    assert got["rejectmin_PH1"] == {"value": 100} and got["rejectmin_PH2"] == {"value": 0}
    assert [i["value"] for i in got["rejectcounts_PH1"]["items"]] == [1, 0, 1, 0]
    assert got["rejectchart_PH1"]["slices"][2] == ["Rejected", 1]
    assert got["runningchart_PH1"]["points"][1] == ["10-00", 2]
    assert {k for k in got if k.startswith("line_")} == {
        f"line_{x}_41" for x in ("packed", "cartons", "palletizing", "bins", "details")}


def test_rerun_of_a_tick_replaces_it(spark):
    path = run_folder(spark, "feed-test")
    plan = plant(spark)
    later = NOON + dt.timedelta(hours=1)
    for tick in (NOON, later, NOON):
        stored = feed.publish(feed.throughput_feed_events(plan, tick, ["PH1"]), path)
        assert {(r.event_id, r.as_of) for r in stored.collect()} == {
            ("crateschart_PH1", tick), ("crateschart_1_PH1", tick)}
    assert read_kpi_feed(spark, path).count() == 4


def test_replay_counts_pallets_packed_by_each_tick(spark):
    events = feed.replay_kpi_feed(plant(spark), "2024-07-10 10:00", "2024-07-10 12:00", ["PH1"], ["41"]).collect()
    got = {r.as_of.hour: json.loads(r.payload) for r in events if r.event_id == "rejectmin_PH1"}
    assert got == {10: {"value": 0}, 11: {"value": 100}, 12: {"value": 0}}
    assert [r.as_of.hour for r in events if r.event_id == "line_bins_41"] == [11]


def test_forecast_covers_shifts_without_bins(spark):
    assert {r.shift_id for r in forecast.shift_end_forecast(plant(spark), NOON).collect()} == {1, 2}


def test_live_ticks_filter_the_bins_scan(spark, data_dir):
    plan = throughput.shift_throughput(PlantTables(spark, f"{data_dir}/sf0.001"), "2024-07-10 11:00", ["PH2"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    scan = text.split("bins.parquet")[1].split("ReadSchema")[0]
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(shift_id", scan)


def test_target_status_compares_each_report_strictly(spark, data_dir):
    t, sites = PlantTables(spark, f"{data_dir}/sf0.01"), ["PH2", "PH9"]
    rows = feed.kpi_target_status(t, "2024-07-10 11:00", sites).collect()
    shown = {r.packhouse_code: r.percent_rejected for r in quality.weekly_quality(t, 28, sites).collect()}
    assert {r.packhouse_code: r.value for r in rows if r.metric == "percent_rejected"} == shown
    meets = {"crates": lambda v: v > 350, "percent_rejected": lambda v: v < 3, "running_hours": lambda v: v > 6.75}
    assert {r.metric for r in rows} == set(meets)
    assert all(r.meets == meets[r.metric](r.value) for r in rows)
    exact = feed.kpi_target_status(t, "2024-07-10 11:00", sites, targets=[("percent_rejected", "below", float(shown["PH2"]))])
    assert {r.packhouse_code: r.meets for r in exact.collect()}["PH2"] is False


def test_line_events_show_weights_with_two_decimals(spark):
    rows = spark.sql("""SELECT timestamp_ntz'2024-07-10 11:00' AS as_of, '41' AS line_code, id AS production_run_id,
        3 AS bins_tipped, if(id = 7, null, 2.5) AS bins_tipped_weight, 0 AS percent_packed, 0 AS cartons_printed,
        0 AS pallets_completed, 'x' AS production_run_code, 'x' AS farm_code, 1 AS product_class_id, 1 AS size_id,
        1 AS track_indicator_id, 'b' AS batch_code, 's' AS production_run_stage, 'a' AS production_run_status,
        1 AS production_run_number, 1 AS treatment_id, 1 AS rank FROM VALUES (5), (6) AS t(id)""")
    found = {r.event_id: json.loads(r.payload) for r in feed.line_events(rows).collect()}
    assert found["line_bins_41"] == {"items": [{"label": "Count", "value": 3}, {"label": "Weight", "value": "2.50 kg"}]}
