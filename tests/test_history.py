"""History, replay, recalls and codes: laws and hand-worked rows (all rows here are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.frames import tables
from tipline.functions import calendar as cal
from tipline.operators.joins import weighted_bins
from tipline.plans import pallets, past_state, quality, report, scorecard, throughput
from tipline.session import run_folder
from tipline.sources import codes
from tipline.sources.tables import PlantTables

SITES = ["PH1", "PH2", "PH9"]


def at(hour, minute=0, day=10):
    return dt.datetime(2024, 7, day, hour, minute)


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# ---- shifts ------------------------------------------------------------------------

def early_shift(spark, end):
    """A day shift that clocks in at 06:50, two bins of half a crate each and one of unknown weight."""
    return tables(
        spark, resources=[{"id": 1, "resource_code": "PH1"}],
        shift_types=[{"id": 1, "packhouse_resource_id": 1, "day_night_or_custom": 0}],
        shifts=[{"id": 5, "shift_type_id": 1, "start_date_time": at(6, 50), "end_date_time": end,
                 "running_hours_at_10": Decimal(2), "running_hours_at_14": Decimal(0)}],
        rmt_products=[{"id": 1, "rmt_variety_id": 1}], rmt_varieties=[{"id": 1, "commodity_id": 1}],
        commodities=[{"id": 1, "equivalent_bins": Decimal(1)}],
        bins=[{"id": k, "shift_id": 5, "rmt_product_id": 1, "tipped_date_time": t}
              for k, t in enumerate([at(9), at(10), at(10, 1), None])])


@pytest.mark.parametrize("end", [at(18), None])
def test_shift_that_clocks_in_early_keeps_its_own_day(spark, end):
    t = early_shift(spark, end)
    rows = {r.checkpoint: (r.business_date, r.crates, r.short)
            for r in throughput.shift_checkpoint_history(t).collect()}
    assert rows["10-00"] == (dt.date(2024, 7, 10), 2.0, 198.0)
    assert rows["17-00"] == (dt.date(2024, 7, 10), 3.0, 747.0)
    hours = {r.checkpoint: (r.hours, r.crates_per_hour) for r in scorecard.shift_productivity(t).collect()}
    assert hours == {"10-00": (2.0, 1.0), "14-00": (0.0, None), "17-00": (None, None)}


def test_pooled_weeks_equal_the_week_function(spark):
    days = spark.range(-40_000, 60_000, 3).select(
        F.timestamp_add("HOUR", F.col("id") * 24 + 23, F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")).alias("t"))
    for week in (1, 28, 53):
        assert days.where(cal.in_iso_weeks(F.col("t"), [week])).count() == days.where(F.weekofyear("t") == week).count()


# ---- pallets over time ---------------------------------------------------------------

def test_periods_of_returning_equal_and_simultaneous_states(spark):
    change = lambda i, hour, verdict, cartons=1: {
        "id": i, "pallet_number": "A", "changed_at": at(hour), "build_status": "FULL", "qc_result_status": verdict,
        "carton_quantity": cartons}
    log = [change(1, 6, None), change(2, 7, None), change(4, 8, "PASSED"), change(3, 8, "FAILED"),
           change(5, 9, None), change(6, 10, None, 2)]
    for rows in (log, log[::-1]):
        found = pallets.pallet_state_periods(tables(spark, pallet_changes=rows)).orderBy("valid_from").collect()
        assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.qc_result_status) for r in found] == \
            [(6, 8, None), (8, 9, "PASSED"), (9, 10, None), (10, None, None)]


def test_periods_have_no_gaps_and_end_in_the_current_state(spark, data_dir):
    t = PlantTables(spark, f"{data_dir}/odd")
    periods = pallets.pallet_state_periods(t)
    starts = periods.select("pallet_number", F.col("valid_from").alias("valid_to"))
    ends = periods.where("valid_to IS NOT NULL")
    assert ends.join(starts, ["pallet_number", "valid_to"], "left_anti").isEmpty()
    assert ends.count() + t.pallet_changes.select("pallet_number").distinct().count() == periods.count()


def test_replayed_quality_equals_each_tick_by_itself(spark, data_dir):
    t = PlantTables(spark, f"{data_dir}/sf0.001")
    start, end, step = at(9, 30, 6), at(20, 0, 9), dt.timedelta(hours=11, minutes=17)
    got = past_state.weekly_quality_at_ticks(t, start, end, SITES, step)
    periods, expected, tick = pallets.pallet_state_periods(t), [], start
    while tick <= end:
        then = t.with_frames(pallets=pallets.pallets_at(periods, tick), pallet_sequences=t.pallet_sequences.where(
            F.col("packed_date_time") <= F.lit(tick).cast("timestamp_ntz")))
        expected += [(tick, *r) for r in quality.weekly_quality(then, tick.isocalendar()[1], SITES).collect()]
        tick += step
    assert sorted_rows(got) == sorted(expected, key=repr)
    assert len({r[2] for r in expected}) > 3  # the counts do change


def test_later_rows_never_alter_earlier_ticks(spark, data_dir):
    t = PlantTables(spark, f"{data_dir}/odd")
    start, middle, end, step = at(6), at(12), at(18), dt.timedelta(minutes=30)
    known = lambda name, column: t[name].where(F.col(column) <= F.lit(middle).cast("timestamp_ntz"))
    then = t.with_frames(pallet_changes=known("pallet_changes", "changed_at"),
                         pallet_sequences=known("pallet_sequences", "packed_date_time"),
                         production_run_readings=known("production_run_readings", "read_at"))
    for replay, of in ((past_state.weekly_quality_at_ticks, SITES), (past_state.replay_line_status, None)):
        early = F.col("tick") <= F.lit(middle).cast("timestamp_ntz")
        whole = sorted_rows(replay(t, start, end, of, step).where(early))
        assert whole == sorted_rows(replay(then, start, end, of, step).where(early)) != []


# ---- recalls -------------------------------------------------------------------------

def test_recall_follows_moves_forwards_through_circles_and_long_chains(spark):
    seq = lambda on, moved_from=None, run=None: {"pallet_number": on, "scrapped_pallet_number": moved_from,
                                                 "production_run_id": run, "carton_quantity": 3}
    chain = [seq(f"C{k + 1:02}", f"C{k:02}") for k in range(20)]
    rows = [seq("A", run=1), seq("B", "A"), seq("A", "B"), seq("B", "A", 1), seq("C00", "B"), seq("Z", "Y"),
            seq(None, "Y", 2), seq("A", "A", 2), seq(None, None, 1), seq("E", run=3), *chain]
    t = tables(spark, pallet_sequences=[{"id": k, **r} for k, r in enumerate(rows)],
               production_runs=[{"id": 1, "farm_code": "F1"}, {"id": 2, "farm_code": "F2"}, {"id": 3}])
    found = {(r.farm_code, r.pallet_number): (r.moves, r.cartons) for r in pallets.recall_trace(t).collect()}
    expected = {("F1", "A"): (0, 3), ("F1", "B"): (0, 3)} | {("F1", f"C{k:02}"): (k + 1, 0) for k in range(21)}
    expected |= {("F2", "Y"): (0, 3), ("F2", "Z"): (1, 0), ("F2", "A"): (0, 3), ("F2", "B"): (1, 0)}
    assert found == expected | {("F2", f"C{k:02}"): (k + 2, 0) for k in range(21)}
    assert pallets.recall_trace(t, ["F2"]).count() == 25


def test_turnaround_median_of_even_counts_and_overturned_verdicts(spark):
    log = [("A", 6, "FULL", None), ("A", 8, "FULL", "PASSED"), ("A", 9, "FULL", "FAILED"),
           ("B", 5, "PARTIAL", "PASSED"), ("B", 6, "FULL", None), ("B", 11, "PARTIAL", "FAILED"),
           ("C", 6, "FULL", "passed"), ("D", 6, "PARTIAL", "PASSED")]
    t = tables(spark, resources=[{"id": 1, "resource_code": "PH1"}], fg_products=[{"id": 1}],
               production_runs=[{"id": 1, "packhouse_resource_id": 1}], pallets=[{"pallet_number": p} for p in "ABCD"],
               pallet_sequences=[{"id": k, "pallet_number": p, "production_run_id": 1, "fg_product_id": 1}
                                 for k, p in enumerate("ABCD")],
               pallet_changes=[{"id": k, "pallet_number": p, "changed_at": at(h), "build_status": s, "qc_result_status": v}
                               for k, (p, h, s, v) in enumerate(log)])
    assert sorted_rows(pallets.inspection_turnaround(t)) == [("PH1", 2024, 28, 3, 2, 3.5, 1)]


# ---- codes, items and reports --------------------------------------------------------

def test_second_correction_lists_only_what_has_no_code(spark):
    t = tables(spark, pallets=[{"pallet_number": str(k), "build_status": s, "qc_result_status": "PASSED"}
                               for k, s in enumerate(["FULL", " full　", "Full", "FU LL", None, "İ", ""])],
               production_runs=[{"id": k, "line_code": c, "production_run_status": "ACTIVE"}
                                for k, c in enumerate(["41 ", "\n41", "41a", "١", "7"])])
    first, second = run_folder(spark, "codes"), run_folder(spark, "codes")
    found = {(r.source, r.value): (r.corrected, r.rows) for r in codes.standardise_codes(t, first).collect()}
    status, line = "pallets.build_status", "production_runs.line_code"
    unknown = {(status, "FU LL"): (None, 1), (status, "İ"): (None, 1), (status, ""): (None, 1),
               (line, "41a"): (None, 1), (line, "١"): (None, 1)}
    assert found == unknown | {
        (status, " full　"): ("FULL", 1), (status, "Full"): ("FULL", 1), (line, "41 "): ("41", 1),
        (line, "\n41"): ("41", 1), ("production_runs.production_run_status", "ACTIVE"): ("active", 5)}
    corrected = PlantTables.from_frames(spark, {n: spark.read.parquet(f"{first}/{n}") for n in codes.KNOWN_CODES})
    assert {(r.source, r.value): (r.corrected, r.rows)
            for r in codes.standardise_codes(corrected, second).collect()} == unknown
    assert [r[0] for r in corrected.pallets.orderBy("pallet_number").select("build_status").collect()] == \
        ["FULL", "FULL", "FULL", "FU LL", None, "İ", ""]


def test_renaming_a_column_changes_only_its_label(spark):
    rows = spark.createDataFrame([("a", 3, 0.125, None), ("b", None, -1234567.005, "x")],
                                 "line string, runs int, percent_of_PERCENT double, note string")
    found = sorted_rows(report.report_items(rows, ["line"]))
    assert found == [("a", 1, "Runs", "3"), ("a", 2, "% Of Percent", "0.13"), ("a", 3, "Note", None),
                     ("b", 1, "Runs", None), ("b", 2, "% Of Percent", "-1234567.01"), ("b", 3, "Note", "x")]
    renamed = sorted_rows(report.report_items(rows.withColumnRenamed("runs", "all_runs"), ["line"]))
    assert renamed == [(a, b, "All Runs" if c == "Runs" else c, d) for a, b, c, d in found]
    odd = spark.createDataFrame([(float("inf"),)], "x double")
    assert sorted_rows(report.report_items(odd, [], {"x": "Limit"})) == [(1, "Limit", "Infinity")]


def test_report_text_leaves_the_callers_views_alone(spark, data_dir):
    t = PlantTables(spark, f"{data_dir}/sf0.001")
    spark.range(3).createOrReplaceTempView("bins")
    found = report.sql_report(t, report.DAILY_SITE_REPORT, as_of=at(6))
    day = (F.col("tipped_date_time") >= F.lit(at(7, day=9)).cast("timestamp_ntz")) \
        & (F.col("tipped_date_time") < F.lit(at(7)).cast("timestamp_ntz"))
    assert found.agg(F.sum("bins")).first()[0] == weighted_bins(t).where(day).count() > 0
    assert spark.table("bins").count() == 3
    assert not spark.catalog.tableExists("shifts")
    spark.catalog.dropTempView("bins")
