"""Hand-worked cases on small made-up tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.frames import tables
from tipline.functions.measures import change_direction, change_percent, packout_percent
from tipline.plans import hours, quality, throughput

T = dt.datetime


def _throughput_tables(spark):
    # Made-up plant: PH2 (resource 2) has a day shift 1 and a night shift 2,
    # PH1 (resource 1) a day shift 3.  One product of weight 1; a second
    # product whose commodity has no weight.
    bins = [
        (1, T(2018, 7, 10, 9), 150), (1, T(2018, 7, 10, 10), Decimal("60.5")),
        (1, T(2018, 7, 10, 10, 0, 1), 1), (1, T(2018, 7, 10, 16), 2),
        (1, T(2018, 7, 10, 17, 30), 4), (1, None, 8), (1, T(2018, 7, 10, 9), None),
        (2, T(2018, 7, 10, 20), 10), (2, T(2018, 7, 11, 0, 20), 20),
        (2, T(2018, 7, 11, 3, 0, 1), 40), (3, T(2018, 7, 10, 9), 5)]
    # Weights become products: one product per distinct weight.
    weights = sorted({w for _, _, w in bins if w is not None})
    product_of = {w: i + 10 for i, w in enumerate(weights)}
    bin_rows, products, varieties, commodities = [], [], [], []
    for i, (shift, ts, w) in enumerate(bins):
        pid = product_of[w] if w is not None else 99
        bin_rows.append({"id": i, "shift_id": shift, "rmt_product_id": pid, "tipped_date_time": ts})
    for w, pid in list(product_of.items()) + [(None, 99)]:
        products.append({"id": pid, "rmt_variety_id": pid})
        varieties.append({"id": pid, "commodity_id": pid})
        commodities.append({"id": pid, "commodity_code": f"C{pid}",
                            "equivalent_bins": None if w is None else Decimal(str(w))})
    return tables(
        spark, bins=bin_rows, rmt_products=products, rmt_varieties=varieties,
        commodities=commodities,
        resources=[{"id": 1, "resource_code": "PH1"}, {"id": 2, "resource_code": "PH2"}],
        shift_types=[{"id": 10, "packhouse_resource_id": 2, "day_night_or_custom": 0},
                     {"id": 11, "packhouse_resource_id": 2, "day_night_or_custom": 1},
                     {"id": 12, "packhouse_resource_id": 1, "day_night_or_custom": 0}],
        shifts=[{"id": 1, "shift_type_id": 10, "start_date_time": T(2018, 7, 10, 7),
                 "end_date_time": T(2018, 7, 10, 18)},
                {"id": 2, "shift_type_id": 11, "start_date_time": T(2018, 7, 10, 18),
                 "end_date_time": T(2018, 7, 11, 7)},
                {"id": 3, "shift_type_id": 12, "start_date_time": T(2018, 7, 10, 7),
                 "end_date_time": T(2018, 7, 10, 18)}])


def _bars(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.packhouse_code, r.shift_kind), []).append((r.checkpoint, r.crates, r.short))
    return {k: sorted(v) for k, v in out.items()}


def test_throughput_day_and_night(spark):
    t = _throughput_tables(spark)
    day = _bars(throughput.shift_throughput(t, T(2018, 7, 10, 11), ["PH2", "PH3"]))
    assert day[("PH2", 0)] == sorted([("10-00", 210.5, -10.5), ("14-00", 211.5, 138.5),
                                      ("17-00", 213.5, 536.5)])
    assert day[("PH3", None)] == sorted([("10-00", 0.0, 0.0), ("14-00", 0.0, 0.0),
                                        ("17-00", 0.0, 0.0)])
    assert ("PH1", 0) not in day
    edge = _bars(throughput.shift_throughput(t, T(2018, 7, 10, 18), ["PH2"]))
    assert edge[("PH2", 0)] == sorted([("21-00", 217.5, -17.5), ("00-20", 217.5, 132.5),
                                       ("03-00", 217.5, 532.5)])
    assert edge[("PH2", 1)] == sorted([("21-00", 10.0, 190.0), ("00-20", 30.0, 320.0),
                                       ("03-00", 30.0, 720.0)])


def test_current_checkpoint_and_dead_zone(spark):
    t = _throughput_tables(spark)
    now = {(r.packhouse_code, r.shift_kind): r for r in
           throughput.current_checkpoint(t, T(2018, 7, 10, 11), ["PH2", "PH3"]).collect()}
    assert (now[("PH2", 0)].crates, now[("PH2", 0)].short) == (211.5, 138.5)
    assert now[("PH3", None)].checkpoint == "14-00" and now[("PH3", None)].in_period
    dead = throughput.current_checkpoint(t, T(2018, 7, 10, 17, 30), ["PH2"]).collect()
    assert [(r.checkpoint, r.in_period, r.crates, r.short) for r in dead] == [
        ("21-00", False, 0.0, 0.0)]
    late = {r.shift_kind: r for r in
            throughput.current_checkpoint(t, T(2018, 7, 11, 1), ["PH2"]).collect()}
    assert (late[1].checkpoint, late[1].crates, late[1].short) == ("03-00", 30.0, 720.0)


def _quality_tables(spark):
    # Made-up pallets A-J; see the table in the weekly quality docstring for what each exercises.
    pallets = [("A", "PASSED", 1, "FULL"), ("B", "FAILED", 2, "FULL"), ("C", None, None, "FULL"),
               ("D", "FAILED", None, "FULL"), ("E", "PENDING", 3, "FULL"),
               ("F", "PASSED", 4, "PARTIAL"), ("G", "PASSED", 5, "FULL"),
               ("H", "PASSED", 6, "FULL"), ("I", "FAILED", 7, "FULL"), ("J", "PASSED", None, "FULL")]
    seqs = [("A", None, 1, "PH2", T(2018, 7, 10), 1), ("A", None, 2, "PH3", T(2018, 7, 10), 1),
            (None, "B", 1, "PH2", T(2018, 7, 10), 1), ("C", None, 1, "PH2", T(2018, 7, 10), 1),
            ("D", None, 1, "PH2", T(2018, 7, 10), 1), ("E", None, 1, "PH2", T(2018, 7, 15), 1),
            ("F", None, 1, "PH2", T(2018, 7, 10), 1), ("G", None, 1, "PH3", T(2018, 7, 8), 1),
            ("G", None, 2, "PH2", T(2018, 7, 9), 1), ("H", None, 1, "PH2", T(2017, 7, 12), 1),
            ("I", None, 1, "PH1", T(2018, 7, 10), 1), ("I", None, 2, "PH2", T(2018, 7, 10), 1),
            ("J", None, None, "PH3", T(2018, 7, 10), 1), ("J", None, 1, "PH3", T(2018, 7, 10), 2),
            ("J", None, 2, "PH2", T(2018, 7, 10), 1)]
    site_id = {"PH1": 1, "PH2": 2, "PH3": 3}
    return tables(
        spark,
        pallets=[{"pallet_number": p, "qc_result_status": s, "ppecb_inspection_id": i,
                  "build_status": b} for p, s, i, b in pallets],
        pallet_sequences=[{"id": n, "pallet_number": p, "scrapped_pallet_number": sp,
                           "pallet_sequence_number": q, "production_run_id": site_id[site],
                           "fg_product_id": fg, "packed_date_time": ts}
                          for n, (p, sp, q, site, ts, fg) in enumerate(seqs)],
        production_runs=[{"id": i, "packhouse_resource_id": i} for i in (1, 2, 3)],
        resources=[{"id": i, "resource_code": c} for c, i in site_id.items()],
        fg_products=[{"id": 1}])


def test_weekly_quality_golden(spark):
    t = _quality_tables(spark)
    rows = [tuple(r) for r in quality.weekly_quality(t, 28, ["PH2", "PH3"]).collect()]
    assert rows == [("PH2", 8, 4, 2, 3, 22), ("PH3", 0, 0, 0, 0, 0)]
    rows = [tuple(r) for r in quality.weekly_quality(t, 28, ["PH2", "PH3"], 2018).collect()]
    assert rows == [("PH2", 7, 3, 2, 3, 25), ("PH3", 0, 0, 0, 0, 0)]


def test_running_hours_by_kind(spark):
    cols = ["running_hours_at_10", "running_hours_at_14", "running_hours_at_17",
            "running_hours_at_21", "running_hours_at_0020", "running_hours_at_03"]

    def shift(i, kind_type, values):
        row = {"id": i, "shift_type_id": kind_type, "start_date_time": T(2017, 10, 6, 7),
               "end_date_time": T(2017, 10, 6, 18)}
        row.update({c: None if v is None else Decimal(str(v)) for c, v in zip(cols, values)})
        return row

    t = tables(spark, resources=[{"id": 2, "resource_code": "PH2"}],
               shift_types=[{"id": 10, "packhouse_resource_id": 2, "day_night_or_custom": 0},
                            {"id": 11, "packhouse_resource_id": 2, "day_night_or_custom": 1},
                            {"id": 12, "packhouse_resource_id": 2, "day_night_or_custom": None}],
               shifts=[shift(1, 10, (2.5, 6, None, 9, 9, 9)), shift(2, 10, (1, None, None, 9, 9, 9)),
                       shift(3, 11, (9, 9, 9, 2, 4.25, 7)), shift(4, 12, (1, 2, 3, 4, 5, 6))])
    got = {}
    for r in hours.running_hours(t, T(2017, 10, 6, 10), ["PH2", "PH3"]).collect():
        got.setdefault(r.shift_kind, []).append((r.position, r.checkpoint, r.hours))
    assert sorted(got[0]) == [(1, "10-00", 3.5), (2, "14-00", 6.0), (3, "17-00", 0.0)]
    assert sorted(got[1]) == [(1, "21-00", 2.0), (2, "00-20", 4.25), (3, "03-00", 7.0)]
    assert sorted(got[None]) == [(i + 1, c, float(i + 1)) for i, c in enumerate(
        ["10-00", "14-00", "17-00", "21-00", "00-20", "03-00"])]


def test_packout_percent_rules(spark):
    rows = [(Decimal("750"), Decimal("1000")), (Decimal("125"), Decimal("1000")),
            (Decimal("5"), None), (Decimal("10"), None), (Decimal("10"), Decimal("0")), (None, None)]
    df = spark.createDataFrame(rows, "c decimal(14,2), t decimal(14,2)")
    got = [r[0] for r in df.select(packout_percent(F.col("c"), F.col("t"))).collect()]
    assert got == [75, 13, 500, None, None, None]


def test_change_rules(spark):
    rows = [(8.0, 9.0), (8.0, 7.0), (10.2, 10.9), (0.5, 3.0), (0.0, 3.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "p double, c double")
    got = [tuple(r) for r in df.select(change_percent(F.col("c"), F.col("p")),
                                       change_direction(F.col("c"), F.col("p"))).collect()]
    assert got == [(13, "up"), (12, "down"), (0, "down"), (None, "up"), (None, None), (None, None)]
