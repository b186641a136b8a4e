"""The warehouse load against DuckDB, and estimates against exact figures."""

import math
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from tipline.plans import bins, quality, throughput
from tipline.sources import warehouse
from tipline.sources.tables import PLANT_TABLES, SCHEMAS, PlantTables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_counts_and_keeps_all_rows(spark, data_dir, tmp_path, folder):
    source = f"{data_dir}/{folder}"
    report = warehouse.load_domain_tables(spark, source, str(tmp_path)).collect()
    assert [r.table_name for r in report] == list(PLANT_TABLES)
    for r in report:
        key = SCHEMAS[r.table_name].fields[0].name
        _, [want] = duckdb_rows(source, f"""
            SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {r.table_name})), count(*) - count({key}),
                   (SELECT count(*) FROM (SELECT {key} FROM {r.table_name} WHERE {key} IS NOT NULL
                                          GROUP BY {key} HAVING count(*) > 1))
            FROM {r.table_name}""")
        assert tuple(r)[1:] == (*want, want[2]), r.table_name
        stored, aside = (spark.read.parquet(f"{tmp_path}/{at}{r.table_name}") for at in ("", "quarantine/"))
        assert (stored.count(), aside.count()) == (r.rows - r.null_keys, r.null_keys)


def test_null_and_repeated_keys_are_counted(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "c"), (None, "c"), (None, None)],
                                 "id bigint, note string")
    want = {"rows": 7, "distinct_rows": 5, "null_keys": 3, "repeated_keys": 1, "bad_rows": 3}
    assert warehouse.key_report(rows, "id") == want
    assert warehouse.key_report(rows.where("false"), "id") == dict.fromkeys(want, 0)


def assert_quantiles(estimates, values, names):
    """Each estimate is the value whose rank is the share of the group's size."""
    assert estimates and {k for k, _ in estimates} == set(values)
    for key, row in estimates:
        own = sorted(values[key])
        assert row.n == len(own)
        for name, share in names.items():
            assert row[name] == own[max(math.ceil(share * len(own)) - 1, 0)], (key, name)


def test_shift_total_quantiles(spark, data_dir):
    tables = PlantTables(spark, f"{data_dir}/sf0.01")
    exact = defaultdict(list)
    for r in throughput.shift_end_rows(throughput.shift_checkpoint_history(tables)).collect():
        exact[r.packhouse_code, r.shift_kind].append(r.crates)
    got = [((r.packhouse_code, r.shift_kind), r) for r in throughput.approx_shift_total_quantiles(tables).collect()]
    assert_quantiles(got, exact, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})


def test_distinct_pallets(spark, data_dir):
    tables = PlantTables(spark, f"{data_dir}/sf0.001")
    exact = defaultdict(set)
    for r in quality.pallet_contents_report(tables).where("packed_date_time IS NOT NULL").collect():
        if r.pallet_key is not None:
            exact[(r.packhouse_code, *r.packed_date_time.isocalendar()[:2])].add(r.pallet_key)
    got = {tuple(r)[:3]: r.pallets_estimate for r in quality.approx_distinct_pallets_weekly(tables).collect()}
    assert got == {key: len(pallets) for key, pallets in exact.items()}


def test_arrival_delays_are_ordered(spark, data_dir):
    rows = bins.approx_arrival_delay_quantiles(PlantTables(spark, f"{data_dir}/sf0.001")).collect()
    assert rows and all(0 < r.n and r.p50 <= r.p99 <= r.p999 for r in rows)
