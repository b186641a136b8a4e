"""Every report with reference SQL equals it, on the small tables and the odd ones."""

import pytest

from tests.compare import duckdb_rows, same_rows
from tipline import jobs
from tipline.plans import reference_sql

S = jobs.DEFAULT_SETTINGS
PARAMS = reference_sql.parameters(S.as_of, S.sites, S.week, S.iso_year, S.lines, S.overrides,
                                  (S.replay_start, S.replay_end))
REPORTS = [n for n in reference_sql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    cols, expected = duckdb_rows(tables_dir, reference_sql.render(name, PARAMS))
    df = getattr(jobs, name)(spark, tables_dir)
    assert df.columns == cols
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg


def test_weekly_quality_is_ordered_by_site(spark, data_dir):
    rows = jobs.weekly_quality(spark, f"{data_dir}/sf0.01").collect()
    codes = [r.packhouse_code for r in rows]
    assert codes == sorted(codes)
    assert set(codes) == set(S.sites)
