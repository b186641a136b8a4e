"""Ready-to-run reports: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file per plant table, named after it.  The
reports that need a tick, a site list, a week or lines use
:data:`DEFAULT_SETTINGS`; call the plan functions in :mod:`tipline.plans`
directly to choose others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tipline.plans import (bins, feed, forecast, hours, line_output, lines, pallets, past_state, quality, replay,
                           report, risk, scorecard, throughput)
from tipline.session import checkpoint_root, run_folder
from tipline.sources import codes, warehouse
from tipline.sources.tables import PlantTables


@dataclass(frozen=True)
class Settings:
    as_of: dt.datetime = dt.datetime(2024, 7, 10, 11, 0, 0)
    sites: tuple[str, ...] = ("PH2", "PH3", "PH4")
    week: int = 28
    iso_year: int | None = None
    lines: tuple[str, ...] = ("21", "22", "41", "42")
    overrides: tuple[tuple[str, float], ...] = (("PH2", 500.0), ("PH3", 0.0))
    replay_start: dt.datetime = dt.datetime(2024, 7, 9, 15, 0, 0)
    replay_end: dt.datetime = dt.datetime(2024, 7, 10, 9, 0, 0)
    replay_step: dt.timedelta = dt.timedelta(minutes=5)


DEFAULT_SETTINGS = Settings()
S = DEFAULT_SETTINGS


def tables_of(spark: SparkSession, tables_dir: str) -> PlantTables:
    return PlantTables(spark, tables_dir)


# ---- live dashboard reports ------------------------------------------------------

def shift_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.shift_throughput(tables_of(spark, tables_dir), S.as_of, S.sites)


def current_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.current_checkpoint(tables_of(spark, tables_dir), S.as_of, S.sites)


def weekly_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.weekly_quality(tables_of(spark, tables_dir), S.week, S.sites, S.iso_year)


def running_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.running_hours(tables_of(spark, tables_dir), S.as_of, S.sites)


def line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.line_status(tables_of(spark, tables_dir), S.lines)


def active_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.active_shifts(tables_of(spark, tables_dir), S.as_of)


def concurrent_shift_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.concurrent_shift_kinds(tables_of(spark, tables_dir), S.as_of)


def missing_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.missing_sites(tables_of(spark, tables_dir), S.as_of, S.sites)


def outcome_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.outcome_shares(tables_of(spark, tables_dir), S.week, S.sites, S.iso_year)


def packout_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.packout_gauge(tables_of(spark, tables_dir), S.lines)


# ---- history ---------------------------------------------------------------------

def shift_checkpoint_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.shift_checkpoint_history(tables_of(spark, tables_dir))


def worst_shifts_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.worst_shifts_per_site(tables_of(spark, tables_dir))


def shift_target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.shift_target_attainment(tables_of(spark, tables_dir))


def approx_shift_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.approx_shift_total_quantiles(tables_of(spark, tables_dir))


def line_hourly_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_output.line_hourly_output(tables_of(spark, tables_dir))


def line_running_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_output.line_running_hours(tables_of(spark, tables_dir))


def tipping_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_output.tipping_reconciliation(tables_of(spark, tables_dir))


def farm_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.farm_quality(tables_of(spark, tables_dir))


def shift_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.shift_productivity(tables_of(spark, tables_dir))


def site_week_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard.site_week_scorecard(tables_of(spark, tables_dir))


def tip_windows_20min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.tip_windows_20min(tables_of(spark, tables_dir))


def weekly_quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.weekly_quality_history(tables_of(spark, tables_dir))


def rolling_rejection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rolling_rejection_rate(tables_of(spark, tables_dir))


def weekly_rejection_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.weekly_rejection_change(tables_of(spark, tables_dir))


def first_sequence_per_pallet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.first_sequence_per_pallet(tables_of(spark, tables_dir))


def multi_site_pallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.multi_site_pallets(tables_of(spark, tables_dir))


def qc_bucket_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.qc_bucket_anomalies(tables_of(spark, tables_dir))


def daily_pallets_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_pallets_packed(tables_of(spark, tables_dir))


def inspection_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.inspection_outcomes(tables_of(spark, tables_dir))


def pallet_qc_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pallet_qc_flags(tables_of(spark, tables_dir))


def approx_distinct_pallets_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_pallets_weekly(tables_of(spark, tables_dir))


def running_hours_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours.running_hours_history(tables_of(spark, tables_dir))


def run_packout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.run_packout(tables_of(spark, tables_dir))


def farm_packout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.farm_packout(tables_of(spark, tables_dir))


def line_monthly_packout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.line_monthly_packout(tables_of(spark, tables_dir))


def lines_with_multiple_open_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.lines_with_multiple_open_runs(tables_of(spark, tables_dir))


# ---- bins --------------------------------------------------------------------------

def dedupe_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.dedupe_bins(tables_of(spark, tables_dir).bins)


def weighted_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.weighted_bins_report(tables_of(spark, tables_dir))


def bin_shift_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.bin_shift_calendar(tables_of(spark, tables_dir))


def bins_outside_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.bins_outside_shift(tables_of(spark, tables_dir))


def late_bin_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.late_bin_arrivals(tables_of(spark, tables_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.approx_arrival_delay_quantiles(tables_of(spark, tables_dir))


def untipped_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.untipped_backlog(tables_of(spark, tables_dir), S.as_of)


def shift_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.shift_idle_gaps(tables_of(spark, tables_dir))


def daily_site_crates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.daily_site_crates(tables_of(spark, tables_dir))


def daily_crates_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.daily_crates_change(tables_of(spark, tables_dir))


def latest_daily_crates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.latest_daily_crates(tables_of(spark, tables_dir), dict(S.overrides))


def hourly_tip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.hourly_tip_profile(tables_of(spark, tables_dir))


def top_products_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.top_products_monthly(tables_of(spark, tables_dir))


def commodity_mix_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.commodity_mix_weekly(tables_of(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bins.orphan_rows(tables_of(spark, tables_dir))


# ---- feed and replay ---------------------------------------------------------------

def throughput_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = feed.throughput_feed_events(tables_of(spark, tables_dir), S.as_of, S.sites)
    return feed.publish(events, f"{checkpoint_root(spark)}/feed/throughput_feed_events")


def quality_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = feed.quality_feed_events(tables_of(spark, tables_dir), S.as_of, S.sites, S.week,
                                      S.iso_year)
    return feed.publish(events, f"{checkpoint_root(spark)}/feed/quality_feed_events")


def running_hours_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.running_hours_feed_events(tables_of(spark, tables_dir), S.as_of, S.sites)


def line_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.line_feed_events(tables_of(spark, tables_dir), S.as_of, S.lines)


def kpi_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = feed.kpi_feed(tables_of(spark, tables_dir), S.as_of, S.sites, S.lines, S.week,
                         S.iso_year)
    return feed.publish(events, f"{checkpoint_root(spark)}/feed/kpi_feed")


def kpi_target_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.kpi_target_status(tables_of(spark, tables_dir), S.as_of, S.sites, S.week)


def replay_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay.replay_throughput(tables_of(spark, tables_dir), S.replay_start, S.replay_end,
                                    S.sites, S.replay_step)


def replay_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return past_state.weekly_quality_at_ticks(tables_of(spark, tables_dir), S.replay_start, S.replay_end,
                                              S.sites)


def replay_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return past_state.replay_line_status(tables_of(spark, tables_dir), S.replay_start, S.replay_end, S.lines)


def replay_kpi_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.replay_kpi_feed(tables_of(spark, tables_dir), S.replay_start, S.replay_end,
                                S.sites, S.lines, dt.timedelta(hours=1))


def pallet_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pallet_contents_report(tables_of(spark, tables_dir))


# ---- sources and sinks ---------------------------------------------------------------

def load_domain_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.load_domain_tables(spark, tables_dir, run_folder(spark, "warehouse"))


def pallet_state_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pallets' history to the warehouse and return it as stored."""
    periods = pallets.pallet_state_periods(tables_of(spark, tables_dir))
    return warehouse.store(periods, f"{run_folder(spark, 'warehouse')}/pallet_state_periods")


def standardise_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.standardise_codes(tables_of(spark, tables_dir), run_folder(spark, "warehouse"))


def report_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_items(line_monthly_packout(spark, tables_dir), ["line_code", "month"])


def sql_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.sql_report(tables_of(spark, tables_dir), report.DAILY_SITE_REPORT,
                             as_of=S.as_of)


def publish_kpi_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = [S.as_of, S.as_of + dt.timedelta(hours=1), S.as_of]
    return feed.publish_kpi_snapshots(tables_of(spark, tables_dir), run_folder(spark, "kpi_feed"),
                                      ticks, S.sites)


# ---- models and graphs ---------------------------------------------------------------

def pallet_repack_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pallets.pallet_repack_chains(tables_of(spark, tables_dir))


def recall_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pallets.recall_trace(tables_of(spark, tables_dir))


def inspection_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pallets.inspection_turnaround(tables_of(spark, tables_dir))


def shift_end_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.shift_end_forecast(tables_of(spark, tables_dir), S.as_of)


def pallet_rejection_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.pallet_rejection_risk(tables_of(spark, tables_dir))


def overlapping_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput.overlapping_shifts(tables_of(spark, tables_dir))
