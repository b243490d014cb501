"""Jobs over a data folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding the stored tables
(see ``gridlake.sources.tables``) and returns a DataFrame; none of them
collects data to the driver.  They are the named, ready-to-run forms of
the transforms in ``gridlake.plans`` and ``gridlake.sources``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.lookup import ZoneNames
from gridlake.plans import (
    documents,
    flow_reports,
    forecast,
    gold,
    hourly_series,
    lineage,
    maintenance,
    mix_reports,
    monitoring,
    pipeline,
    recovery,
    revisions,
    silver,
    tracing,
    typical_days,
)
from gridlake.schemas import DECLARED_FIELDS, SIGNAL_FLOWS, SIGNAL_MIX, SILVER_PARTITIONS
from gridlake.session import run_folder
from gridlake.sources import bronze, responses, sinks, tables, zones


# Silver ---------------------------------------------------------------------


def mix_hour_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of every stored mix document, typed, before deduplication."""
    return silver.mix_hour_records(tables.mix_docs(spark, data_dir))


def flow_hour_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null counterparty value of every stored flow document."""
    return silver.flow_hour_entries(tables.flow_docs(spark, data_dir))


def silver_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision of every (zone, hour) of generation mix."""
    return silver.silver_mix(tables.mix_docs(spark, data_dir))


def silver_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null value of every (zone, hour, direction, counterparty) flow."""
    return silver.silver_flows(tables.flow_docs(spark, data_dir))


# Zone metadata ------------------------------------------------------------------


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone code to name, from the latest good metadata snapshot."""
    return zones.zone_dimension(tables.zone_payloads(spark, data_dir))


def zone_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name versions of every zone across metadata snapshots."""
    return zones.zone_name_history(tables.zone_payloads(spark, data_dir))


# Gold ---------------------------------------------------------------------------


def daily_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily imported energy per zone, source zone and ingestion."""
    return gold.daily_flows(silver_flows(spark, data_dir), zone_dimension(spark, data_dir), "import")


def daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exported energy per zone, destination zone and ingestion."""
    return gold.daily_flows(silver_flows(spark, data_dir), zone_dimension(spark, data_dir), "export")


def daily_imports_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily imports per zone and source zone, one row per day."""
    return gold.daily_flows(
        silver_flows(spark, data_dir), zone_dimension(spark, data_dir), "import", by_ingestion=False
    )


def daily_exports_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exports per zone and destination zone, one row per day."""
    return gold.daily_flows(
        silver_flows(spark, data_dir), zone_dimension(spark, data_dir), "export", by_ingestion=False
    )


def daily_relative_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily source shares per zone and ingestion."""
    return gold.daily_relative_mix(silver_mix(spark, data_dir), zone_dimension(spark, data_dir))


def daily_relative_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily source shares per zone, one row per day."""
    return gold.daily_relative_mix(silver_mix(spark, data_dir), zone_dimension(spark, data_dir), by_ingestion=False)


# Flow reports -------------------------------------------------------------------


def daily_net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports minus exports per zone and day."""
    return flow_reports.daily_net_balance(silver_flows(spark, data_dir))


def hourly_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total imports, exports and net position per zone-hour."""
    return flow_reports.hourly_net_position(silver_flows(spark, data_dir))


def flow_matrix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy per zone, counterparty and direction."""
    return flow_reports.flow_matrix_monthly(silver_flows(spark, data_dir))


def top_import_partners_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest import sources of each zone and month."""
    return flow_reports.top_import_partners_monthly(silver_flows(spark, data_dir))


def bidirectional_flow_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-hours with one counterparty on both sides."""
    return flow_reports.bidirectional_flow_hours(silver_flows(spark, data_dir))


def pair_net_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net energy per zone and counterparty."""
    return flow_reports.pair_net_daily(silver_flows(spark, data_dir))


def flow_direction_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reversals of the net flow per zone and counterparty."""
    return flow_reports.flow_direction_switches(silver_flows(spark, data_dir))


def peak_import_hour_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of highest imports per zone and day."""
    return flow_reports.peak_import_hour_daily(silver_flows(spark, data_dir))


def counterparty_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counterparty's share of a zone's daily imports and exports."""
    return flow_reports.counterparty_share_daily(silver_flows(spark, data_dir))


def counterparty_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties of each zone with hours, period and energy."""
    return flow_reports.counterparty_catalog(silver_flows(spark, data_dir))


def interconnector_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both zones' views of the hourly flow between them."""
    return flow_reports.interconnector_symmetry(silver_flows(spark, data_dir))


def import_dependency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily imports as a percentage of own generation."""
    return flow_reports.import_dependency_daily(silver_flows(spark, data_dir), silver_mix(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counterparties per zone and month."""
    return flow_reports.approx_distinct_counterparties(flow_hour_entries(spark, data_dir))


def unmatched_zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document codes the zone dimension does not know."""
    return flow_reports.unmatched_zone_codes(
        tables.mix_docs(spark, data_dir), tables.flow_docs(spark, data_dir), ZoneNames(zone_dimension(spark, data_dir))
    )


# Mix reports --------------------------------------------------------------------


def monthly_relative_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly source shares per zone."""
    return mix_reports.monthly_relative_mix(silver_mix(spark, data_dir))


def daily_generation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per zone and source."""
    return mix_reports.daily_generation_totals(silver_mix(spark, data_dir))


def daily_storage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily storage charging and discharging energy."""
    return mix_reports.daily_storage_totals(silver_mix(spark, data_dir))


def renewable_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily renewable share per zone."""
    return mix_reports.renewable_share_daily(silver_mix(spark, data_dir))


def peak_generation_hour_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of highest generation per zone and day."""
    return mix_reports.peak_generation_hour_daily(silver_mix(spark, data_dir))


def rolling_7day_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day generation per zone-day."""
    return mix_reports.rolling_7day_generation(daily_generation_totals(spark, data_dir))


def source_ramp_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest hourly rise and fall per zone, day and source."""
    return mix_reports.source_ramp_daily(silver_mix(spark, data_dir))


def hourly_mix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver mix as one row per zone, hour and source."""
    return mix_reports.hourly_mix_long(silver_mix(spark, data_dir))


def dominant_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest source per zone-day and its share."""
    return mix_reports.dominant_source_daily(daily_generation_totals(spark, data_dir))


def zero_generation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final zone-hours that report no generation."""
    return mix_reports.zero_generation_hours(silver_mix(spark, data_dir))


def generation_rank_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by daily generation."""
    return mix_reports.generation_rank_daily(daily_generation_totals(spark, data_dir), zone_dimension(spark, data_dir))


def estimated_hours_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated, measured and unflagged final hours per zone-day."""
    return mix_reports.estimated_hours_daily(silver_mix(spark, data_dir))


def generation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of hourly total generation per zone."""
    return mix_reports.generation_quantiles_approx(silver_mix(spark, data_dir))


def update_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of update latency per zone."""
    return mix_reports.update_latency_quantiles(mix_hour_records(spark, data_dir))


def missing_hours_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing hours per zone-day."""
    return mix_reports.missing_hours_daily(silver_mix(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing hours per zone."""
    return mix_reports.coverage_gaps(silver_mix(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Electricity used per zone and hour."""
    return hourly_series.hourly_demand(silver_mix(spark, data_dir))


def gap_filled_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete hourly generation series per zone, gaps filled from neighbouring days."""
    return hourly_series.gap_filled_mix(silver_mix(spark, data_dir))


def representative_days(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """A few real days per zone that stand for all its days."""
    return typical_days.representative_days(gap_filled_mix(spark, data_dir), k)


def unexpected_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly generation beside what the zone reported at that hour on recent days."""
    return hourly_series.unexpected_generation(silver_mix(spark, data_dir))


# Revisions ----------------------------------------------------------------------


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored files supplied each zone's day in the Gold tables."""
    return lineage.gold_lineage(mix_hour_records(spark, data_dir), flow_hour_entries(spark, data_dir))


def silver_mix_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of Silver mix that each day's new files insert or update."""
    return lineage.silver_mix_changes(mix_hour_records(spark, data_dir))


def estimation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far estimated generation was from the values that replaced it."""
    return lineage.estimation_accuracy(mix_hour_records(spark, data_dir))


def revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and changes of every zone-hour of generation."""
    return revisions.revision_counts(mix_hour_records(spark, data_dir))


def revision_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily effect of revisions on generation totals."""
    return revisions.revision_impact_daily(revision_counts(spark, data_dir))


def updated_at_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning deliveries with an older update stamp than one they replaced."""
    return revisions.updated_at_regressions(mix_hour_records(spark, data_dir))


def mix_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix-reported flow totals against summed counterparty flows."""
    return revisions.mix_flow_reconciliation(silver_mix(spark, data_dir), silver_flows(spark, data_dir))


# Responses and Bronze ---------------------------------------------------------


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct fetched response, accepted or rejected with a reason."""
    return responses.triage(tables.api_responses(spark, data_dir)).report


def response_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily response counts by signal and outcome."""
    return responses.response_error_summary(responses.triage(tables.api_responses(spark, data_dir)))


def fetch_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, outcomes and landed hours per fetch run."""
    return responses.fetch_run_metrics(responses.triage(tables.api_responses(spark, data_dir)))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared fields in accepted responses."""
    return responses.schema_drift_report(responses.triage(tables.api_responses(spark, data_dir)), DECLARED_FIELDS)


def bronze_landing(spark: SparkSession, data_dir: str, data_root: str | None = None) -> DataFrame:
    """Stamp accepted responses with one run timestamp and land them in Bronze.

    Documents go under ``data_root`` (by default a new folder in the
    session's checkpoint folder); the result reports what was landed.
    """
    root = data_root or run_folder(spark, "bronze-landing")
    stamped = bronze.stamped_documents(responses.triage(tables.api_responses(spark, data_dir)), pipeline.DEFAULT_RUN_TS)
    bronze.land(stamped, root, pipeline.DEFAULT_RUN_TS)
    return bronze.read_landing_report(spark, root, pipeline.DEFAULT_RUN_TS, stamped)


def ingestion_manifest(spark: SparkSession, data_dir: str, data_root: str | None = None) -> DataFrame:
    """Size, checksum and API version of every accepted response, stored with the landed documents."""
    root = data_root or run_folder(spark, "manifest")
    bronze.land_manifest(responses.triage(tables.api_responses(spark, data_dir)), root)
    return bronze.read_manifest(spark, root)


def rejected_response_archive(spark: SparkSession, data_dir: str, data_root: str | None = None) -> DataFrame:
    """Every rejected response with its reason and its body as received, archived once."""
    root = data_root or run_folder(spark, "rejected")
    bronze.archive_rejected(responses.triage(tables.api_responses(spark, data_dir)), root)
    return bronze.read_rejected(spark, root)


def failed_fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every failed fetch, which of its hours are still missing."""
    triaged = responses.triage(tables.api_responses(spark, data_dir))
    fetched = bronze.stamped_documents(triaged, pipeline.DEFAULT_RUN_TS)
    docs = {s: d.unionByName(bronze.parsed_documents(fetched, s)) for s, d in _docs_by_signal(spark, data_dir).items()}
    return recovery.failed_fetch_recovery(triaged, docs)


def _docs_by_signal(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {SIGNAL_MIX: tables.mix_docs(spark, data_dir), SIGNAL_FLOWS: tables.flow_docs(spark, data_dir)}


def bronze_document_validation(spark: SparkSession, data_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Each stored document checked against required fields and formats.

    Invalid documents are written with their reason under
    ``quarantine_root`` (by default a new folder in the session's
    checkpoint folder), one folder per signal.
    """
    return documents.validate_and_quarantine(_docs_by_signal(spark, data_dir), quarantine_root or run_folder(spark, "quarantine"))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files that repeat an earlier file's content."""
    return documents.duplicate_payloads(_docs_by_signal(spark, data_dir))


def _datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All Silver and Gold tables; Silver is computed once and stored, and Gold reads it from there."""
    folder = run_folder(spark, "silver")
    stored = {}
    for name, table in (("silver_mix", silver_mix(spark, data_dir)), ("silver_flows", silver_flows(spark, data_dir))):
        table.write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    zone_names = zone_dimension(spark, data_dir)
    return stored | {
        "daily_imports": gold.daily_flows(stored["silver_flows"], zone_names, "import"),
        "daily_exports": gold.daily_flows(stored["silver_flows"], zone_names, "export"),
        "daily_relative_mix": gold.daily_relative_mix(stored["silver_mix"], zone_names),
    }


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every Silver and Gold dataset and of Bronze."""
    return documents.load_counts(spark, _docs_by_signal(spark, data_dir), _datasets(spark, data_dir))


# Point-in-time views, refreshes and table writes --------------------------------

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
CUTOFF = dt.date(2026, 4, 1)


def as_of_silver_mix(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver mix as it stood when only files stamped up to ``as_of`` had arrived."""
    return silver.silver_mix(maintenance.stamped_up_to(tables.mix_docs(spark, data_dir), as_of))


def as_of_silver_flows(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Silver flows as they stood when only files stamped up to ``as_of`` had arrived."""
    return silver.silver_flows(maintenance.stamped_up_to(tables.flow_docs(spark, data_dir), as_of))


def gold_date_refresh(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Gold date partitions invalidated by files in folders on or after ``cutoff``."""
    return maintenance.touched_dates(tables.mix_docs(spark, data_dir), tables.flow_docs(spark, data_dir), cutoff)


def dual_format_write(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Silver flows written once as partitioned Parquet and once as a catalog table.

    Without the Delta Lake connector the table is a Parquet catalog table.
    """
    root = out_root or run_folder(spark, "dual-format")
    fmt = "delta" if sinks.delta_available(spark) else "parquet"
    name = f"silver_flows_{uuid.uuid4().hex[:8]}"
    return maintenance.dual_format_write(
        silver_flows(spark, data_dir), f"{root}/parquet/silver_flows", name, f"{root}/table/silver_flows", SILVER_PARTITIONS, fmt
    )


def table_format_append(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Append this run's Silver and Gold results to catalog tables.

    The tables lie under ``out_root`` and are named after it, so runs with the
    same root append to the same tables. The default is a new folder.
    """
    root = out_root or run_folder(spark, "table-append")
    fmt = "delta" if sinks.delta_available(spark) else "parquet"
    suffix = uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip("/")).hex[:8]
    datasets = {
        f"{name}_{suffix}": (table, SILVER_PARTITIONS if name.startswith("silver") else ["date"])
        for name, table in _datasets(spark, data_dir).items()
    }
    report = maintenance.append_tables(spark, datasets, root, fmt)
    return report.withColumn("dataset", F.regexp_replace("dataset", f"_{suffix}$", ""))


RUN_DATES = (dt.date(2026, 3, 1), dt.date(2026, 5, 1), dt.date(2026, 7, 2))


def grid_append_runs(spark: SparkSession, data_dir: str, run_dates=RUN_DATES, table_root: str | None = None) -> DataFrame:
    """Successive runs, each over the files stored before its date, that add their full results to the same tables."""
    root = table_root or run_folder(spark, "append-runs")
    names = ZoneNames(zone_dimension(spark, data_dir))
    rows, stored = [], {}
    for run_date in sorted(run_dates):
        docs = {s: maintenance.folder_before(d, run_date) for s, d in _docs_by_signal(spark, data_dir).items()}
        for dataset, added in pipeline.append_run(spark, docs, names, run_date, root).items():
            stored[dataset] = stored.get(dataset, 0) + added
            rows.append((run_date, dataset, added, stored[dataset]))
    return spark.createDataFrame(rows, "run_date date, dataset string, rows_appended bigint, rows_stored bigint")


# Tracing and forecasting --------------------------------------------------------


def consumption_mix_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly consumption-based source mix per zone."""
    return tracing.consumption_mix_tracing(silver_mix(spark, data_dir), silver_flows(spark, data_dir))


def carbon_intensity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly grams of CO2 equivalent per kWh produced and consumed in each zone."""
    return tracing.carbon_intensity_hourly(silver_mix(spark, data_dir), silver_flows(spark, data_dir), tables.emission_factors(spark, data_dir))


def emissions_ledger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes of CO2 equivalent produced, imported, exported and consumed per zone and day."""
    return tracing.emissions_ledger_daily(silver_mix(spark, data_dir), silver_flows(spark, data_dir), tables.emission_factors(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the forecast would have missed on every past day."""
    return forecast.forecast_backtest(silver_mix(spark, data_dir))


def generation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly generation per zone and source, from the whole history."""
    return forecast.generation_forecast(silver_mix(spark, data_dir))


# Monitoring ---------------------------------------------------------------------


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fresh each zone's final data is, and how far it lags the newest ingestion."""
    return monitoring.data_freshness(silver_mix(spark, data_dir), silver_flows(spark, data_dir))


def first_delivery_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each hour its first delivery arrived, per zone and day."""
    return monitoring.first_delivery_delay_daily(mix_hour_records(spark, data_dir))


def zone_dimension_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Zone code to name as it stood at ``as_of``, from the name history."""
    return zones.zone_dimension_as_of(zone_name_history(spark, data_dir), as_of)
