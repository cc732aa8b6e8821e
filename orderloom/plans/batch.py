"""Batch job that builds the five reporting tables from a directory of raw exports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.distributed.jobs import run_concurrently
from orderloom.plans.mart import (
    REPORTING_TABLES,
    SUMMARY_TABLES,
    Mart,
    get_partition_columns,
    publishing_order,
)
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.csv_files import read_csv, write_csv_file
from orderloom.sources.exports import ExportFolder, list_batch_inputs
from orderloom.sources.literals import create_literal_df
from orderloom.sources.schemas import REQUIRED_EXPORTS, to_ddl
from orderloom.sources.sinks import write_table
from orderloom.sources.staging import stage, get_temp_path

log = logging.getLogger(__name__)

# Use a shorter churn window and count only shipped or delivered orders.
STRICT_SETTINGS = Settings(
    churn_window_days=90, valid_statuses=("delivered", "shipped")
)


@dataclass(frozen=True)
class BatchResult:
    """The five output tables of a batch run, keyed by name, and the run's row counts."""

    tables: Mapping[str, DataFrame]
    rows_loaded: Mapping[str, int]
    rows_dropped: int
    rows_written: Mapping[str, int]

    def manifest(self) -> DataFrame:
        """Return one row per written table, with its row and column counts."""
        rows = (
            {
                "table_name": name,
                "n_rows": self.rows_written[name],
                "n_columns": len(table.columns),
            }
            for name, table in self.tables.items()
        )
        spark = self.tables["fact_orders"].sparkSession
        return create_literal_df(
            spark, rows, "table_name string, n_rows bigint, n_columns int"
        )


def run_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    file_format: str = "csv",
    file_names: Mapping[str, str] | None = None,
) -> BatchResult:
    """Build the five reporting tables and write each under its name in ``output_dir``.

    Tables are written as directories of part files, except that in CSV each of the three summary
    tables is a single ``<name>.csv`` file, giving dashboards a stable path. In Parquet, the fact
    table is partitioned by month. Every table overwrites its previous output, so an interrupted
    run can be recovered by rerunning it.

    Args:
        file_format: ``csv`` for dashboard tools, or ``parquet``.
        file_names: File name overrides for exports that are not named after their table.

    Raises:
        FileNotFoundError: A required export is missing. Raised before any output is written.
        ValueError: An export is missing a required column. Raised before any output is written.
    """
    exports = ExportFolder(
        spark, data_dir, file_names, multiline_csv=settings.multiline_csv
    )
    exports.check_required()

    def count_input_rows(name: str) -> int:
        return (
            exports[name] if name in REQUIRED_EXPORTS else exports.scan(name)
        ).count()

    rows_loaded = run_concurrently(spark, count_input_rows, list_batch_inputs(exports))
    log.info("Loaded rows: %s", rows_loaded)

    mart = Mart(exports, settings).stage_fact().stage_buyers()
    mart.profile.report_dropped()
    tables = {name: mart.table(name) for name in REPORTING_TABLES}
    # Stage the summary tables, like the two large ones, so counts and queries don't recompute them.
    tables |= run_concurrently(spark, lambda name: stage(tables[name]), SUMMARY_TABLES)

    def write_and_count(name: str) -> int:
        write_reporting_table(name, tables[name], output_dir, file_format)
        return tables[name].count()

    rows_written = run_concurrently(spark, write_and_count, tables)
    log.info("Written rows: %s", rows_written)
    return BatchResult(tables, rows_loaded, mart.profile.n_undated, rows_written)


def get_table_path(output_dir: str, name: str, file_format: str) -> str:
    """Return the file or directory path of a reporting table."""
    is_single_file = file_format == "csv" and name in SUMMARY_TABLES
    return f"{output_dir}/{name}.csv" if is_single_file else f"{output_dir}/{name}"


def write_reporting_table(
    name: str, table: DataFrame, output_dir: str, file_format: str
) -> None:
    """Write a reporting table to the path from :func:`get_table_path`, overwriting existing output."""
    path = get_table_path(output_dir, name, file_format)
    if name not in SUMMARY_TABLES:
        write_table(table, path, file_format, get_partition_columns(name))
    elif file_format == "csv":
        write_csv_file(table, path, publishing_order(name))
    else:
        write_table(table.orderBy(publishing_order(name)), path, file_format)


def read_tables(
    spark: SparkSession, output_dir: str, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Read the five tables from a previous run with their declared schemas, for reports and SQL."""

    def read_table(name: str, columns: Mapping[str, str]) -> DataFrame:
        path = get_table_path(output_dir, name, file_format)
        if file_format == "parquet":
            return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)
        return read_csv(spark, path, columns, missing_tokens=())

    return {
        name: read_table(name, columns) for name, columns in REPORTING_TABLES.items()
    }


def create_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view for ``spark.sql``."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def custom_settings_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STRICT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full batch job with custom settings and return its KPIs, for what-if analysis."""
    result = run_batch(
        spark, data_dir, output_dir or get_temp_path(spark, "output"), settings
    )
    return result.tables["kpi_summary"]
