"""Export the three summary tables as single CSV files with stable names for dashboards."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, inline, lit, nullif, row_number, struct

from orderloom.columns import SOURCE_POSITION
from orderloom.distributed.jobs import run_concurrently
from orderloom.plans.batch import get_table_path, write_reporting_table
from orderloom.plans.mart import REPORTING_TABLES, SUMMARY_TABLES, Mart
from orderloom.settings import DEFAULT_SETTINGS, Settings
from orderloom.sources.csv_files import read_csv
from orderloom.sources.staging import get_temp_path


def unpivot_summary_tables(
    tables: Mapping[str, DataFrame],
    get_sort_columns: Callable[[str], Sequence[Column | str]],
) -> DataFrame:
    """Unpivot summary tables to one row per cell, for comparison with dashboard values.

    ``position`` is the 1-based row number within a table, ordered by ``get_sort_columns(name)``.
    Each cell populates either ``text_value`` or ``number_value``; both are null for empty cells.
    """

    def build_cell_struct(column: str, data_type: str) -> Column:
        text_value = (
            nullif(col(column), lit("")) if data_type == "string" else lit(None)
        )
        number_value = lit(None) if data_type == "string" else col(column)
        return struct(
            lit(column).alias("column_name"),
            text_value.cast("string").alias("text_value"),
            number_value.cast("double").alias("number_value"),
        )

    def unpivot_table(name: str) -> DataFrame:
        position = row_number().over(Window.orderBy(*get_sort_columns(name)))
        cells = array(
            *(build_cell_struct(*column) for column in REPORTING_TABLES[name].items())
        )
        numbered_df = tables[name].withColumn("position", position)
        return numbered_df.select(
            lit(name).alias("table_name"), "position", inline(cells)
        )

    return reduce(DataFrame.unionByName, map(unpivot_table, tables))


def dashboard_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cohort, state and KPI tables as one CSV file each and return their unpivoted contents.

    A rerun overwrites the three files and leaves everything else in ``output_dir`` unchanged.
    """
    target_dir = output_dir or get_temp_path(spark, "dashboard")
    mart = Mart.open(spark, data_dir, settings).stage_sales(located=True).stage_buyers()

    def write_and_read_back(name: str) -> DataFrame:
        write_reporting_table(name, mart.table(name), target_dir, "csv")
        path = get_table_path(target_dir, name, "csv")
        return read_csv(
            spark, path, REPORTING_TABLES[name], missing_tokens=(), numbered=True
        )

    return unpivot_summary_tables(
        run_concurrently(spark, write_and_read_back, SUMMARY_TABLES),
        lambda _: [SOURCE_POSITION],
    )
