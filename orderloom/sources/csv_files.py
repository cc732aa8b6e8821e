"""CSV I/O compatible with spreadsheets and BI tools: quotes are doubled and whitespace is preserved."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from orderloom.columns import SOURCE_POSITION
from orderloom.distributed.jobs import run_concurrently
from orderloom.sources.filesystem import copy_file, matching_paths, remove_folder
from orderloom.sources.layout import validate_required_columns, file_scan_position
from orderloom.sources.literals import array_literal
from orderloom.sources.staging import get_temp_path

# Strings that export tools use to represent null.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    missing_tokens: Collection[str] = MISSING_TOKENS,
    optional: Collection[str] = (),
    multiline: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Read a CSV file or directory into a DataFrame with the given column names and types.

    Columns are matched by name against each file's header. A missing column is an error unless it
    is ``optional``. Empty fields, ``missing_tokens`` and values that cannot be cast become null.
    LF and CRLF line endings may be mixed within a file, and only empty lines are skipped.

    Args:
        multiline: Whether fields may contain line breaks. If true, each file is read by one task.
            Otherwise Spark splits large files and also skips whitespace-only lines.
        numbered: Whether to add a ``SOURCE_POSITION`` column.
    """
    # Set lineSep explicitly, since auto-detection would also normalize line endings inside fields.
    options = {**_CSV_OPTIONS, "lineSep": "\n", "multiLine": multiline}

    def read_file_group(header: Sequence[str], files: list[str]) -> DataFrame:
        column_names = [name.removesuffix("\r") for name in header]
        validate_required_columns(files[0], column_names, column_types, optional)
        schema = StructType([StructField(name, StringType()) for name in header])
        raw_df = spark.read.csv(files, schema, **options)
        fields = [col("`{}`".format(name.replace("`", "``"))) for name in header]
        is_empty_line = (
            fields[0].eqNullSafe("\r") & coalesce(*fields[1:], lit(None)).isNull()
        )
        fields[-1] = regexp_replace(fields[-1], r"\r\z", "")
        raw_columns = dict(zip(column_names, fields))
        output_columns = [
            _parse_column(
                raw_columns.get(name, lit("")), data_type, missing_tokens
            ).alias(name)
            for name, data_type in column_types.items()
        ]
        if numbered:
            position_in_file = (
                col("_metadata.file_block_start"),
                monotonically_increasing_id(),
            )
            output_columns.append(
                file_scan_position(*position_in_file).alias(SOURCE_POSITION)
            )
        return raw_df.where(~is_empty_line).select(output_columns)

    dfs = (
        read_file_group(header, files)
        for header, files in _group_files_by_header(spark, path, options).items()
    )
    return reduce(DataFrame.unionByName, dfs)


def _group_files_by_header(
    spark: SparkSession, path: str, options: Mapping
) -> dict[tuple, list[str]]:
    """Group files at ``path`` by header, skipping any without one. Reads only each file's first record."""
    file_uris = spark.read.text(path).inputFiles()
    files = sorted(
        re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file)) for file in file_uris
    )
    headers = run_concurrently(
        spark, lambda file: spark.read.csv(file, **options).columns, files
    )
    files_by_header = defaultdict(list)
    for file, header in headers.items():
        if header:
            files_by_header[tuple(header)].append(file)
    if not files_by_header:
        raise ValueError(f"{path} has no header")
    return files_by_header


def _parse_column(
    text: Column, data_type: str, missing_tokens: Collection[str]
) -> Column:
    is_missing = array_contains(
        array_literal(["", *missing_tokens], "array<string>"), text
    )
    # Some tools write integers as floats (3 as 3.0) when the column contains nulls.
    value = (
        regexp_replace(text, r"\.0+$", "") if data_type in ("int", "bigint") else text
    )
    return when(~is_missing, value).try_cast(data_type)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with CSV part files, each with a header."""
    formatted_df = df.select(
        [_format_as_string(field).alias(field.name) for field in df.schema]
    )
    formatted_df.write.csv(path, mode="overwrite", **_CSV_OPTIONS)


def write_csv_file(df: DataFrame, path: str, sort_keys: Sequence[Column | str]) -> None:
    """Write a small DataFrame as a single sorted CSV file at ``path``, overwriting any existing file."""
    spark = df.sparkSession
    temp_dir = get_temp_path(spark, "csv-file")
    write_csv(df.repartition(1).sortWithinPartitions(*sort_keys), temp_dir)
    (part_file,) = matching_paths(spark, f"{temp_dir}/part-*")
    copy_file(spark, part_file, path)
    remove_folder(spark, temp_dir)


def _format_as_string(field: StructField) -> Column:
    value = col(field.name)
    text = value.cast("string")
    if isinstance(field.dataType, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(field.dataType, DoubleType):
        # The JVM formats 0.0002 as 2.0E-4. Use fixed-point notation when no precision is lost.
        decimal_text = value.try_cast("decimal(38,20)").try_cast("string")
        trimmed_text = regexp_replace(decimal_text, r"(\.\d+?)0*$", "$1")
        return when(
            text.contains("E") & (decimal_text.cast("double") == value), trimmed_text
        ).otherwise(text)
    return text
