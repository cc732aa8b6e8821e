"""Read Parquet exports, whose columns may be strings or native warehouse types."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, unix_micros

from orderloom.columns import SOURCE_POSITION
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.sources.layout import validate_required_columns, file_scan_position
from orderloom.sources.schemas import to_ddl


def scan_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet with an inferred schema, falling back to ``columns`` if the folder is empty."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(to_ddl(columns)).parquet(path)


def conform_to_schema(
    df: DataFrame,
    path: str,
    columns: Mapping[str, str],
    optional: Collection[str] = (),
    include_position: bool = False,
) -> DataFrame:
    """Select ``columns`` by name from a batch or streaming scan and cast to the declared types.

    A missing column is an error unless it is ``optional``. Dates and timestamps are always read as
    ``timestamp_ntz``, with timezone-aware values converted to UTC. If ``include_position`` is set,
    a ``SOURCE_POSITION`` column is added.
    """
    source_types = dict(df.dtypes)
    validate_required_columns(path, source_types, columns, optional)
    if df.dtypes == list(columns.items()) and not include_position:
        return df
    exprs = [
        _cast_to_declared_type(name, source_types.get(name), columns[name]).alias(name)
        for name in columns
    ]
    if include_position:
        exprs.append(
            file_scan_position(col("_metadata.row_index")).alias(SOURCE_POSITION)
        )
    return df.select(exprs)


def _cast_to_declared_type(
    name: str, source_type: str | None, declared_type: str
) -> Column:
    if source_type is None:
        return lit(None).cast(declared_type)
    if source_type == "timestamp":
        since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(name)
        return timestamp_ntz_literal(datetime(1970, 1, 1)) + since_epoch
    if source_type in ("timestamp_ntz", "date"):
        return col(name).cast("timestamp_ntz")
    if declared_type == "string" and source_type.startswith(
        ("float", "double", "decimal")
    ):
        # Some tools store integers, such as zip codes, as 1210.0 when the column contains nulls.
        return regexp_replace(col(name).try_cast(declared_type), r"\.0+$", "")
    return col(name).try_cast(declared_type)
