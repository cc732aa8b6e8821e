"""Write output tables as CSV or Parquet."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.sources.csv_files import write_csv
from orderloom.sources.staging import resolve_output_path

log = logging.getLogger(__name__)

FORMATS = ("csv", "parquet")


def write_table(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a folder, creating its parents and overwriting existing output.

    Parquet output is partitioned by ``partition_by`` to allow partition pruning.
    """
    if file_format == "csv":
        write_csv(df, path)
    elif file_format == "parquet":
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    else:
        raise ValueError(
            f"Unknown format {file_format!r}: use one of {', '.join(FORMATS)}"
        )


def publish_table(
    df: DataFrame, name: str, output_dir: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir/name`` and read it back.

    Without ``output_dir``, it is written to a temporary folder kept until the application ends.
    """
    spark = df.sparkSession
    path = resolve_output_path(spark, output_dir, name)
    write_table(df, path, "parquet", partition_by)
    log.info("Stored %s", path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
