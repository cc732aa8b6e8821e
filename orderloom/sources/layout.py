"""Column validation and source row ordering shared by the CSV and Parquet readers."""

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, replace, struct, url_decode

log = logging.getLogger(__name__)


def validate_required_columns(
    path: str,
    actual: Collection[str],
    expected: Iterable[str],
    optional: Collection[str],
) -> None:
    """Raise ``ValueError`` listing missing required columns, or warn about missing optional ones."""
    missing = [name for name in expected if name not in actual]
    if missing_required := [name for name in missing if name not in optional]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}")
    if missing:
        log.warning(
            "%s lacks the columns %s, which are read as null", path, ", ".join(missing)
        )


def file_scan_position(*position_columns: Column) -> Column:
    """Build a sort key that orders scanned rows by file path, then by ``position_columns``."""
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return struct(path.alias("path"), array(*position_columns).alias("place"))
