"""Access to the raw export tables in a directory."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.csv_files import read_csv
from orderloom.sources.filesystem import get_path_fingerprint, exists
from orderloom.sources.parquet_files import conform_to_schema, scan_parquet
from orderloom.sources.schemas import (
    EXPORT_COLUMNS,
    OPTIONAL_COLUMNS,
    OPTIONAL_EXPORTS,
    REQUIRED_EXPORTS,
)
from orderloom.sources.staging import release, stage


class ExportFolder(Mapping[str, DataFrame]):
    """A mapping from table name to DataFrame that lazily loads the exports in a directory.

    Each table is read from ``<name>.parquet``, falling back to ``<name>.csv``, as a single file or
    a directory of part files. A missing column is an error if the reporting tables require it.

    Args:
        file_names: File name overrides, keyed by table name.
        stage_csv: Whether to stage each CSV export as Parquet, so repeated scans parse it only once.
        multiline_csv: Whether CSV fields may contain line breaks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        stage_csv: bool = True,
        multiline_csv: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._file_names = dict(file_names or {})
        self._stage_csv = stage_csv
        self._multiline_csv = multiline_csv
        self._opened: dict[tuple[str, bool], DataFrame] = {}
        unknown_exports = sorted(self._file_names.keys() - EXPORT_COLUMNS.keys())
        if unknown_exports:
            raise ValueError(f"Unknown exports: {', '.join(unknown_exports)}")

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name, numbered=False)

    def __contains__(self, name: object) -> bool:
        return name in EXPORT_COLUMNS and any(
            exists(self._spark, path) for path in self._candidates(name)
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in EXPORT_COLUMNS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, name: str) -> str:
        """Return an export's path, or raise ``FileNotFoundError`` listing the paths tried."""
        candidates = self._candidates(name)
        for path in candidates:
            if exists(self._spark, path):
                return path
        raise FileNotFoundError(
            f"Export {name} is missing: expected {' or '.join(candidates)}"
        )

    def check_required(self) -> None:
        """Fail fast if an export required by the batch job is missing."""
        for name in REQUIRED_EXPORTS:
            self.path(name)

    def stream(self, name: str, options: Mapping[str, str]) -> DataFrame:
        """Read a Parquet export as a stream of its existing and newly added files."""
        column_types = EXPORT_COLUMNS[name]
        path = self.path(name)
        folder, _, file_name = path.rpartition("/")
        if not file_name.endswith(".parquet"):
            raise ValueError(f"Only Parquet exports can be streamed, not {file_name}")
        reader = self._spark.readStream.schema(
            scan_parquet(self._spark, path, column_types).schema
        )
        # By default, Spark skips files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d").options(**options)
        # The streaming file source accepts a single file only as a glob pattern.
        return conform_to_schema(
            reader.parquet(f"{folder}/{{{file_name}}}"),
            path,
            column_types,
            OPTIONAL_COLUMNS,
        )

    def scan(self, name: str, numbered: bool = False) -> DataFrame:
        """Read an export directly without staging, for jobs that scan it only once."""
        spark = self._spark
        column_types = EXPORT_COLUMNS[name]
        path = self.path(name)
        if path.endswith(".parquet"):
            raw_df = scan_parquet(spark, path, column_types)
            return conform_to_schema(
                raw_df, path, column_types, OPTIONAL_COLUMNS, numbered
            )
        return read_csv(
            spark,
            path,
            column_types,
            optional=OPTIONAL_COLUMNS,
            multiline=self._multiline_csv,
            numbered=numbered,
        )

    def numbered(self, name: str) -> DataFrame:
        """Return an export with a ``SOURCE_POSITION`` column."""
        return self._open(name, numbered=True)

    def stamp(self, name: str) -> tuple | None:
        """Return a fingerprint for detecting changes to an export's files, or ``None`` if it is missing."""
        return (
            get_path_fingerprint(self._spark, self.path(name)) if name in self else None
        )

    def reopen(self) -> None:
        """Invalidate the loaded tables, so that the next access reads the current files."""
        release(*self._opened.values())
        self._opened.clear()

    def _candidates(self, name: str) -> list[str]:
        if name in self._file_names:
            return [f"{self._folder}/{self._file_names[name]}"]
        return [f"{self._folder}/{name}.parquet", f"{self._folder}/{name}.csv"]

    def _open(self, name: str, numbered: bool) -> DataFrame:
        if (name, numbered) not in self._opened:
            df = self.scan(name, numbered)
            should_stage = self._stage_csv and not self.path(name).endswith(".parquet")
            self._opened[name, numbered] = stage(df) if should_stage else df
        return self._opened[name, numbered]


def list_batch_inputs(exports: Mapping[str, DataFrame]) -> list[str]:
    """Return the names of the batch job's required exports and any optional ones that are present."""
    return [*REQUIRED_EXPORTS, *(name for name in OPTIONAL_EXPORTS if name in exports)]
