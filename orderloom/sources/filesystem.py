"""Path utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def get_path_fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return a path's file count, total bytes and modification time, for detecting new files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    modified_at = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return summary.getFileCount(), summary.getLength(), modified_at


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy ``source`` to ``target``, creating parent directories and overwriting any existing file."""
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    if target_fs.getUri().getScheme() == "file":
        # Hadoop's default LocalFileSystem would write a checksum file next to the copy.
        target_fs = target_fs.getRawFileSystem()
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(target_path, True), 1 << 16, True
    )


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory created by this application."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)
