"""File listing, safe overwrites and small control files, using the same Hadoop file systems Spark reads data from."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from staffscope.errors import InputError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to this directory via `create_overwrite_writer` completed, based on its `_SUCCESS` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths of the files and directories matching a path or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is or contains a non-empty data file, ignoring marker and checksum files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        status = listing.next()
        if status.getLen() > 0 and not status.getPath().getName().startswith(
            ("_", ".")
        ):
            return True
    return False


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites the whole table at `path` and writes `_SUCCESS`, regardless of cluster defaults.

    Raises `InputError` if the path contains anything but table output, so a mistyped path can't destroy other data.
    """
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if fs.exists(hadoop_path):
        _, table_files_glob = resolve_hadoop_path(
            df.sparkSession, path + "/{part-*,*=*,_*,.*.crc}"
        )
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(table_files_glob) or []):
            raise InputError(
                f"{path} holds something other than an earlier output, and won't be overwritten"
            )
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent if needed."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file such as a manifest or a run status."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
