"""Reading and writing job output tables, as CSV for readability or Parquet for large volumes."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffscope.errors import InputError
from staffscope.sources import files
from staffscope.sources.csv_files import read_csv, read_written_csv, write_csv
from staffscope.sources.csv_records import CsvOptions
from staffscope.sources.csv_scan import scan_csv
from staffscope.workspace import new_folder_path

FILE_FORMATS = ("csv", "parquet")

# Sidecar file that stores a CSV table's schema and multiline flag. Spark's readers ignore it.
_SCHEMA_FILE = "_schema.json"

# Captures the ID of the task that wrote a part file and the trailing file counter within that task.
_PART_FILE_PATTERN = r"^part-(\d+)-.*c(\d+)\."


@dataclass(frozen=True)
class OutputFolder:
    """The directory where a job publishes its tables. Writing an existing table overwrites it.

    `on_published` is called on the writing thread with the name of each table once its write completes.
    """

    spark: SparkSession
    root: str
    file_format: str = "csv"
    on_published: Callable[[str], None] | None = None

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise InputError(
                f"The output format must be one of {FILE_FORMATS}, not {self.file_format!r}"
            )

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, file_format: str = "csv"
    ) -> OutputFolder:
        """Return an output folder at `root`, defaulting to a new path under the cluster's shared directory."""
        return cls(spark, root or new_folder_path(spark, "output"), file_format)

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it read back from storage, so downstream steps don't recompute it."""
        written_df = self._write(name, df)
        if self.on_published:
            self.on_published(name)
        return written_df

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        if self.file_format == "parquet":
            files.create_overwrite_writer(df, self.path(name)).parquet(self.path(name))
            return self.spark.read.schema(df.schema).parquet(self.path(name))
        multiline = write_csv(df, self.path(name))
        self.write_note(
            f"{name}/{_SCHEMA_FILE}",
            json.dumps({**df.schema.jsonValue(), "multiline": multiline}),
        )
        return read_written_csv(self.spark, self.path(name), df.schema, multiline)

    def read(self, name: str) -> DataFrame:
        """Read a table exactly as it was written."""
        if not self.has(name):
            raise InputError(f"No complete table at {self.path(name)}")
        if self.file_format == "parquet":
            return self.spark.read.parquet(self.path(name))
        return read_written_csv(
            self.spark,
            self.path(name),
            *_read_schema_metadata(self.spark, self.path(name)),
        )

    def has(self, name: str) -> bool:
        """Return whether the named table has been committed."""
        return files.is_committed(self.spark, self.path(name))

    def write_note(self, name: str, text: str) -> None:
        """Overwrite a short text file."""
        files.write_text(self.spark, self.path(name), text + "\n")


def write_order_key() -> Column:
    """Return a four-field sort key that restores the write order of a table read directly from `OutputFolder.read`.

    The key is valid however files are split across tasks, because the row ID only has to increase within a block.
    """
    part_numbers = [
        F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group).cast("int")
        for group in (1, 2)
    ]
    return F.struct(
        *part_numbers, "_metadata.file_block_start", F.monotonically_increasing_id()
    )


def read_any(
    spark: SparkSession, path: str, multiline: bool = False, check_first: bool = True
) -> DataFrame:
    """Read a Parquet table, or a CSV table as string columns, detecting the format from the file names.

    See `CsvOptions` for `multiline`; for tables written by an `OutputFolder` it is taken from the schema file. A job
    that runs inside `refusing_malformed_csv` and reads all rows before writing any can disable `check_first` to skip
    the validation pass.
    """
    if not files.exists(spark, path):
        raise InputError(f"Input not found: {path}")
    if ".csv" not in path.rstrip("/").rsplit("/", 1)[-1] and not files.has_match(
        spark, f"{path}/*.csv*"
    ):
        return spark.read.parquet(path)
    if files.exists(spark, f"{path}/{_SCHEMA_FILE}"):
        _, multiline = _read_schema_metadata(spark, path)
    if check_first:
        return read_csv(spark, path, infer_types=False, multiline=multiline)
    return scan_csv(spark, path, CsvOptions(multiline))


def _read_schema_metadata(
    spark: SparkSession, table_path: str
) -> tuple[StructType, bool]:
    metadata = json.loads(files.read_text(spark, f"{table_path}/{_SCHEMA_FILE}"))
    return StructType.fromJson(metadata), metadata.get("multiline", True)
