"""Parsing and loading of JSON manifests: hand-written lists of datasets, each a CSV input or a database query."""

from __future__ import annotations

import json
import posixpath
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from staffscope.errors import InputError
from staffscope.layout import DEFAULT_DATASET_NAME, DEFAULT_SOURCE
from staffscope.sources import files
from staffscope.sources.csv_files import read_csv
from staffscope.sources.csv_records import CsvOptions
from staffscope.sources.csv_scan import scan_csv
from staffscope.sources.database import DEFAULT_PARTITIONS, read_query

# The manifest field that holds the dataset location, by source type.
_LOCATION_FIELDS = {"csv": "path", "sqlite": "database_path", "jdbc": "url"}


@dataclass(frozen=True)
class DatasetSpec:
    """One manifest entry, with its location resolved."""

    name: str
    source: str
    location: str
    query: str | None = None
    column_map: Mapping[str, str] = field(default_factory=dict)
    partition_on: str | None = None
    partitions: int = DEFAULT_PARTITIONS
    sharded: bool = False
    schema: str | None = None
    where: str | None = None
    csv: CsvOptions = CsvOptions()

    @classmethod
    def parse(cls, entry: Mapping[str, Any], root: str) -> DatasetSpec:
        """Validate an entry and resolve a relative location against `root`."""
        name = entry.get("name") or DEFAULT_DATASET_NAME
        source = (entry.get("source") or DEFAULT_SOURCE).lower()
        if not re.fullmatch(r"[^\W_][\w .-]*", name):
            raise InputError(f"Dataset name {name!r} can't be used as a folder name")
        if source not in _LOCATION_FIELDS:
            raise InputError(f"Dataset {name!r} has the unsupported source {source!r}")
        location = entry.get(_LOCATION_FIELDS[source])
        if not location:
            raise InputError(f"Dataset {name!r} needs a {_LOCATION_FIELDS[source]}")
        if source != "csv" and not entry.get("query"):
            raise InputError(f"Dataset {name!r} needs a query")
        if source == "csv" and (entry.get("schema") or entry.get("where")):
            raise InputError(
                f"Dataset {name!r} is no database, and can't have a schema or a where"
            )
        return cls(
            name=name,
            source=source,
            location=(
                location
                if re.match(r"\w+:", location)
                else posixpath.join(root, location)
            ),
            query=entry.get("query"),
            column_map=entry.get("column_map") or {},
            partition_on=entry.get("partition_on"),
            partitions=entry.get("partitions", DEFAULT_PARTITIONS),
            sharded=entry.get("sharded") is True,
            schema=entry.get("schema"),
            where=entry.get("where"),
            csv=CsvOptions(
                entry.get("multiline") is True,
                entry.get("align_headers") is True,
                entry.get("longest_record", CsvOptions.longest_record),
            ),
        )

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the dataset with its source column names and types. Malformed CSV is rejected eagerly."""
        if self.source != "csv":
            return self.scan(spark)
        return read_csv(spark, self.location, **asdict(self.csv))

    def scan(self, spark: SparkSession, order_column: str | None = None) -> DataFrame:
        """Read the dataset for a single-pass job, using `scan_csv` for CSV. `order_column` records the source order."""
        if self.source == "csv":
            return scan_csv(spark, self.location, self.csv, order_column)
        partitioning = {
            "partition_on": self.partition_on,
            "partitions": self.partitions,
            "sharded": self.sharded,
        }
        return read_query(
            spark,
            self.location,
            self.query,
            order_column=order_column,
            schema=self.schema,
            where=self.where,
            **partitioning,
        )


def read_manifest(spark: SparkSession, path: str) -> list[DatasetSpec]:
    """Read and validate all manifest entries. Relative paths resolve against the parent of the manifest's directory."""
    matched_paths = files.glob_paths(spark, path)
    if not matched_paths:
        raise InputError(f"Manifest not found: {path}")
    root = posixpath.dirname(posixpath.dirname(matched_paths[0]))
    entries = json.loads(files.read_text(spark, path)).get("datasets")
    if not entries:
        raise InputError(f"The manifest lists no datasets: {path}")
    specs = [DatasetSpec.parse(entry, root) for entry in entries]
    if duplicate_names := [
        name
        for name, count in Counter(spec.name for spec in specs).items()
        if count > 1
    ]:
        raise InputError(
            f"Datasets would overwrite each other's output: {', '.join(duplicate_names)}"
        )
    return specs


def load_manifest(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load every dataset in a manifest, keyed by name."""
    return {spec.name: spec.load(spark) for spec in read_manifest(spark, path)}
