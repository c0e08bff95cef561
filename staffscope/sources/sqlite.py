"""Spark data source for SQLite files. Each task runs the query once, for its own range of the result.

Spark doesn't bundle a SQLite JDBC driver, so tasks open the files directly. The files must be on a file system mounted
on the executors and must not be modified during the read.
"""

from __future__ import annotations

import json
import math
import sqlite3
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQLite types are per value, not per column. Maps its storage classes to Spark types, narrowest first.
STORAGE_TYPES = {
    "integer": "bigint",
    "real": "double",
    "text": "string",
    "blob": "binary",
}

# Minimum target row count per task when rows can't be partitioned by key and are split by offset instead.
ROWS_PER_SLICE = 10_000

_FETCH_SIZE = 20_000

# SQL that converts a stored value to each Spark type. A plain CAST would turn non-numeric text into 0.
_CAST_TEMPLATES = {
    "bigint": "CASE WHEN {0} = CAST({0} AS INTEGER) THEN CAST({0} AS INTEGER) END",
    "double": "CASE WHEN {0} = CAST({0} AS NUMERIC) THEN CAST({0} AS REAL) END",
    "string": "CAST({0} AS TEXT) COLLATE BINARY",
    "binary": "CAST({0} AS BLOB)",
}
_COMPARISON_OPERATORS = {
    ds.LessThan: "<",
    ds.LessThanOrEqual: "<=",
    ds.GreaterThan: ">",
    ds.GreaterThanOrEqual: ">=",
}
_PREDICATE_TEMPLATES = {
    ds.IsNull: "{} IS NULL",
    ds.IsNotNull: "{} IS NOT NULL",
    ds.EqualNullSafe: "{} IS ?",
    ds.StringStartsWith: "instr({}, ?) = 1",
    ds.StringContains: "instr({}, ?) > 0",
}
# SQLite sorts numbers before text, and text before blobs.
_TYPE_MISMATCH_PREDICATES = {"bigint": "{} >= ''", "string": "{} < '' OR {} >= x''"}
_MAX_BIND_PARAMETERS = 10_000


@dataclass(frozen=True)
class Condition:
    """A parameterized SQL predicate and its bind values."""

    sql: str = "1"
    values: Sequence = ()

    def __and__(self, other: Condition) -> Condition:
        return Condition(
            f"({self.sql}) AND ({other.sql})", [*self.values, *other.values]
        )


@dataclass(frozen=True)
class RangePartition(ds.InputPartition):
    """Rows of one file's query result that match `condition`, with OFFSET `skip` and LIMIT `take` (-1 for no limit)."""

    path: str
    condition: Condition = Condition()
    skip: int = 0
    take: int = -1

    def to_json(self) -> str:
        return json.dumps(
            [self.path, self.condition.sql, self.condition.values, self.skip, self.take]
        )

    @classmethod
    def from_json(cls, text: str) -> RangePartition:
        path, sql, values, skip, take = json.loads(text)
        return cls(path, Condition(sql, values), skip, take)

    def query(self, columns: str, subquery: str) -> tuple[str, list]:
        """Return the SELECT statement for this partition and its bind values."""
        sql = f"SELECT {columns} FROM {subquery} WHERE {self.condition.sql} LIMIT ? OFFSET ?"
        return sql, [*self.condition.values, self.take, self.skip]

    def sliced(self, rows: int, target_size: int) -> list[RangePartition]:
        """Split this partition's `rows` by offset. All slices run the same statement, so they see the same row order."""
        num_slices = max(round(rows / max(target_size, ROWS_PER_SLICE)), 1)
        slice_size = -(-rows // num_slices)
        return [
            replace(
                self, skip=i * slice_size, take=slice_size if i < num_slices - 1 else -1
            )
            for i in range(num_slices)
        ]


class SqliteSource(ds.DataSource):
    """SQLite data source. Options are `subquery`, `ranges` (JSON Lines) and `filters` (enables filter pushdown)."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_ranges"

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        reader_cls = (
            FilterPushdownReader
            if self.options.get("filters") == "true"
            else RangeReader
        )
        return reader_cls(self.options["subquery"], self.options["ranges"], schema)


class RangeReader(ds.DataSourceReader):
    """Streams the rows of a range partition in bounded batches."""

    def __init__(self, subquery: str, ranges: str, schema: StructType):
        self.subquery = subquery
        self.ranges = ranges
        self.schema = schema
        self.pushed = Condition()
        self.types = {field.name: field.dataType.simpleString() for field in schema}

    def partitions(self) -> list[RangePartition]:
        return [RangePartition.from_json(line) for line in self.ranges.split("\n")]

    def read(self, partition: RangePartition) -> Iterator[pa.RecordBatch]:
        filtered_partition = replace(
            partition, condition=partition.condition & self.pushed
        )
        schema = to_arrow_schema(self.schema)
        with _connect(partition.path) as connection:
            cursor = connection.execute(
                *filtered_partition.query(
                    ", ".join(map(self.cell, self.types)), self.subquery
                )
            )
            while rows := cursor.fetchmany(_FETCH_SIZE):
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    def cell(self, name: str) -> str:
        """Return the SQL expression that casts a column to its Spark type."""
        return _CAST_TEMPLATES[self.types[name]].format(_quote_identifier(name))


class FilterPushdownReader(RangeReader):
    """Pushes filters down to SQLite, preserving Spark semantics regardless of column collation or storage class."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for spark_filter in filters:
            base_filter = (
                spark_filter.child if isinstance(spark_filter, ds.Not) else spark_filter
            )
            name = base_filter.attribute[0]
            predicate = self._test(base_filter)
            if (
                predicate is None
                or len(predicate.values) + len(self.pushed.values)
                > _MAX_BIND_PARAMETERS
            ):
                yield spark_filter
            elif base_filter is spark_filter:
                self.pushed &= self._by_index(name, predicate) & replace(
                    predicate, sql=predicate.sql.format(self.cell(name))
                )
            else:
                self.pushed &= replace(
                    predicate, sql=f"NOT ({predicate.sql.format(self.cell(name))})"
                )

    def _test(self, wanted: ds.Filter) -> Condition | None:
        """Translate a filter to a predicate with a `{}` column placeholder, or None if SQLite's semantics would differ."""
        filter_type = type(wanted)
        is_text = self.types[wanted.attribute[0]] == "string"
        values = (
            list(wanted.value)
            if filter_type is ds.In
            else [wanted.value] if hasattr(wanted, "value") else []
        )
        if not all(map(_is_bindable, values)):
            return None
        if filter_type in (ds.EqualTo, ds.In):
            return Condition(f"{{}} IN ({', '.join('?' * len(values))})", values)
        # Don't push down string comparisons: text is ordered bytewise, and the database encoding may not be UTF-8.
        if filter_type in _COMPARISON_OPERATORS and not is_text:
            return Condition(f"{{}} {_COMPARISON_OPERATORS[filter_type]} ?", values)
        return (
            Condition(_PREDICATE_TEMPLATES[filter_type], values)
            if filter_type in _PREDICATE_TEMPLATES
            else None
        )

    def _by_index(self, name: str, predicate: Condition) -> Condition:
        """Build a looser predicate on the raw column that can use an index. Values of other storage classes all pass."""
        if (
            predicate.sql in _PREDICATE_TEMPLATES.values()
            or self.types[name] not in _TYPE_MISMATCH_PREDICATES
        ):
            return Condition()
        relaxed_sql = (
            f"{predicate.sql} OR {_TYPE_MISMATCH_PREDICATES[self.types[name]]}"
        )
        return replace(
            predicate, sql=relaxed_sql.replace("{}", _quote_identifier(name))
        )


def _is_bindable(value: object) -> bool:
    return isinstance(value, int | str) or (
        isinstance(value, float) and not math.isnan(value)
    )


def plan_ranges(
    subquery: str, key: str | None, partitions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's result column `names` and roughly equal-sized `ranges` that cover every row exactly once."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _connect(path) as connection:
            names = [
                field[0]
                for field in connection.execute(
                    f"SELECT * FROM {subquery} LIMIT 0"
                ).description
            ]
            ranges = [RangePartition(path)]
            if partitions > 1 and key in names:
                boundaries = connection.execute(
                    _build_quantile_keys_sql(
                        subquery, _quote_identifier(key), partitions
                    )
                ).fetchall()
                ranges = list(
                    _build_key_ranges(
                        path, _quote_identifier(key), boundaries, partitions
                    )
                )
            elif partitions > 1 and key is None:
                (row_count,) = connection.execute(
                    f"SELECT count(*) FROM {subquery}"
                ).fetchone()
                ranges = RangePartition(path).sliced(row_count, row_count // partitions)
        yield pa.record_batch(
            {
                "path": [path],
                "names": [names],
                "ranges": [[partition.to_json() for partition in ranges]],
            }
        )


def _build_quantile_keys_sql(subquery: str, key: str, partitions: int) -> str:
    """Build a query that returns the key at each quantile boundary, with its row count and the total row count."""
    return f"""
        SELECT key_value, own, total FROM (
            SELECT {key} AS key_value, count(*) AS own,
                   sum(count(*)) OVER (ORDER BY {key}) AS so_far, sum(count(*)) OVER () AS total
            FROM {subquery} GROUP BY 1
        )
        WHERE so_far * {partitions} / total > (so_far - own) * {partitions} / total AND typeof(key_value) <> 'blob'
            AND (so_far < total OR own * {partitions} > total)
        ORDER BY so_far
    """


def _build_key_ranges(
    path: str, key: str, boundaries: Sequence[tuple], partitions: int
) -> Iterator[RangePartition]:
    """Yield ranges ending at the boundary keys, nulls first. A skewed key that exceeds one partition gets its own ranges."""
    lower_bound = None
    for value, key_count, total_count in boundaries:
        needs_own_range = value is None or key_count * partitions > total_count
        if value is not None:
            upper_bound = Condition(
                f"{key} {'<' if needs_own_range else '<='} ?", [value]
            )
            yield RangePartition(
                path,
                (
                    lower_bound & upper_bound
                    if lower_bound
                    else replace(upper_bound, sql=f"{key} IS NULL OR {upper_bound.sql}")
                ),
            )
        if needs_own_range:
            yield from RangePartition(path, Condition(f"{key} IS ?", [value])).sliced(
                key_count, total_count // partitions
            )
        lower_bound = (
            Condition(f"{key} IS NOT NULL")
            if value is None
            else Condition(f"{key} > ?", [value])
        )
    yield RangePartition(path, lower_bound or Condition())


def widest_classes(
    subquery: str, names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each range, yield the `STORAGE_TYPES` index of the widest storage class in each column."""
    rank_cases = " ".join(
        f"WHEN '{storage_class}' THEN {rank}"
        for rank, storage_class in enumerate(STORAGE_TYPES)
    )
    max_rank_exprs = ", ".join(
        f"max(CASE typeof({_quote_identifier(name)}) {rank_cases} END)"
        for name in names
    )
    for partition in (
        RangePartition.from_json(text)
        for batch in batches
        for text in batch["range"].to_pylist()
    ):
        range_sql, values = partition.query("*", subquery)
        with _connect(partition.path) as connection:
            max_ranks = connection.execute(
                f"SELECT {max_rank_exprs} FROM ({range_sql})", values
            ).fetchone()
        yield pa.record_batch({"classes": pa.array([max_ranks], pa.list_(pa.int32()))})


def _connect(path: str) -> closing[sqlite3.Connection]:
    return closing(
        sqlite3.connect(f"file:{quote(path.removeprefix('file:'))}?mode=ro", uri=True)
    )


def _quote_identifier(name: str) -> str:
    """Quote an identifier with backticks, because SQLite treats an unknown double-quoted name as a string literal."""
    return "`" + name.replace("`", "``") + "`"
