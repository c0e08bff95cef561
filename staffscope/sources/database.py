"""Partitioned reads of SQL query results from SQLite files or over JDBC."""

from __future__ import annotations

import re
import sqlite3
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffscope.errors import InputError, require_columns
from staffscope.functions.names import column, quote_identifier
from staffscope.sources import files, sqlite

DEFAULT_PARTITIONS = 8

_EMPTY_STATEMENT_PATTERN = re.compile(
    r"(?:[\s;]|--[^\n]*|/\*.*?(?:\*/|\Z))*+", re.DOTALL
)


@dataclass(frozen=True)
class _ReadRequest:
    subquery: str
    key: str | None
    partitions: int
    schema: StructType | None
    where: Column | str | None


def read_query(
    spark: SparkSession,
    database: str,
    query: str | None,
    partition_on: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    order_column: str | None = None,
    sharded: bool = False,
    *,
    schema: StructType | str | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Run `query` against a JDBC URL or a SQLite file. Trailing comments and a semicolon are allowed.

    Each database is read in roughly `partitions` ranges that cover every row exactly once. Range bounds are quantiles
    of the result column `partition_on`, so outliers don't cause skew. For JDBC the column must be numeric, and without
    one the read runs in a single task. For SQLite it can have any type, and rows with the same key (or all rows, if
    there is no key) are partitioned by row offset.

    `schema` specifies the columns to read and their types; values that can't be cast become null. If it is omitted,
    each SQLite column is inferred as the widest type it contains, which costs one extra query per range.
    `where` is a Spark filter on the result, pushed down to the database where possible.
    With `sharded`, `database` may be a glob pattern, and the query runs on each matching file separately. This is
    opt-in because it is only correct for queries that process each row independently.
    `order_column` adds a 64-bit sort key that orders rows by file, by `partition_on`, and then by query result order.
    """
    if partitions < 1:
        raise InputError(
            f"A database is read in at least one partition, not {partitions}"
        )
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    request = _ReadRequest(
        f"({_extract_statement(query, database)}\n) result_rows",
        partition_on,
        partitions,
        parsed_schema,
        where,
    )
    if database.startswith("jdbc:"):
        df = _read_jdbc(spark, database, request)
    else:
        df = _read_sqlite(
            spark, _resolve_database_files(spark, database, sharded), request
        )
    return _add_order_column(df, partition_on, order_column) if order_column else df


def _extract_statement(query: str | None, database: str) -> str:
    """Return the query up to its terminating semicolon, ignoring semicolons in string literals and comments."""
    text = query or ""
    terminators = (
        match.start()
        for match in re.finditer(";", text)
        if sqlite3.complete_statement(text[: match.end()])
    )
    end = next(terminators, len(text))
    if _EMPTY_STATEMENT_PATTERN.fullmatch(text[:end]):
        raise InputError(f"A SQL query is required to read {database}")
    if not _EMPTY_STATEMENT_PATTERN.fullmatch(text[end:]):
        raise InputError(f"The query for {database} must be a single statement")
    return text[:end]


def _add_order_column(df: DataFrame, key: str | None, name: str) -> DataFrame:
    """Add a sort key. Partitions are in range order, so sorting within them makes row order independent of the bounds."""
    if key:
        df = df.withColumn(name, F.monotonically_increasing_id()).sortWithinPartitions(
            quote_identifier(key), quote_identifier(name)
        )
    return df.withColumn(name, F.monotonically_increasing_id())


def _read_jdbc(spark: SparkSession, url: str, request: _ReadRequest) -> DataFrame:
    predicates = (
        _build_jdbc_predicates(spark, url, request)
        if request.key and request.partitions > 1
        else None
    )
    df = spark.read.jdbc(url, request.subquery, predicates=predicates)
    if request.schema:
        df = df.select(
            *[
                column(field.name).try_cast(field.dataType).alias(field.name)
                for field in request.schema
            ]
        )
    return df if request.where is None else df.filter(request.where)


def _build_jdbc_predicates(
    spark: SparkSession, url: str, request: _ReadRequest
) -> list[str] | None:
    """Build range predicates. Quantile SQL isn't portable, so Spark approximates quantiles from the key column alone."""
    key = request.key
    num_partitions = request.partitions
    bounds_query = f"(SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {request.subquery}) bounds"
    min_key, max_key = spark.read.jdbc(url, bounds_query).first()
    if min_key is None:
        return None
    keys_df = spark.read.jdbc(
        url,
        f"(SELECT {key} FROM {request.subquery}) key_rows",
        key,
        min_key,
        max_key + 1,
        num_partitions,
    )
    quantiles = F.percentile_approx(
        column(keys_df.columns[0]),
        [i / num_partitions for i in range(1, num_partitions)],
    )
    boundaries = sorted(set(keys_df.agg(quantiles).first()[0]))
    inner_predicates = [
        f"{key} > {start} AND {key} <= {end}" for start, end in pairwise(boundaries)
    ]
    return [
        f"{key} IS NULL OR {key} <= {boundaries[0]}",
        *inner_predicates,
        f"{key} > {boundaries[-1]}",
    ]


def _read_sqlite(
    spark: SparkSession, paths: list[str], request: _ReadRequest
) -> DataFrame:
    planner = partial(
        sqlite.plan_ranges, request.subquery, request.key, request.partitions
    )
    plans_df = _parallelize_values(spark, "path", paths).mapInArrow(
        planner, "path string, names array<string>, ranges array<string>"
    )
    plans = sorted(plans_df.collect())
    column_names = plans[0].names
    ranges = [range_json for plan in plans for range_json in plan.ranges]
    key_columns = [request.key] if request.key else []
    selected_columns = request.schema.names if request.schema else column_names
    for plan in plans:
        require_columns(
            plan.names,
            [*key_columns, *selected_columns],
            f"The query's result on {plan.path}",
        )
    schema = request.schema or _infer_widest_schema(
        spark, column_names, ranges, request
    )
    require_columns(schema.names, key_columns, "The schema")
    if unsupported_types := {field.dataType.simpleString() for field in schema} - set(
        sqlite.STORAGE_TYPES.values()
    ):
        raise InputError(
            f"SQLite holds {', '.join(sqlite.STORAGE_TYPES.values())}, not {', '.join(sorted(unsupported_types))}"
        )

    spark.dataSource.register(sqlite.SqliteSource)
    options = {
        "subquery": request.subquery,
        "ranges": "\n".join(ranges),
        "filters": request.where is not None,
    }
    df = spark.read.load(format=sqlite.SqliteSource.name(), schema=schema, **options)
    if request.where is None:
        return df
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark 4.1 reuses the filters last pushed to a Python data source for all later uses of the same DataFrame, which
    # would drop rows. A non-deterministic filter acts as a pushdown barrier, so only `where` ever reaches the source.
    return df.filter(request.where).filter("monotonically_increasing_id() >= 0")


def _infer_widest_schema(
    spark: SparkSession,
    column_names: list[str],
    ranges: list[str],
    request: _ReadRequest,
) -> StructType:
    """Infer the widest type of each column. All-null columns default to string, or to bigint for the partition key."""
    profiler = partial(sqlite.widest_classes, request.subquery, column_names)
    profiles_df = _parallelize_values(spark, "range", ranges).mapInArrow(
        profiler, "classes array<int>"
    )
    max_ranks = profiles_df.agg(
        *[F.max(F.get("classes", i)) for i in range(len(column_names))]
    ).first()
    types_by_rank = dict(enumerate(sqlite.STORAGE_TYPES.values()))
    fields = [
        f"{quote_identifier(name)} {types_by_rank.get(rank, 'bigint' if name == request.key else 'string')}"
        for name, rank in zip(column_names, max_ranks)
    ]
    return StructType.fromDDL(", ".join(fields))


def _parallelize_values(
    spark: SparkSession, column_name: str, values: list[str]
) -> DataFrame:
    return spark.createDataFrame(pa.table({column_name: values})).repartition(
        len(values)
    )


def _resolve_database_files(
    spark: SparkSession, pattern: str, sharded: bool
) -> list[str]:
    paths = files.glob_paths(spark, pattern)
    if not paths:
        raise InputError(f"Database file not found: {pattern}")
    if len(paths) > 1 and not sharded:
        raise InputError(
            f"{pattern} names {len(paths)} files; say sharded to run the query on each of them separately"
        )
    if not paths[0].startswith("file:"):
        raise InputError(
            f"SQLite can only read a file on a mounted file system, not {paths[0]}"
        )
    return paths
