"""Tests for range partitioning and filter pushdown in database reads. All data is synthetic."""

import sqlite3
from contextlib import closing

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import datasource as ds
from pyspark.sql.types import LongType, StringType, StructType

from staffscope.errors import InputError
from staffscope.sources import sqlite
from staffscope.sources.database import read_query
from staffscope.sources.manifest import load_manifest
from tests.support import assert_same_rows, collect_rows
from tests.test_sources import make_manifest

ALL_ROWS_SUBQUERY = "(SELECT * FROM visits) result_rows"
SCHEMA = StructType().add("id", LongType()).add("area", StringType())


def make_database(directory, rows, columns="id, area"):
    with closing(sqlite3.connect(directory / "visits.db")) as connection, connection:
        connection.execute("PRAGMA synchronous = OFF")
        connection.execute(f"CREATE TABLE visits ({columns})")
        connection.executemany("INSERT INTO visits VALUES (?, ?)", rows)
    return str(directory / "visits.db")


def make_reader(path, partition_column, num_partitions, reader_cls=sqlite.RangeReader):
    (plan,) = sqlite.plan_ranges(
        ALL_ROWS_SUBQUERY,
        partition_column,
        num_partitions,
        [pa.record_batch({"path": [path]})],
    )
    return reader_cls(ALL_ROWS_SUBQUERY, "\n".join(plan["ranges"][0].as_py()), SCHEMA)


def read_ids_by_partition(reader):
    return [
        [id_ for batch in reader.read(partition) for id_ in batch["id"].to_pylist()]
        for partition in reader.partitions()
    ]


def get_partition_sizes(df):
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.fixture
def statements(monkeypatch):
    """Record the SQL statements executed on new SQLite connections in this process."""
    executed = []

    def connect_with_trace(*args, connect=sqlite3.connect, **kwargs):
        connection = connect(*args, **kwargs)
        connection.set_trace_callback(executed.append)
        return connection

    monkeypatch.setattr(sqlite3, "connect", connect_with_trace)
    return executed


class TestRanges:
    KEYS = st.sampled_from(
        [
            None,
            -(2**63),
            0,
            1,
            1.0,
            1.5,
            2**63 - 1,
            float("inf"),
            "",
            "1",
            "a",
            "A",
            "é",
            b"\x00",
        ]
    )

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(KEYS, max_size=40),
        st.integers(1, 9),
        st.sampled_from(["", "INTEGER", "TEXT COLLATE NOCASE"]),
    )
    def test_reads_each_row_exactly_once_for_any_keys(
        self, tmp_path_factory, keys, num_partitions, column_type
    ):
        path = make_database(
            tmp_path_factory.mktemp("database"),
            enumerate(keys),
            f"id, area {column_type}",
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(sqlite, "ROWS_PER_SLICE", 1)
            assert sorted(
                sum(
                    read_ids_by_partition(make_reader(path, "area", num_partitions)), []
                )
            ) == list(range(len(keys)))

    @pytest.mark.parametrize(
        "key, area",
        [
            ("area", lambda row_id: 2**62 if row_id == 5 else row_id),
            ("area", lambda row_id: row_id if row_id % 3 else 77),
            ("area", lambda row_id: f"area {row_id}" if row_id % 3 else None),
            (None, lambda row_id: row_id),
        ],
        ids=[
            "an outlier",
            "a third on one key",
            "a third without a key",
            "no key at all",
        ],
    )
    def test_partitions_are_balanced_with_skewed_keys(self, tmp_path, key, area):
        path = make_database(
            tmp_path, [(row_id, area(row_id)) for row_id in range(90_000)]
        )
        partitions = read_ids_by_partition(make_reader(path, key, 9))
        assert (
            sorted(sum(partitions, [])) == list(range(90_000))
            and max(map(len, partitions)) <= 10_001
        )

    def test_runs_one_query_per_partition(self, tmp_path, statements):
        reader = make_reader(
            make_database(tmp_path, [(row_id, "a") for row_id in range(100)]), "id", 4
        )
        statements.clear()
        assert (
            list(map(len, read_ids_by_partition(reader))) == [25] * 4
            and len(statements) == 4
        )

    def test_explicit_schema_skips_type_inference(self, spark, tmp_path, monkeypatch):
        path = make_database(
            tmp_path,
            [(2**62, "12"), (-1, "junk"), (-2, 1.5), *[(n, n) for n in range(397)]],
        )
        monkeypatch.delattr(sqlite, "widest_classes")
        df = read_query(
            spark,
            path,
            "SELECT * FROM visits",
            "id",
            4,
            schema="area bigint, id bigint",
        )
        assert get_partition_sizes(df) == [100] * 4
        assert_same_rows(
            df.filter("NOT id <=> area"), [(12, 2**62), (None, -1), (None, -2)]
        )

    def test_jdbc_partitions_are_balanced_with_outlier_key(self, spark, tmp_path):
        spark._jvm.System.setProperty(
            "derby.stream.error.file", str(tmp_path / "engine.log")
        )
        url = "jdbc:derby:memory:lopsided;create=true"
        keys_df = spark.range(401).selectExpr(
            "CASE id WHEN 0 THEN NULL WHEN 1 THEN 1L << 60 ELSE -id END AS ID"
        )
        keys_df.coalesce(1).write.jdbc(url, "VISITS", "overwrite")
        df = read_query(spark, url, "SELECT ID FROM VISITS; -- all", "ID", 4, "place")
        assert max(get_partition_sizes(df)) <= 102
        assert collect_rows(df.orderBy("place").select("ID")) == collect_rows(
            keys_df.orderBy("ID")
        )


class TestFilters:
    ROWS = [
        (1, "north"),
        (2, "NORTH"),
        ("3", 7),
        ("x", "7"),
        (None, "no_rth"),
        (5.0, None),
        (2.5, b"north"),
    ]

    @pytest.mark.parametrize(
        "wanted, expected",
        [
            (ds.EqualTo(("area",), "north"), [1, None]),
            (ds.Not(ds.EqualTo(("area",), "north")), [2, 3, None, None]),
            (ds.In(("area",), ("7", "NORTH")), [2, 3, None]),
            (ds.StringStartsWith(("area",), "no_"), [None]),
            (ds.StringContains(("area",), "RT"), [2]),
            (ds.IsNull(("area",)), [5]),
            (ds.Not(ds.EqualNullSafe(("id",), 3)), [1, 2, None, None, 5, None]),
            (ds.LessThanOrEqual(("id",), 3), [1, 2, 3]),
            (ds.GreaterThan(("id",), 2), [3, 5]),
        ],
        ids=str,
    )
    def test_pushdown_preserves_semantics_across_storage_classes(
        self, tmp_path, wanted, expected
    ):
        path = make_database(tmp_path, self.ROWS, "id, area COLLATE NOCASE")
        reader = make_reader(path, None, 1, sqlite.FilterPushdownReader)
        assert list(reader.pushFilters([wanted])) == [] and read_ids_by_partition(
            reader
        ) == [expected]

    def test_filters_with_different_sqlite_semantics_are_not_pushed_down(
        self, tmp_path
    ):
        unsupported = [
            ds.LessThan(("area",), "m"),
            ds.In(("id",), (1, None)),
            ds.StringEndsWith(("area",), "h"),
        ]
        reader = make_reader(
            make_database(tmp_path, self.ROWS), None, 1, sqlite.FilterPushdownReader
        )
        assert list(reader.pushFilters(unsupported)) == unsupported and len(
            read_ids_by_partition(reader)[0]
        ) == len(self.ROWS)

    def test_pushed_filter_uses_index(self, tmp_path, statements):
        path = make_database(
            tmp_path,
            [(row_id, "a") for row_id in range(1000)],
            "id INTEGER PRIMARY KEY, area",
        )
        reader = make_reader(path, None, 1, sqlite.FilterPushdownReader)
        assert list(
            reader.pushFilters([ds.EqualTo(("id",), 7)])
        ) == [] and read_ids_by_partition(reader) == [[7]]
        with closing(sqlite3.connect(path)) as connection:
            assert "SCAN" not in str(
                connection.execute(f"EXPLAIN QUERY PLAN {statements[-1]}").fetchall()
            )

    def test_manifest_predicate_is_pushed_down_and_later_filters_do_not_leak(
        self, spark, tmp_path, capsys
    ):
        make_database(tmp_path, [(row_id, "a;b") for row_id in range(10)])
        query = "SELECT * FROM visits /* ; */ WHERE area = 'a;b'; -- all; of them\n/* done */"
        entry = {
            "source": "sqlite",
            "database_path": "visits.db",
            "query": query,
            "schema": "id bigint",
        }
        df = load_manifest(
            spark, make_manifest(tmp_path, entry | {"where": "id >= 2"})
        )["dataset"]
        df.explain()
        assert ">= 2" not in capsys.readouterr().out
        assert (
            df.filter("id >= 7").union(df.filter("id < 4")).count() == 5
            and df.count() == 8
        )


@pytest.mark.parametrize(
    "query, options, message",
    [
        ("SELECT 1; SELECT 2", {}, "single statement"),
        ("-- nothing;\n", {}, "query is required"),
        ("SELECT * FROM visits", {"schema": "ward string"}, "lacks the columns: ward"),
        ("SELECT * FROM visits", {"schema": "id date"}, "not date"),
    ],
)
def test_rejects_invalid_query_or_schema(spark, tmp_path, query, options, message):
    with pytest.raises(InputError, match=message):
        read_query(spark, make_database(tmp_path, []), query, **options)
