"""Tests for readers and writers. All file contents are synthetic."""

import json
import sqlite3
from contextlib import closing
from pathlib import Path
from types import SimpleNamespace

import pytest

from staffscope import workspace
from staffscope.errors import InputError
from staffscope.session import in_parallel, settings
from staffscope.sources.csv_files import read_csv
from staffscope.sources.database import read_query
from staffscope.sources.manifest import load_manifest, read_manifest
from staffscope.sources.outputs import OutputFolder, read_any
from staffscope.sources.quality_report import read_quality_json, write_quality_json
from tests.support import assert_same_rows, intermediates_left, collect_rows


def make_database(path, rows):
    path.parent.mkdir(exist_ok=True)
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute("CREATE TABLE visits (id, area, amount)")
        connection.executemany("INSERT INTO visits VALUES (?, ?, ?)", rows)
    return str(path)


def make_manifest(project_dir, *entries):
    path = project_dir / "config" / "datasets.json"
    path.parent.mkdir(exist_ok=True)
    path.write_text(json.dumps({"datasets": entries}))
    return str(path)


class TestCsv:
    def test_parses_null_tokens_and_infers_types(self, spark, tmp_path):
        (tmp_path / "in.csv").write_text(
            '\ufeffYear,Region.Name,FTE,Note\n2020,NA, 1.5 ,\nN/A,"a,""b""",2,12d\n'
        )
        df = read_csv(spark, str(tmp_path / "in.csv"))
        assert df.dtypes == [
            ("Year", "bigint"),
            ("Region.Name", "string"),
            ("FTE", "double"),
            ("Note", "string"),
        ]
        assert collect_rows(df) == [
            (2020, None, 1.5, None),
            (None, 'a,"b"', 2.0, "12d"),
        ]

    def test_reads_multiline_fields_when_enabled(self, spark, tmp_path):
        (tmp_path / "in.csv").write_bytes(
            b'\xef\xbb\xbfid,note\r\n1,"two\nlines"\r\n2,x\r\n'
        )
        for schema in (None, "id int, note string"):
            df = read_csv(spark, str(tmp_path / "in.csv"), schema, multiline=True)
            assert df.columns == ["id", "note"] and collect_rows(df) == [
                (1, "two\nlines"),
                (2, "x"),
            ]

    @pytest.mark.parametrize("multiline", [False, True])
    @pytest.mark.parametrize("later_record", ["1500,South", '1500,"South"'])
    def test_truncated_record_raises_with_file_name(
        self, spark, tmp_path, multiline, later_record
    ):
        records = [f"{1000 + i},North" for i in range(1000)]
        (tmp_path / "good.csv").write_text("\n".join(["id,region", *records]))
        records[9], records[500] = '1009,"Nor', later_record
        (tmp_path / "cut.csv").write_text("\n".join(["id,region", *records]))
        (tmp_path / "_SUCCESS").touch()
        for read in (read_csv, read_any):
            with pytest.raises(
                InputError, match='cut.csv is not well-formed.*(1009,"Nor|line 11)$'
            ):
                read(spark, str(tmp_path), multiline=multiline)

    def test_rejects_files_with_mismatched_headers(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("year,fte\n2020,1\n")
        (tmp_path / "b.csv").write_text("fte,year\n2,2021\n")
        with pytest.raises(Exception, match="header does not conform"):
            read_csv(spark, str(tmp_path)).collect()

    def test_rejects_extra_fields_and_pads_short_rows(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("year,fte\n2020\n")
        assert collect_rows(read_csv(spark, str(tmp_path / "a.csv"))) == [(2020, None)]
        (tmp_path / "b.csv").write_text("year,fte\n2020,1,200\n")
        with pytest.raises(InputError, match="3 fields"):
            read_csv(spark, str(tmp_path / "b.csv"))
        (tmp_path / "c.csv").write_text(
            'year,note,fte\n2020,"two\nlines",1\n2021,x,1,200\n'
        )
        with pytest.raises(InputError, match="4 fields.*line 4"):
            read_csv(spark, str(tmp_path / "c.csv"), multiline=True)

    def test_output_without_multiline_fields_is_splittable(self, spark, tmp_path):
        output = OutputFolder(spark, str(tmp_path))
        rows = [(i, [None, "", " a ", '"'][i % 4]) for i in range(3000)]
        output.write(
            "table", spark.createDataFrame(rows, "id int, note string").coalesce(1)
        )
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "2000",
                "spark.sql.files.openCostInBytes": "10",
            },
        ):
            assert_same_rows(output.read("table"), rows)
            for df in (output.read("table"), read_any(spark, output.path("table"))):
                assert df.selectExpr("spark_partition_id()").distinct().count() > 5

    def test_accepts_blank_column_name_but_rejects_missing_header(
        self, spark, tmp_path
    ):
        (tmp_path / "a.csv").write_text(",fte\n0,1\n")
        assert collect_rows(read_csv(spark, str(tmp_path / "a.csv"))) == [(0, 1)]
        (tmp_path / "b.csv").write_text("")
        with pytest.raises(InputError, match="no header"):
            read_csv(spark, str(tmp_path / "b.csv"))

    def test_order_column_preserves_file_order_across_partitions(self, spark, tmp_path):
        for file_name, ids in [("a.csv", range(300)), ("b.csv", range(300, 3000))]:
            (tmp_path / file_name).write_text("id\n" + "".join(f"{i}\n" for i in ids))
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": "2000",
                "spark.sql.files.openCostInBytes": "10",
            },
        ):
            df = read_csv(spark, f"{tmp_path}/*.csv", order_column="place")
            assert df.selectExpr("spark_partition_id()").distinct().count() > 5
            assert [row.id for row in df.orderBy("place").collect()] == list(
                range(3000)
            )

    def test_missing_file_raises(self, spark, tmp_path):
        for read in (read_csv, read_any):
            with pytest.raises(InputError, match="not found"):
                read(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
class TestOutputFolder:
    def test_round_trip_is_lossless(self, spark, tmp_path, file_format):
        texts = [
            None,
            "",
            " ",
            "\ta ",
            "a\r\nb",
            "\n",
            "\r",
            '"',
            'a"",b',
            "\\",
            '\\"',
            "#x",
            "NA",
            "text",
            "\ufeffé",
        ]
        rows = [(text, 0.1 + i * 1e17, i % 2 == 0) for i, text in enumerate(texts)] + [
            (None, None, None)
        ]
        output = OutputFolder(spark, str(tmp_path), file_format)
        assert_same_rows(
            output.write(
                "table",
                spark.createDataFrame(rows, "text string, value double, flag boolean"),
            ),
            rows,
            0,
        )
        assert_same_rows(output.read("table"), rows, 0)

    def test_overwrite_with_empty_table_preserves_columns(
        self, spark, tmp_path, file_format
    ):
        output = OutputFolder(spark, str(tmp_path), file_format)
        output.write("table", spark.range(5))
        output.write("table", spark.range(5).filter("false"))
        reloaded_df = read_any(spark, output.path("table"))
        assert reloaded_df.columns == ["id"] and reloaded_df.collect() == []

    def test_does_not_overwrite_unrelated_files(self, spark, tmp_path, file_format):
        (tmp_path / "folder").mkdir()
        (tmp_path / "folder" / "notes.txt").write_text("keep me")
        for name in ("folder", "folder/notes.txt"):
            with pytest.raises(InputError, match="won't be overwritten"):
                OutputFolder(spark, str(tmp_path), file_format).write(
                    name, spark.range(1)
                )
        assert (tmp_path / "folder" / "notes.txt").read_text() == "keep me"


class TestDatabase:
    ROWS = [(i * i - 50, f" área {i}", i) for i in range(40)]
    ROWS += [(None, "", 0.5), (None, None, None), (2**62, "NA", 1)]

    @pytest.mark.parametrize(
        "partition_on, partitions",
        [(None, 8), ("id", 2), ("id", 7), ("amount", 3), ("area", 3)],
    )
    def test_reads_each_row_once_regardless_of_partitioning(
        self, spark, tmp_path, partition_on, partitions
    ):
        path = make_database(tmp_path / "with space #1.db", self.ROWS)
        df = read_query(
            spark,
            path,
            "WITH v AS (SELECT * FROM visits) SELECT * FROM v;",
            partition_on,
            partitions,
        )
        assert df.dtypes == [("id", "bigint"), ("area", "string"), ("amount", "double")]
        expected = [
            (key, area, None if amount is None else float(amount))
            for key, area, amount in self.ROWS
        ]
        assert_same_rows(df, expected)

    def test_shards_require_opt_in_and_are_read_in_order(self, spark, tmp_path):
        make_database(tmp_path / "part-1.db", [(2, "a", 1), (1, "b", 1)])
        make_database(tmp_path / "part-2.db", [(0, "c", "many")])
        args = (spark, f"{tmp_path}/part-*.db", "SELECT id, amount FROM visits -- all")
        with pytest.raises(InputError, match="say sharded"):
            read_query(*args)
        df = read_query(*args, order_column="place", sharded=True)
        assert collect_rows(df.orderBy("place").drop("place")) == [
            (2, "1"),
            (1, "1"),
            (0, "many"),
        ]

    def test_driver_does_not_connect_to_database(self, spark, tmp_path, monkeypatch):
        path = make_database(tmp_path / "a.db", self.ROWS)
        monkeypatch.delattr(sqlite3, "connect")
        assert read_query(spark, path, "SELECT * FROM visits", "id").count() == len(
            self.ROWS
        )

    def test_empty_result_preserves_columns(self, spark, tmp_path):
        df = read_query(
            spark,
            make_database(tmp_path / "a.db", []),
            "SELECT id, area FROM visits",
            "id",
        )
        assert (
            df.dtypes == [("id", "bigint"), ("area", "string")] and df.collect() == []
        )

    def test_partitioned_jdbc_read_from_embedded_derby(self, spark, tmp_path):
        spark._jvm.System.setProperty(
            "derby.stream.error.file", str(tmp_path / "engine.log")
        )
        url = "jdbc:derby:memory:visits;create=true"
        spark.range(100).toDF("ID").coalesce(1).write.jdbc(url, "VISITS", "overwrite")
        df = read_query(spark, url, "SELECT ID FROM VISITS WHERE ID >= 10", "ID", 4)
        assert df.selectExpr("spark_partition_id()").distinct().count() == 4
        assert_same_rows(df, [(i,) for i in range(10, 100)])

    def test_blank_query_or_missing_file_raises(self, spark, tmp_path):
        with pytest.raises(InputError, match="query is required"):
            read_query(spark, "any.db", " ")
        with pytest.raises(InputError, match="not found"):
            read_query(spark, str(tmp_path / "absent.db"), "SELECT 1")


class TestManifest:
    def test_resolves_paths_relative_to_parent_of_manifest_directory(
        self, spark, tmp_path
    ):
        make_database(tmp_path / "data" / "visits.db", [(1, "North", 5)])
        (tmp_path / "data" / "staff.csv").write_text("Year,FTE\n2020,3\n")
        sqlite_entry = {
            "name": "visits",
            "source": "SQLite",
            "database_path": "data/visits.db",
            "query": "SELECT area FROM visits",
        }
        datasets = load_manifest(
            spark, make_manifest(tmp_path, {"path": "data/staff.csv"}, sqlite_entry)
        )
        assert {name: collect_rows(df) for name, df in datasets.items()} == {
            "dataset": [(2020, 3)],
            "visits": [("North",)],
        }

    def test_example_manifest_is_valid(self, spark):
        specs = read_manifest(
            spark,
            str(Path(__file__).parents[1] / "examples" / "config" / "datasets.json"),
        )
        assert [spec.source for spec in specs] == ["csv", "jdbc", "sqlite"]
        assert specs[1].location.startswith("jdbc:") and specs[2].location.endswith(
            "/examples/extracts/visits.db"
        )

    @pytest.mark.parametrize(
        "entries, message",
        [
            ([], "no datasets"),
            ([{"source": "xlsx", "path": "a"}], "unsupported source"),
            ([{"source": "sqlite", "database_path": "a.db"}], "needs a query"),
            ([{"name": "a"}], "needs a path"),
            ([{"name": "../elsewhere", "path": "a"}], "folder name"),
            ([{"path": "a"}, {"path": "b"}], "overwrite"),
        ],
    )
    def test_rejects_invalid_entries(self, spark, tmp_path, entries, message):
        with pytest.raises(InputError, match=message):
            read_manifest(spark, make_manifest(tmp_path, *entries))


class TestQualityReport:
    @pytest.mark.parametrize("size", [0, 3, 10_001])
    def test_json_layout_is_independent_of_row_count(self, spark, tmp_path, size):
        quality_df = spark.range(size).selectExpr(
            "id AS entry_id",
            "'staff' AS dataset",
            "id AS rows_before",
            "id AS rows_after",
            "0L AS dropped_rows",
            "array('', 'é') AS columns_after",
            "map('', id) AS missing_values_before",
            "map('é', id) AS missing_values_after",
        )
        write_quality_json(quality_df, str(tmp_path / "report"))
        lines = [
            line
            for path in (tmp_path / "report").glob("*.json")
            for line in path.read_text().splitlines()
        ]
        assert [len(json.loads(line)["quality_summary"]) for line in lines] == (
            [1] * size or [0]
        )
        assert_same_rows(read_quality_json(spark, str(tmp_path / "report")), quality_df)

    @pytest.mark.parametrize("document", [{}, {"quality_summary": []}])
    def test_missing_or_empty_summary_returns_no_rows(self, spark, tmp_path, document):
        (tmp_path / "report.json").write_text(json.dumps(document, indent=2))
        assert read_quality_json(spark, str(tmp_path / "report.json")).collect() == []


class TestSharedFolder:
    @staticmethod
    def session(master, checkpoint_dir):
        """Return a stub SparkSession with the given master and ``spark.checkpoint.dir`` value."""
        context = SimpleNamespace(
            master=master, applicationId="app-1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    def test_uses_configured_checkpoint_dir(self):
        assert (
            workspace.get_shared_folder(self.session("yarn", "hdfs:///shared/"))
            == "hdfs:///shared/staffscope-app-1"
        )

    def test_scratch_cleans_up_all_but_retained_results(self, spark):
        with intermediates_left(spark) as remaining, workspace.scratch(spark) as retain:
            (intermediate_df,) = in_parallel(
                spark, lambda: workspace.materialize(spark.range(3))
            )
            result_df = retain(intermediate_df)
        assert len(remaining) == 1 and result_df.count() == 3

    def test_checkpoint_dir_is_required_outside_local_mode(self):
        assert workspace.get_shared_folder(self.session("local[2]", None))
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(self.session("yarn", None))
