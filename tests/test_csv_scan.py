"""Test the CSV scan against Python's `csv` module across input split sizes. All file contents are synthetic."""

import csv
import gzip
import io
import json
import random
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from staffscope.errors import InputError
from staffscope.operators.cleaning import clean_table
from staffscope.operators.quality import clean_and_profile, build_quality_profile
from staffscope.plans import clean
from staffscope.plans.validate import validate_release
from staffscope.session import settings
from staffscope.sources import csv_records
from staffscope.sources.csv_files import read_csv
from staffscope.sources.csv_records import (
    CsvOptions,
    FileOrder,
    MalformedCsv,
    RecordReader,
    SplitEntries,
)
from staffscope.sources.csv_scan import list_file_headers, scan_csv
from staffscope.sources.outputs import OutputFolder, write_order_key
from staffscope.sources.quality_report import read_quality_json
from staffscope.sources.tables import read_table
from tests.support import assert_same_rows, bytes_read, collect_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "10",
}
NOTE_VALUES = [
    "plain",
    "a,b",
    'say "hi"',
    "two\nlines",
    "\n",
    "a\r\nb",
    '",\n1,"x",y\n\n2,"',
    "",
    "é\n" * 30,
]


def to_csv(records, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def read_in_splits(text, split_bytes, options=CsvOptions(multiline=True)):
    """Run the three scan phases without Spark, assigning lines to input splits as Spark's text reader does."""
    content, lines, offset = text.encode(), [], 0
    for line in content.removesuffix(b"\n").split(b"\n"):
        start = max(offset - 1, 0) // split_bytes * split_bytes
        length = min(split_bytes, len(content) - start)
        lines.append(
            {
                "file": "f",
                "start": start,
                "length": length,
                "size": len(content),
                "line": line,
            }
        )
        offset += len(line) + 1
    batches = pa.Table.from_pylist(lines).to_batches(max_chunksize=3)
    file_order = FileOrder.of(["f"])
    boundaries = pa.Table.from_batches(
        csv_records.chain(options, file_order, csv_records.scout(options, batches))
    )
    boundary_index = SplitEntries(
        np.column_stack(boundaries.select(SplitEntries.COLUMNS).columns), {}
    )
    reader = RecordReader(options, file_order, ["a", "b", "c"], "f", boundary_index)
    cross_split = boundaries.filter(boundaries["straddler"].is_valid()).to_batches()
    rows = pa.Table.from_batches(
        [*reader.read_splits(batches), *reader.read_straddlers(cross_split)],
        reader.schema,
    )
    return [
        [cell and cell.decode() for cell in list(row.values())[1:]]
        for row in rows.sort_by("place").to_pylist()
    ]


class TestRecordBoundaries:
    @search_settings(deadline=None, max_examples=150)
    @given(
        st.lists(
            st.lists(st.text('x,"\n\r é', max_size=12), min_size=3, max_size=3),
            max_size=8,
        ),
        st.sampled_from(["\n", "\r\n"]),
        st.integers(1, 60),
    )
    def test_records_round_trip_in_order_for_any_split_size(
        self, records, line_terminator, split_bytes
    ):
        actual = read_in_splits(
            to_csv([["a", "b", "c"], *records], line_terminator), split_bytes
        )
        assert actual == [[cell or None for cell in record] for record in records]

    @search_settings(deadline=None, max_examples=300)
    @given(st.text('x,"\n', max_size=30), st.integers(1, 40))
    def test_accepts_and_rejects_same_input_as_strict_parser(self, body, split_bytes):
        try:
            records = list(filter(None, csv.reader(io.StringIO(body), strict=True)))
        except csv.Error:
            records = None
        if records is None or any(len(record) > 3 for record in records):
            with pytest.raises(MalformedCsv):
                read_in_splits("a,b,c\n" + body, split_bytes)
        else:
            padded = [
                [cell or None for cell in [*record, "", ""][:3]] for record in records
            ]
            assert read_in_splits("a,b,c\n" + body, split_bytes) == padded

    @pytest.mark.parametrize("split_bytes", [7, 30, 1000])
    @pytest.mark.parametrize("spare", [0, -1])
    def test_record_size_limit_is_independent_of_split_boundaries(
        self, split_bytes, spare
    ):
        record = '1,"' + "line\n" * 12 + '",3'
        text = f"a,b,c\n{'x' * 90}\n{record}\n4\n"
        with (
            pytest.raises(MalformedCsv, match="longest_record.*line 3")
            if spare
            else nullcontext()
        ):
            assert (
                len(
                    read_in_splits(
                        text, split_bytes, CsvOptions(True, False, len(record) + spare)
                    )
                )
                == 3
            )

    def test_reads_multiline_file_in_parallel_without_shuffle(
        self, spark, tmp_path, capsys
    ):
        records = [
            (str(i), note)
            for i, note in enumerate(random.Random(0).choices(NOTE_VALUES, k=1500))
        ]
        records[700] = (
            "700",
            "\n".join(f"{i},looks like a record" for i in range(400)),
        )
        (tmp_path / "big.csv").write_bytes(to_csv([("id", "note"), *records]).encode())
        with settings(spark, SMALL_SPLITS_CONF):
            df = scan_csv(spark, str(tmp_path), CsvOptions(multiline=True), "place")
        df.explain()
        assert "Exchange" not in capsys.readouterr().out
        rows = sorted(
            df.selectExpr(
                "place", "spark_partition_id() AS task", "id", "note"
            ).collect()
        )
        assert [(row.id, row.note or "") for row in rows] == records
        assert len({row.task for row in rows}) > 10

    def test_parse_error_in_later_split_reports_file_line_number(self, spark, tmp_path):
        (tmp_path / "big.csv").write_text(
            "id,note\n" + '1,"two\nlines"\n' * 500 + '2,"cut off\n' + "3,x\n" * 900
        )
        with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
            InputError, match="big.csv.*unclosed quote.*line 1002"
        ):
            read_csv(spark, str(tmp_path), multiline=True)


class TestHeaders:
    @pytest.fixture
    def folder(self, tmp_path):
        """Write CSVs with differing headers: two have a blank pandas index header, and b.csv spans several splits."""
        (tmp_path / "a.csv").write_text(",year,region,fte\n0,2021,North,5\n")
        (tmp_path / "b.csv").write_text(
            ',FTE,"region",year,note\r\n' + "1,7,South,2022,x\r\n" * 600
        )
        (tmp_path / "c d.csv.gz").write_bytes(gzip.compress(b"\n\nyear\n2023\n"))
        (tmp_path / "empty.csv").touch()
        return tmp_path

    @pytest.mark.parametrize("multiline", [False, True])
    def test_rejects_reordered_columns_even_with_blank_header(
        self, spark, tmp_path, multiline
    ):
        (tmp_path / "a.csv").write_text(",year,region,fte\n0,2021,North,5.5\n")
        (tmp_path / "b.csv").write_text(",fte,region,year\n0,7,South,2022\n")
        with pytest.raises(InputError, match="b.csv can't be read along with .*a.csv"):
            read_csv(spark, str(tmp_path), multiline=multiline)

    @pytest.mark.parametrize("multiline", [False, True])
    def test_align_headers_matches_columns_by_name(self, spark, folder, multiline):
        with settings(spark, SMALL_SPLITS_CONF):
            df = scan_csv(
                spark, str(folder), CsvOptions(multiline, align_headers=True), "place"
            )
        assert df.columns[:-1] == ["_c0", "year", "region", "fte", "note"]
        assert df.dtypes[-1] == ("place", "bigint")
        expected = [
            ("0", "2021", "North", "5", None),
            *[("1", "2022", "South", "7", "x")] * 600,
        ]
        rows = [row[:-1] for row in sorted(df.collect(), key=lambda row: row.place)]
        assert rows == [*expected, (None, "2023", None, None, None)]

    def test_lists_headers_of_every_non_empty_file(self, spark, folder):
        (folder / "broken.csv").write_text('"year"x\n')
        with settings(spark, SMALL_SPLITS_CONF):
            rows = list_file_headers(spark, str(folder)).orderBy("file").collect()
        expected = [
            ["", "year", "region", "fte"],
            ["", "FTE", "region", "year", "note"],
            None,
            ["year"],
        ]
        assert [row.header for row in rows] == expected

    def test_handles_duplicate_headers_blank_lines_and_invalid_utf8(
        self, spark, tmp_path
    ):
        (tmp_path / "in.csv").write_bytes(
            b"\n" * 40 + b'a,A,b`c\r \t\r1,\xff,a"b\r\na,A,b`c'
        )
        df = read_csv(spark, str(tmp_path / "in.csv"))
        assert df.columns == ["a0", "A1", "b`c"] and collect_rows(df) == [
            ("1", "�", 'a"b'),
            ("a", "A", "b`c"),
        ]


class TestOnePass:
    LINES = "".join(
        f"{year},a,Nurses,1\n{year},b,Nurses,\n" for year in ("2020", "2021", "")
    )

    @pytest.fixture
    def delivery(self, tmp_path):
        """Write a CSV with enough duplicate rows that it dominates the bytes a job reads."""
        (tmp_path / "staff.csv").write_text(
            "year,region,profession,workforce_supply\n" + self.LINES * 30_000
        )
        return tmp_path / "staff.csv"

    @staticmethod
    def clean(spark, csv_path, **options):
        out = OutputFolder(spark, str(csv_path.parent / "out"))
        (csv_path.parent / "config").mkdir()
        manifest_path = csv_path.parent / "config" / "list.json"
        manifest_path.write_text(
            json.dumps({"datasets": [{"path": csv_path.name, **options}]})
        )
        clean.clean_manifest_file(str(manifest_path), out)
        return out

    @pytest.mark.parametrize("multiline", [False, True])
    def test_cleaning_validates_parses_and_profiles_in_one_pass(
        self, spark, delivery, multiline
    ):
        with bytes_read(spark) as get_bytes_read:
            out = self.clean(spark, delivery, multiline=multiline)
        assert 1 <= get_bytes_read() / delivery.stat().st_size < 1.2
        profile = read_quality_json(spark, out.path(clean.QUALITY_REPORT)).first()
        assert (profile.rows_before, profile.rows_after) == (180_000, 4)
        assert profile.missing_values_before == dict(
            year=60_000, region=0, profession=0, workforce_supply=90_000
        )

    def test_malformed_file_fails_cleaning_before_writing_output(self, spark, delivery):
        delivery.write_text(delivery.read_text() + "2020,a,b,1,200\n")
        with pytest.raises(InputError, match="staff.csv.*5 fields.*line 180002"):
            self.clean(spark, delivery)
        assert not (delivery.parent / "out").exists()

    def test_validation_checks_csv_syntax_and_rules_in_one_pass(self, spark, delivery):
        with bytes_read(spark) as get_bytes_read:
            assert validate_release(spark, str(delivery), None).problems == [
                "panel_null_year: 60000"
            ]
        assert 1 <= get_bytes_read() / delivery.stat().st_size < 1.2
        delivery.write_text(delivery.read_text() + '2020,"cut')
        (problem,) = validate_release(spark, str(delivery), None).problems
        assert "staff.csv is not well-formed" in problem

    @pytest.mark.parametrize(
        "dropped",
        [[], ["year"], ["year", "health_authority", "profession_name"]],
        ids=len,
    )
    def test_clean_and_profile_matches_separate_steps(
        self, spark, awkward_dir, dropped
    ):
        returns_df = read_table(spark, awkward_dir, "workforce_returns")
        raw_df = returns_df.drop(*dropped).withColumnRenamed("profession_name", "role")
        cleaned_df, profile = clean_and_profile(raw_df, "line_no", "staff")
        expected_df = clean_table(raw_df, "line_no").drop("line_no")
        assert_same_rows(cleaned_df, expected_df)
        assert (
            profile
            == build_quality_profile(raw_df.drop("line_no"), expected_df, "staff")
            .first()
            .asDict()
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_write_order_key_restores_row_order_without_file_paths(
    spark, tmp_path, file_format
):
    with settings(
        spark, SMALL_SPLITS_CONF | {"spark.sql.files.maxRecordsPerFile": "900"}
    ):
        df = OutputFolder(spark, str(tmp_path), file_format).write(
            "table", spark.range(4000, numPartitions=2)
        )
        keyed_df = df.select(write_order_key().alias("place"), "id")
        assert "string" not in keyed_df.schema.simpleString()
        assert [row.id for row in sorted(keyed_df.collect())] == list(range(4000))
