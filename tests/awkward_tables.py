"""Generate small input tables dominated by edge cases. All names and malformed values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffscope.sources.tables import SCHEMAS, table_path

ALLOWED_AUTHORITIES = [
    "Aldermere",
    "Elswyth",
    "ELSWYTH",
    "East - Hills",
    "o'Tarrin Uplands",
    "Île-Sør",
    "Zero Base",
    "No Base",
]
AREAS = [
    "Northmoor",
    "NORTHMOOR",
    " Northmoor",
    "Île Basse",
    "",
    'Quote "d", Vale',
    "\U0001d49c Bay",
    "～ Cove",
]
PROFESSIONS = [
    "Physiotherapists",
    "Pharmacists",
    "Dietitians ",
    "Dietitians",
    "x-ray techs",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "<5",
    "1,200",
    "12d",
    "NaN",
    "inf",
    "1e999",
    "0x10",
    "٣",
    "1_0",
    ".",
    "-",
    "5\n6",
]
NONSTANDARD_NUMBERS = ["+12", ".5", "5.", "1.2E+02", "\t7 ", "\xa08\xa0", "9\n", "007"]
EDGE_CASE_LABELS = [None, "", "nan", "None", "NONE", " nan ", "\xa0"]
EDGE_CASE_YEARS = [
    None,
    "",
    "2020.0",
    "2020.5",
    "2019/2020",
    " 2021 ",
    "2.02e3",
    "3000000000",
    "-5",
    "+2018",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf]

EDGE_CASE_FILES = [
    None,
    "",
    "\n\r\n",
    "\ufeff",
    "year,region,fte",
    '"year,region\n2020,North',
    "\ufeff\r\n\nYear,HA,FTE\r\n\r\n2020,North,1\r\n2021,North,\r\n2022,North,3\r",
    'Year,HA,"Notes, if any",FTE\n2020,"North, ""Upper""","",2\n'
    + '2020,"open\n2021,"a"b,x,1\n2022,a"b,x\n1,2,3,4,5\n \n,,,',
    "Year,Region,FTE,fte \n2020,North,1,2",
    "FTE,Comment\n1,a\n1,a\nNA,\n7,N/A\njunk,null",
    "Year,Supply\n2020,1\n2020,9\n2021,\n2022,4\nsoon,100",
    "Role,Count\nnurse,\nnurse,5\nNURSE,7\n,\n,3",
    "Comment,Other\nx,y\nx,y",
    "YEAR,Fiscal_Year,Authority,HA,Role,FTE,Supply,Pop\n2020,1,a,b,c,2,3,\n2021,1,a,b,c,2,,\n2021,1,a,,c,2,,",
    'Année,Région,Métier,Effectif,\n2020,île-sør,ÉQUIPE,1234567890123456789,\n2021,île-sør,ÉQUIPE,"NA", ',
    "year,region,profession,supply,population,demand_index\n2020,a,b,1,,5\n2021,a,b,,10,\n2020,a,,,,\n2020,c,b,,30,7",
    "year,region,fte\nyear,region,fte\n2020,North,1",
]
EDGE_CASE_COLUMN_MAPS = [
    None,
    [],
    [None, (None, "year"), ("FTE", None)],
    [
        ("année", "year"),
        ("RÉGION", "Region"),
        ("Métier", "role"),
        ("Effectif", "pop"),
        ("effectif", "fte"),
    ],
    [("Year", "Region"), ("Region", "Year"), ("ward", "region")],
    [("Comment", "Workforce Supply")],
]


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def spelling(self, name):
        variants = [
            f"7 - {name}",
            f"{name} Health Authority",
            f"\t12\xa0-{name} ",
            name.upper(),
            "Unknown",
            None,
        ]
        return self.mostly(name, variants, 0.45)

    def number(self, max_value):
        return self.mostly(
            str(self.random.randint(0, max_value)),
            INVALID_NUMBERS + NONSTANDARD_NUMBERS,
            0.35,
        )

    def label(self, names):
        name = self.random.choice(names)
        return self.mostly(
            name, [name.upper(), name.lower(), f"\xa0{name}\t", *EDGE_CASE_LABELS], 0.3
        )

    def year(self):
        return self.mostly(str(self.random.randint(2016, 2023)), EDGE_CASE_YEARS)

    def numbered(self, rows):
        """Prefix each row with a unique line number. The numbers are non-contiguous and in random order."""
        return [
            (line_no, *row)
            for line_no, row in zip(
                self.random.sample(range(3 * len(rows)), len(rows)), rows
            )
        ]

    def authorities(self):
        return list(enumerate([*ALLOWED_AUTHORITIES, "Aldermere"]))

    def demographics(self):
        rows = []
        for year in range(2009, 2029):
            for authority in ALLOWED_AUTHORITIES * 2:
                total = self.mostly(
                    float(self.random.randint(4, 12) * 400), EDGE_CASE_DOUBLES, 0.1
                )
                if (year, authority) != (2011, "No Base"):
                    total = 0.0 if (year, authority) == (2011, "Zero Base") else total
                    rows.append(
                        (
                            year,
                            "Health Authority",
                            self.spelling(authority),
                            "Total",
                            total,
                        )
                    )
            for area in AREAS + AREAS[:3]:
                total = self.mostly(
                    1000.0 + 20 * (year - 2009) + self.random.randint(0, 90),
                    [*EDGE_CASE_DOUBLES, 0.0],
                )
                rows.append((year, "Service Area", area, "Total", total))
        edge_case_rows = [
            (None, "Health Authority", "Aldermere", "Total", 5.0),
            (2011, "health authority", "Aldermere", "Total", 5.0),
            (2011, "Health Authority", "Aldermere", "Female", 5.0),
            (2011, None, None, None, None),
        ]
        return rows + edge_case_rows + rows[:5]

    def practitioner_snapshot(self):
        def make_row(authority):
            area = self.random.choice(
                ["11 - Coast", "Coast", "12 - Hills", "Unknown", "", None]
            )
            return (
                "1 - Somewhere",
                area,
                self.spelling(authority),
                "2010/2011",
                *[self.number(60) for _ in range(6)],
            )

        rows = [make_row(authority) for authority in ALLOWED_AUTHORITIES * 5]
        return rows + rows[:3]

    def case_reports(self):
        edge_case_dates = [
            None,
            "",
            "pending",
            "2021-02-30",
            "03/04/2021",
            "1900-01-01",
            " 2020-12-31\xa0",
            "2021-1-5",
        ]
        edge_case_dates += ["2021-01-05 10:00", "0000-01-01", "2020-02-29"]

        def make_row():
            day = date(2020, 1, 1) + timedelta(days=self.random.randint(0, 900))
            received_at = datetime(day.year, day.month, day.day, 23, 59) + timedelta(
                days=self.random.choice([0, 14, 15])
            )
            authority = self.spelling(
                self.mostly("Aldermere", ALLOWED_AUTHORITIES, 0.6)
            )
            return (
                self.random.randint(1, 150),
                self.mostly(day.isoformat(), edge_case_dates),
                authority,
                "F",
                None,
                received_at,
                None,
            )

        rows = [make_row() for _ in range(500)]
        return rows + rows[:40]

    def workforce_returns(self):
        remarks = [
            "",
            " padded ",
            'said "no", twice',
            "two\nlines",
            "windows\r\nbreak",
            "NA",
            "back\\slash\\",
        ]
        rows = [
            (
                self.label(ALLOWED_AUTHORITIES[:5]),
                self.label(PROFESSIONS),
                self.year(),
                self.number(90),
                self.mostly(None, remarks),
            )
            for _ in range(450)
        ]
        return self.numbered(
            rows
            + [
                ("Aldermere", "3rd/late shift", str(y), "suppressed", None)
                for y in (2020, 2021)
            ]
        )

    def population_returns(self):
        return self.numbered(
            [
                (self.year(), self.label(ALLOWED_AUTHORITIES[:6]), self.number(9000))
                for _ in range(90)
            ]
        )

    def demand_returns(self):
        return self.numbered(
            [
                (self.year(), self.label(ALLOWED_AUTHORITIES[:4]), self.number(500))
                for _ in range(50)
            ]
        )

    def landed_files(self):
        first_versions = list(enumerate(EDGE_CASE_FILES))
        later_versions = [
            (6, EDGE_CASE_FILES[7]),
            (6, EDGE_CASE_FILES[6]),
            (16, EDGE_CASE_FILES[16]),
            (4, EDGE_CASE_FILES[4]),
            (1, "a\n1"),
            (1, ""),
        ]
        return [
            (
                file_id,
                f"in/{path_index}.csv",
                datetime(2026, 1, 30) - timedelta(days=file_id),
                body,
            )
            for file_id, (path_index, body) in enumerate(
                first_versions + later_versions
            )
        ]

    def manifest_entries(self):
        rows = [
            (
                self.mostly(f"set_{path_index % 5}", [None]),
                self.random.choice(["csv", "CSV", None]),
                f"in/{path_index}.csv",
            )
            + (None, None, column_map)
            for path_index in range(len(EDGE_CASE_FILES))
            for column_map in EDGE_CASE_COLUMN_MAPS
        ]
        rows += [
            ("lost", "csv", path, None, None, None)
            for path in (None, "in/never.csv", "IN/6.csv")
        ]
        rows += [
            ("other", source_kind, "in/6.csv", None, None, None)
            for source_kind in ("csv ", "", "xlsx")
        ]
        db_sources = [
            (None, "SELECT 1"),
            ("", "SELECT 1"),
            ("a.db", None),
            ("a.db", ""),
            ("a.db", " "),
        ]
        return self.numbered(
            rows
            + [
                ("db", "SQLite", "in/6.csv", *db_source, None)
                for db_source in db_sources
            ]
        )

    def staffing_panel(self):
        trend_fns = [
            lambda t: 40 + 1.5 * t + self.random.gauss(0, 2),
            lambda t: 20 + 0.3 * t * t + self.random.gauss(0, 1),
            lambda t: 60 - 6.0 * t + self.random.gauss(0, 1),
            lambda t: 10 + 8 * math.sin(t / 2) + self.random.gauss(0, 0.3),
            lambda t: 7.1,
            lambda t: 3 + 0.1 * t,
        ]
        rows = []
        for area in [*AREAS, None]:
            covariates = {
                year: (self.random.uniform(900, 1500), self.random.uniform(10, 90))
                for year in range(2000, 2026)
            }
            for profession in [*PROFESSIONS, None]:
                trend_fn = self.random.choice(trend_fns)
                num_points = self.random.choice([1, 3, 4, 5, 6, 7, 8, 11, 12, 16])
                last_year = self.random.choice([2019, 2023, 2025, 2025])
                for year in self.random.sample(
                    range(last_year - num_points - 1, last_year + 1), num_points
                ):
                    measures = [
                        round(trend_fn(year - last_year + num_points), 2),
                        *covariates[year],
                    ]
                    measures = [
                        self.mostly(measure, EDGE_CASE_DOUBLES, 0.04)
                        for measure in measures
                    ]
                    rows.append(
                        (self.mostly(year, [None], 0.02), area, profession, *measures)
                    )
        invalid_supply_rows = [
            (2020, "Blank Vale", "Pharmacists", supply, None, None)
            for supply in EDGE_CASE_DOUBLES
        ]
        return self.numbered(rows + invalid_supply_rows + self.random.sample(rows, 15))

    def panel_revisions(self):
        def make_row(revision_id):
            issued_at = datetime(2026, 1, self.random.choice([5, 12, 19]))
            key = (
                self.random.randint(2022, 2026),
                self.random.choice(AREAS[:3]),
                self.random.choice([*PROFESSIONS, "New"]),
            )
            supply = self.mostly(float(self.random.randint(1, 80)), EDGE_CASE_DOUBLES)
            return (
                revision_id,
                issued_at,
                *[self.mostly(part, [None], 0.05) for part in key],
                supply,
                self.mostly(False, [True, None], 0.4),
            )

        rows = [
            make_row(revision_id) for revision_id in self.random.sample(range(999), 220)
        ]
        return rows + rows[:10]

    def submitted_forecasts(self):
        def make_row():
            issue_year = self.random.randint(2018, 2021)
            key = (
                issue_year,
                self.random.choice([*AREAS[:3], "Unheard Of"]),
                self.random.choice(PROFESSIONS[:2]),
            )
            key = [
                self.mostly(part, [None], 0.04)
                for part in (*key, issue_year + self.random.randint(1, 4))
            ]
            forecast_values = [
                self.mostly(
                    value, ["-1", "99", "#REF!", *INVALID_NUMBERS, *NONSTANDARD_NUMBERS]
                )
                for value in ("30", "7.1", "50")
            ]
            model, source = (
                self.mostly(text, [None, "", "NA", " ", "quadratic"])
                for text in ("linear", "by hand")
            )
            warning_count, addon, width = (
                self.mostly("0", ["-1", "-0", "x", None], 0.1) for _ in range(3)
            )
            return (
                *key,
                *forecast_values,
                model,
                warning_count,
                addon,
                source,
                self.mostly("0.95", ["0", "1", "95", "NA"]),
                width,
            )

        return self.numbered([make_row() for _ in range(250)])


def write_table(data_dir, table_name, rows):
    """Write a list of row tuples as an input table in `data_dir`. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        table_path(data_dir, table_name),
    )


def write_edge_case_tables(data_dir, seed=7):
    generator = _TableGenerator(seed)
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, getattr(generator, table_name)())
