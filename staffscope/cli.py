"""The command line: one sub-command per job. The exit status is 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffscope.errors import InputError
from staffscope.operators.dashboard import Selection
from staffscope.operators.forecasting.series import DEFAULT_HORIZON, prepare_model_input
from staffscope.operators.preparation import BASE_YEAR
from staffscope.plans import (
    clean,
    consolidate,
    export,
    intake,
    integrate,
    model,
    prepare,
    refresh,
    revise,
)
from staffscope.plans.dashboard import Dashboard
from staffscope.plans.gate import FolderGate
from staffscope.queries import (
    cleaning,
    dashboard,
    forecasting,
    planning,
    preparation,
    regression,
    runs,
    streams,
    validation,
)
from staffscope.queries import intake as intake_queries
from staffscope.session import build_session
from staffscope.sources.csv_records import CsvOptions
from staffscope.sources.csv_scan import list_file_headers
from staffscope.sources.outputs import FILE_FORMATS, OutputFolder, read_any
from staffscope.sources.sql import read_sql_file
from staffscope.sources.tables import read_with_schema
from staffscope.streaming.cases import DemandIndex, WeeklyCases
from staffscope.streaming.planning import ForecastChecks, LatestRevisions, TrendForecast
from staffscope.streaming.returns import FileIntake, FirstReturns
from staffscope.workspace import materialize, scratch

log = logging.getLogger(__name__)

CASE_STREAMS = {"demand-index": DemandIndex, "weekly-cases": WeeklyCases}
OTHER_STREAMS = {
    "revisions": LatestRevisions,
    "file-intake": FileIntake,
    "first-returns": FirstReturns,
    "forecast-checks": ForecastChecks,
    "trend-forecast": TrendForecast,
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    modules = (runs, preparation, intake_queries, cleaning, validation)
    modules += (forecasting, regression, dashboard, planning, streams)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_raw_sources(
    spark: SparkSession, args: argparse.Namespace
) -> prepare.RawSources:
    column_maps: dict[str, dict[str, str]] = {}
    for source, header, name in args.rename:
        column_maps.setdefault(source, {})[header] = name
    options = {
        "base_year": args.base_year,
        "date_format": args.date_format,
        "multiline": args.multiline,
    }
    return prepare.RawSources.in_folder(
        spark, args.sources, column_maps=column_maps, **options
    )


def _read_panel(out: OutputFolder, args: argparse.Namespace) -> DataFrame:
    return (
        read_any(out.spark, args.panel, args.multiline)
        if args.panel
        else out.read(integrate.PANEL)
    )


def _read_panel_sql(spark: SparkSession, args: argparse.Namespace) -> str | None:
    return read_sql_file(spark, args.sql) if args.sql else None


def _read_manifest_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_with_schema(spark, args.entries, "manifest_entries"), read_with_schema(
        spark, args.files, "landed_files"
    )


def _build_selection(args: argparse.Namespace) -> Selection:
    return Selection(args.regions, args.professions, args.years)


def _refresh(out: OutputFolder, args: argparse.Namespace) -> None:
    """Rebuild everything from the raw sources, or finish a run that failed."""
    sources = _load_raw_sources(out.spark, args)
    panel_sql = _read_panel_sql(out.spark, args)
    refresh.refresh(
        sources, out, args.horizon, args.skip_model, args.stop_after, panel_sql
    )


def _prepare(out: OutputFolder, args: argparse.Namespace) -> None:
    """Turn the raw sources into population, workforce and demand tables."""
    prepare.prepare_sources(_load_raw_sources(out.spark, args), out)


def _clean(out: OutputFolder, args: argparse.Namespace) -> None:
    """Clean the datasets of a JSON manifest, or else the prepared tables in the output folder."""
    if args.manifest:
        clean.clean_manifest_file(args.manifest, out, args.report)
    else:
        clean.clean_prepared(out, args.report)


def _intake(out: OutputFolder, args: argparse.Namespace) -> None:
    """Clean all delivered files that a manifest table lists."""
    intake.clean_manifest_table(
        *_read_manifest_tables(out.spark, args), out.root, args.report
    )


def _consolidate(out: OutputFolder, args: argparse.Namespace) -> None:
    """Settle the overlapping datasets of a manifest table into one table of figures."""
    consolidate.consolidate_manifest(*_read_manifest_tables(out.spark, args), out)


def _forecast(out: OutputFolder, args: argparse.Namespace) -> None:
    """Take the delivered files of a manifest table all the way to a validated forecast."""
    if problems := consolidate.forecast_deliveries(
        *_read_manifest_tables(out.spark, args), out, args.horizon
    ).problems:
        raise InputError(
            f"The outputs are written, but fail validation: {'; '.join(problems)}"
        )


def _backfill(out: OutputFolder, args: argparse.Namespace) -> None:
    """Rebuild the archive of weekly releases, and its change log, from all deliveries."""
    consolidate.ReleaseArchive(out).rebuild(*_read_manifest_tables(out.spark, args))


def _release(out: OutputFolder, args: argparse.Namespace) -> None:
    """Write out the figures of one week from an archive of releases."""
    archive = consolidate.ReleaseArchive(
        OutputFolder(out.spark, args.archive, "parquet")
    )
    out.write(consolidate.FIGURES, archive.release(args.day))


def _headers(out: OutputFolder, args: argparse.Namespace) -> None:
    """List the header of every CSV file under a path, to find those that differ."""
    out.write(
        "headers", list_file_headers(out.spark, args.path, CsvOptions(args.multiline))
    )


def _integrate(out: OutputFolder, args: argparse.Namespace) -> None:
    """Join the cleaned tables in the output folder into the panel."""
    integrate.integrate_cleaned(out, _read_panel_sql(out.spark, args))


def _model(out: OutputFolder, args: argparse.Namespace) -> None:
    """Fit the regression and forecast a panel, by default the one in the output folder."""
    model.run_models(
        materialize(prepare_model_input(_read_panel(out, args))), out, args.horizon
    )


def _validate(out: OutputFolder, args: argparse.Namespace) -> None:
    """Check the outputs in the output folder for presence, columns and row rules."""
    FolderGate(out, args.skip_model).verdict().require_passed()


def _export(out: OutputFolder, args: argparse.Namespace) -> None:
    """Export the panel rows of chosen regions, professions and years."""
    export.export_selection(_read_panel(out, args), _build_selection(args), out)


def _page(out: OutputFolder, args: argparse.Namespace) -> None:
    """Publish a dashboard page: the charts, headline counts and export of a selection, and one series' forecast."""
    paths = args.panel or out.path(integrate.PANEL), args.forecast or out.path(
        model.FORECAST
    )
    Dashboard.open(out.spark, *paths).publish(
        out, _build_selection(args), args.series_region, args.series_profession
    )


def _revise(out: OutputFolder, args: argparse.Namespace) -> None:
    """Merge corrections into the stored supply and refit the series they touch; --panel starts the store anew."""
    supply = revise.SupplyStore(out.spark, out.root)
    forecast = revise.ForecastStore(out.spark, out.root, args.horizon)
    revisions = read_with_schema(out.spark, args.revisions, "panel_revisions")
    if args.panel:
        supply.load(prepare_model_input(_read_panel(out, args)))
        forecast.publish(supply.current())
    supply.apply(revisions)
    forecast.update(supply.current(), revisions)


def _stream(out: OutputFolder, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder, resuming where it last stopped."""
    if args.job in OTHER_STREAMS:
        job = OTHER_STREAMS[args.job](out.spark, out.root)
    elif args.authorities:
        authorities = read_any(out.spark, args.authorities).select("authority_name")
        job = CASE_STREAMS[args.job](out.spark, out.root, authorities)
    else:
        raise InputError(f"The job {args.job} needs --authorities")
    job.start(args.feed, args.interval).awaitTermination()


def _query(out: OutputFolder, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder and write its result under its name."""
    out.write(args.name, get_builtin_queries()[args.name](out.spark, args.data))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staffscope", description="Workforce panels and forecasts on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "sources": {
            "required": True,
            "help": "folder with the raw sources and the authority list",
        },
        "base-year": {
            "type": int,
            "default": BASE_YEAR,
            "help": "population year that the headcounts belong to",
        },
        "date-format": {
            "help": "Spark pattern of the report dates, if they aren't YYYY-MM-DD"
        },
        "rename": {
            "nargs": 3,
            "action": "append",
            "default": [],
            "metavar": ("SOURCE", "HEADER", "NAME"),
            "help": "read a source's header as this column",
        },
        "horizon": {
            "type": int,
            "default": DEFAULT_HORIZON,
            "help": "years to forecast",
        },
        "skip-model": {
            "action": "store_true",
            "help": "leave the regression and the forecast out",
        },
        "panel": {"help": "a panel as CSV or Parquet"},
        "multiline": {
            "action": "store_true",
            "help": "quoted CSV fields may span lines",
        },
        "sql": {
            "help": "a file of Spark SQL that builds the panel from the tables named <dataset>_clean"
        },
        "report": {"help": "where to write the quality report"},
        "entries": {"required": True, "help": "the manifest table"},
        "files": {"required": True, "help": "the table of delivered files"},
        "regions": {"nargs": "+", "default": []},
        "professions": {"nargs": "+", "default": []},
        "years": {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")},
    }

    def command(
        run: Callable, *options: str, formats: Sequence[str] = FILE_FORMATS
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument("--output", required=True, help="the folder to publish in")
        added.add_argument(
            "--format", choices=formats, default=formats[0], help="default: %(default)s"
        )
        added.add_argument(
            "--set",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="a Spark setting",
        )
        for option in options:
            added.add_argument(f"--{option}", **shared_options[option])
        return added

    source_options = ("sources", "base-year", "date-format", "rename", "multiline")
    refresh_command = command(_refresh, *source_options, "horizon", "skip-model", "sql")
    refresh_command.add_argument(
        "--stop-after",
        choices=refresh.STAGE_NAMES,
        help="end, as failed, after this stage",
    )

    command(_prepare, *source_options)
    command(_clean, "report").add_argument("--manifest", help="a JSON manifest")
    command(_integrate, "sql")
    command(_model, "panel", "multiline", "horizon")
    command(_validate, "skip-model")
    command(_headers, "multiline", formats=["parquet"]).add_argument(
        "path", help="a CSV file, folder or pattern"
    )

    command(_intake, "entries", "files", "report", formats=["parquet"])
    command(_consolidate, "entries", "files")
    command(_forecast, "entries", "files", "horizon")
    command(_backfill, "entries", "files", formats=["parquet"])
    release_command = command(_release)
    release_command.add_argument(
        "day", type=date.fromisoformat, help="any day of the week, as YYYY-MM-DD"
    )
    release_command.add_argument(
        "--archive", required=True, help="the folder that backfill wrote"
    )

    command(_export, "panel", "multiline", "regions", "professions", "years")
    page_command = command(_page, "panel", "regions", "professions", "years")
    page_command.add_argument("--forecast", help="a forecast as CSV or Parquet")
    page_command.add_argument(
        "--series-region", help="the region of the series to chart; default: the first"
    )
    page_command.add_argument(
        "--series-profession", help="its profession; default: the first"
    )

    revise_command = command(
        _revise, "panel", "multiline", "horizon", formats=["parquet"]
    )
    revise_command.add_argument(
        "--revisions", required=True, help="the corrections, as Parquet"
    )

    stream_command = command(_stream, formats=["parquet"])
    stream_command.add_argument("job", choices=[*CASE_STREAMS, *OTHER_STREAMS])
    stream_command.add_argument(
        "--feed", required=True, help="the folder in which files land"
    )
    stream_command.add_argument(
        "--authorities", help="the authority list, for the jobs on case reports"
    )
    stream_command.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "5 minutes"',
    )

    query_command = command(_query, formats=["parquet", "csv"])
    query_command.add_argument(
        "name", choices=sorted(get_builtin_queries()), metavar="name"
    )
    query_command.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in a new session unless one is given, and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staffscope").setLevel(logging.INFO)
    spark = spark or build_session(overrides=dict(args.set))
    try:
        with scratch(spark):
            args.run(OutputFolder(spark, args.output, args.format), args)
    except (InputError, refresh.RefreshFailed) as error:
        log.error("%s", error)
        return 1
    return 0
