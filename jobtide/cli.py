"""The command line: one command for each job.

A job prints its report as one line of JSON. The exit status is 0 on success, 1 if the job broke
off, 2 if a setting or input is wrong and nothing was written, and 3 if data tests failed or an
import was refused.
"""

import json
import logging
import os
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators.extract import describe_pages
from jobtide.operators.marts import MIN_COOCCURRENCE, sort_for_display
from jobtide.plans import (
    database,
    ingest,
    load,
    refresh,
    serve,
    transform,
    trends,
    upkeep,
)
from jobtide.runtime import build_session, get_shared_dir
from jobtide.schemas import MART_SCHEMAS
from jobtide.settings import CrawlSettings, DateRange, SettingError
from jobtide.sources import files
from jobtide.sources.database import Database
from jobtide.sources.dictionary import read_csv_lines
from jobtide.sources.inputs import (
    check_columns,
    read_input,
    read_saved_pages,
    stream_input,
)
from jobtide.sources.warehouse import Warehouse, require_table
from jobtide.streaming import ingest as stream_ingest
from jobtide.streaming import load as stream_load
from jobtide.streaming import tracking

Option = tuple[str, dict[str, Any]]


class CommandContext:
    """Builds job inputs and settings from a command's parsed options."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse specified by `--warehouse`."""
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def crawl(self) -> CrawlSettings:
        """The settings for reading captures."""
        options = self.options
        limits = (options.max_pages, options.max_attempts, options.max_age_days)
        return CrawlSettings(options.base_url, *limits)

    @property
    def database(self) -> Database:
        """The database configured through environment variables."""
        return Database.from_environment(os.environ, self.options.connections)

    def path(self, option: str) -> str:
        """Return the path given for `option`, raising `SettingError` if it does not exist."""
        path = getattr(self.options, option)
        if not files.glob_exists(self.spark, path):
            raise SettingError(f"--{option}: {path} does not exist")
        return path

    def read(self, kind: str, option: str) -> DataFrame:
        """Read the input for `option` as JSON Lines if its path ends in `.json`, else as Parquet."""
        path = self.path(option)
        file_format = "json" if path.endswith(".json") else "parquet"
        check_columns(self.spark, kind, path, file_format)
        return read_input(self.spark, kind, path, file_format)

    def inbox(self, kind: str) -> DataFrame:
        """Read files arriving in the inbox directory as a streaming DataFrame."""
        return stream_input(
            self.spark, kind, self.path("inbox"), self.options.files_per_increment
        )


Handler = Callable[[CommandContext], Any]
_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        get_shared_dir(spark)
        result = options.handler(CommandContext(spark, options))
    except SettingError as error:
        print(f"jobtide: {error}", file=sys.stderr)
        return 2
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    elif result is not None:
        print(json.dumps(asdict(result) if is_dataclass(result) else result))
    is_validation_report = isinstance(result, refresh.CheckReport | load.ImportReport)
    return 3 if is_validation_report and not result.passed else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="jobtide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            kwargs = dict(kwargs)
            if env_default := os.environ.get(kwargs.pop("variable", "")):
                kwargs.update(default=env_default, required=False)
            subparser.add_argument(flag, **kwargs)
    return parser


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _make_option(flag: str, description: str, **kwargs: Any) -> Option:
    """Define an argparse option. `variable` names an environment variable to use as its default."""
    if "variable" in kwargs:
        description += f" (or set {kwargs['variable']})"
    return flag, {"help": description, **kwargs}


WAREHOUSE = _make_option(
    "--warehouse", "warehouse folder", required=True, variable="JOBTIDE_WAREHOUSE"
)
LISTINGS = _make_option("--listings", "listings to start from", required=True)
BATCHES = _make_option("--batches", "batches of parsed listings", required=True)
CAPTURES = _make_option("--captures", "captured pages", required=True)
SOURCES = _make_option("--sources", "which paths feed which category", required=True)
DICTIONARY = _make_option(
    "--dictionary", "the skill dictionary's CSV file", required=True
)
CRAWL = (
    _make_option(
        "--base-url", "address of the board", required=True, variable="JOBTIDE_BASE_URL"
    ),
    _make_option(
        "--max-pages", "index pages per path", type=int, default=CrawlSettings.max_pages
    ),
    _make_option(
        "--max-attempts",
        "fetches per page",
        type=int,
        default=CrawlSettings.max_attempts,
    ),
    _make_option(
        "--max-age-days",
        "oldest card to keep",
        type=int,
        default=CrawlSettings.max_age_days,
    ),
)
RESULT = (
    _make_option(
        "--output", "write the result to this new Parquet folder instead of showing it"
    ),
    _make_option("--rows", "how many rows to show", type=int, default=30),
)
CONNECTIONS = _make_option(
    "--connections", "most connections to open", type=int, default=8
)
DASHBOARD = (
    _make_option(
        "--output", "folder that gets a numbered folder of CSV files", required=True
    ),
    _make_option(
        "--from",
        "first day (default: 90 days back)",
        type=date.fromisoformat,
        dest="start",
    ),
    _make_option(
        "--to", "last day (default: today)", type=date.fromisoformat, dest="end"
    ),
    _make_option(
        "--skills",
        "skills of the trends (default: the top five; no names: all)",
        nargs="*",
    ),
    _make_option(
        "--min-pairs",
        "fewest listings of a pair to show",
        type=int,
        default=MIN_COOCCURRENCE,
    ),
)
STREAM = (
    WAREHOUSE,
    _make_option("--inbox", "folder in which Parquet files arrive", required=True),
    _make_option("--every", "keep running at this interval, such as '5 minutes'"),
    _make_option("--files-per-increment", "most files to take at a time", type=int),
)


@_register_command("import", WAREHOUSE, LISTINGS)
def _handle_import(run: CommandContext) -> load.ImportReport:
    """Replace the listings by an extract, if its ids are unique and no id or title is null."""
    extract = run.read("raw_listings", "listings")
    return load.import_listings(run.warehouse, extract, source=run.options.listings)


@_register_command("ingest", WAREHOUSE, CAPTURES, SOURCES, *CRAWL)
def _handle_ingest(run: CommandContext) -> ingest.IngestReport:
    """Turn captured pages into listings and merge them into the table."""
    captures = run.read("captures", "captures")
    sources = run.read("crawl_sources", "sources")
    return ingest.ingest_captures(run.warehouse, captures, sources, run.crawl)


@_register_command(
    "load",
    WAREHOUSE,
    BATCHES,
    _make_option(
        "--new-only",
        "insert unknown ids and change no stored listing",
        action="store_true",
    ),
)
def _handle_load(run: CommandContext) -> load.LoadReport:
    """Validate batches of parsed listings and merge them into the table."""
    job = load.load_new_ids_only if run.options.new_only else load.load_listing_batches
    return job(run.warehouse, run.read("listing_batches", "batches"))


@_register_command("seed", WAREHOUSE, DICTIONARY)
def _handle_seed(run: CommandContext) -> dict:
    """Replace the stored skill dictionary from its CSV file."""
    warehouse = run.warehouse
    transform.seed_dictionary(
        warehouse, read_csv_lines(run.spark, run.path("dictionary"))
    )
    return {
        "rows": warehouse.dictionary.read().count(),
        "bad_lines": warehouse.rejected_lines.read().count(),
    }


@_register_command(
    "build",
    WAREHOUSE,
    _make_option(
        "--mart",
        "build only this mart; may be repeated",
        action="append",
        choices=MART_SCHEMAS,
    ),
    _make_option("--target", "write the marts to this other warehouse"),
)
def _handle_build(run: CommandContext) -> dict:
    """Rebuild the marts from the stored listings and dictionary."""
    mart_names = run.options.mart or list(MART_SCHEMAS)
    target = Warehouse(run.spark, run.options.target) if run.options.target else None
    refresh.rebuild_marts(run.warehouse, mart_names, target)
    return {"built": mart_names}


@_register_command("test", WAREHOUSE)
def _handle_test(run: CommandContext) -> refresh.CheckReport:
    """Run the data tests on the stored listings and marts."""
    return refresh.check_marts(run.warehouse, refresh.stage_warehouse(run.warehouse))


@_register_command("refresh", WAREHOUSE, CAPTURES, SOURCES, DICTIONARY, *CRAWL)
def _handle_refresh(run: CommandContext) -> refresh.RefreshReport:
    """The weekly run: ingest, seed, build and test."""
    captures = run.read("captures", "captures")
    sources = run.read("crawl_sources", "sources")
    dictionary_lines = read_csv_lines(run.spark, run.path("dictionary"))
    return refresh.weekly_refresh(
        run.warehouse, captures, sources, dictionary_lines, run.crawl
    )


@_register_command("refresh-trends", WAREHOUSE)
def _handle_refresh_trends(run: CommandContext) -> dict:
    """Update the weekly trends from only the listings that changed."""
    trends.refresh_trends(run.warehouse)
    return {"reflects": run.warehouse.trends.label}


@_register_command("dashboard", WAREHOUSE, *DASHBOARD)
def _handle_dashboard(run: CommandContext) -> dict:
    """Export the dashboard's reports and its heat map as CSV."""
    return _export_dashboard_reports(run.warehouse.read_marts(), run.options)


@_register_command("database-dashboard", CONNECTIONS, *DASHBOARD)
def _handle_database_dashboard(run: CommandContext) -> dict:
    """As dashboard, from the marts in the database in JOBTIDE_JDBC_URL."""
    return _export_dashboard_reports(
        database.read_database_marts(run.spark, run.database), run.options
    )


def _export_dashboard_reports(marts: dict[str, DataFrame], options: Namespace) -> dict:
    start = options.start
    end = options.end or date.today()
    date_range = DateRange(start, end) if start else DateRange.ending(end)
    controls = serve.Controls(date_range, options.skills, options.min_pairs)
    reports = serve.dashboard_reports(marts, controls)
    export_dir = serve.export_reports(reports, options.output)
    return {"folder": export_dir} | {name: df.count() for name, df in reports.items()}


@_register_command(
    "show", WAREHOUSE, _make_option("mart", "which mart", choices=MART_SCHEMAS), *RESULT
)
def _handle_show(run: CommandContext) -> DataFrame:
    """Show one stored mart in reading order."""
    name = run.options.mart
    return sort_for_display(name, require_table(run.warehouse.marts[name]).read())


@_register_command(
    "sql",
    WAREHOUSE,
    _make_option("statement", "SQL over the marts, with :name for a parameter"),
    _make_option("--param", "NAME=VALUE; may be repeated", action="append", default=[]),
    *RESULT,
)
def _handle_sql(run: CommandContext) -> DataFrame:
    """Run SQL with bound parameters over the stored marts."""
    if any("=" not in pair for pair in run.options.param):
        raise SettingError("--param takes NAME=VALUE")
    parameters = dict(pair.split("=", 1) for pair in run.options.param)
    return serve.query_marts(run.warehouse, run.options.statement, parameters)


@_register_command("backfill", WAREHOUSE, CAPTURES, *CRAWL)
def _handle_backfill(run: CommandContext) -> upkeep.BackfillReport:
    """Fill missing dates, salaries and descriptions from captured detail pages."""
    return upkeep.backfill_details(
        run.warehouse, run.read("captures", "captures"), run.crawl
    )


@_register_command(
    "archive",
    WAREHOUSE,
    _make_option("--today", "the day to count back from", type=date.fromisoformat),
    _make_option(
        "--keep-days", "how long an unseen listing stays", type=int, default=365
    ),
)
def _handle_archive(run: CommandContext) -> dict:
    """Move listings that have not been seen for a long time to the archive."""
    today = run.options.today or date.today()
    return {
        "archived": upkeep.apply_retention(run.warehouse, today, run.options.keep_days)
    }


@_register_command("compact", WAREHOUSE)
def _handle_compact(run: CommandContext) -> dict:
    """Rewrite the listings in one piece, and list the folders that are no longer needed."""
    listings = run.warehouse.listings
    listings.compact()
    return {"superseded": listings.superseded()}


@_register_command("database", CONNECTIONS)
def _handle_database(run: CommandContext) -> dict:
    """Build the marts from and into the database in JOBTIDE_JDBC_URL."""
    return {"built": list(database.build_database_marts(run.spark, run.database))}


@_register_command("database-load", WAREHOUSE, BATCHES, CONNECTIONS)
def _handle_database_load(run: CommandContext) -> load.LoadReport:
    """Merge batches into the listings in JOBTIDE_JDBC_URL; the warehouse keeps the quarantine."""
    target = run.database
    batches = run.read("listing_batches", "batches")
    return database.load_database_listings(
        target, batches, run.warehouse.rejected_batches
    )


@_register_command(
    "saved-pages",
    _make_option("--folder", "the HTML files", required=True),
    *CRAWL,
    *RESULT,
)
def _handle_saved_pages(run: CommandContext) -> DataFrame:
    """Report the layout and number of listings of each saved index page."""
    return describe_pages(read_saved_pages(run.spark, run.path("folder")), run.crawl)


@_register_command(
    "query",
    _make_option("name", "a query of jobtide.queries, such as reports.skill_rankings"),
    _make_option("--data", "folder of the dataset", required=True),
    *RESULT,
)
def _handle_query(run: CommandContext) -> DataFrame:
    """Run a ready-made query over a dataset."""
    try:
        query = pkgutil.resolve_name(f"jobtide.queries.{run.options.name}")
    except (AttributeError, ValueError):
        raise SettingError(f"no such query: {run.options.name}") from None
    return query(run.spark, run.path("data"))


@_register_command("stream-load", *STREAM)
def _handle_stream_load(run: CommandContext) -> None:
    """Apply arriving batches to the listings table."""
    batches = run.inbox("listing_batches")
    stream_load.stream_load_listings(
        run.warehouse, batches, run.options.every
    ).awaitTermination()


@_register_command("stream-trends", *STREAM)
def _handle_stream_trends(run: CommandContext) -> None:
    """Apply arriving batches, and keep the weekly trends current too."""
    batches = run.inbox("listing_batches")
    stream_load.stream_weekly_trends(
        run.warehouse, batches, run.options.every
    ).awaitTermination()


@_register_command("stream-ingest", *STREAM, SOURCES, LISTINGS, *CRAWL)
def _handle_stream_ingest(run: CommandContext) -> None:
    """Keep the listings table current from arriving captures."""
    sources = run.read("crawl_sources", "sources")
    listings = run.read("raw_listings", "listings")
    stream_ingest.stream_ingest_captures(
        run.warehouse,
        run.inbox("captures"),
        sources,
        run.crawl,
        listings,
        run.options.every,
    ).awaitTermination()


@_register_command("stream-mentions", *STREAM)
def _handle_stream_mentions(run: CommandContext) -> None:
    """Log the skills of each arriving record."""
    batches = run.inbox("listing_batches")
    skills = require_table(run.warehouse.dictionary).read()
    query = tracking.stream_skill_mentions(
        run.warehouse, batches, skills, run.options.every
    )
    query.awaitTermination()


@_register_command("stream-sightings", *STREAM)
def _handle_stream_sightings(run: CommandContext) -> None:
    """Track how long each listing stays on the board."""
    batches = run.inbox("listing_batches")
    tracking.stream_listing_sightings(
        run.warehouse, batches, run.options.every
    ).awaitTermination()


@_register_command("stream-volume", *STREAM)
def _handle_stream_volume(run: CommandContext) -> None:
    """Count the listings on the board in each week and category."""
    batches = run.inbox("listing_batches")
    tracking.stream_category_volume(
        run.warehouse, batches, run.options.every
    ).awaitTermination()


@_register_command("stream-block-rate", *STREAM, *CRAWL)
def _handle_stream_block_rate(run: CommandContext) -> None:
    """Watch the hourly share of blocked fetches."""
    captures = run.inbox("captures")
    query = tracking.stream_block_rate(
        run.warehouse, captures, run.crawl, run.options.every
    )
    query.awaitTermination()
