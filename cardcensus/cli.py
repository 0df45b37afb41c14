"""The command line. Commands change the warehouse in place, except ``run``, which writes only to ``--out``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import get_args

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from cardcensus.jobs import Job, discover_jobs
from cardcensus.plans.audit import lookups as audit_lookups
from cardcensus.plans.audit.entries import record
from cardcensus.plans.crawl.ingest import ingest, preview
from cardcensus.plans.crawl.site import SITE, Site
from cardcensus.plans.crawl.traversal import CrawlFilter, Traversal
from cardcensus.plans.exports import extracts
from cardcensus.plans.exports.guarded_sql import RefusedStatement, run_query
from cardcensus.plans.exports.mirror import mirror_table
from cardcensus.plans.quality import validation
from cardcensus.plans.reports import bucketed, lookups
from cardcensus.plans.warehouse import (
    deletes,
    feeds,
    lifecycle,
    refresh,
    running_totals,
    snapshots,
    tallies,
)
from cardcensus.plans.warehouse.report_totals import update_report_totals
from cardcensus.session import build_session, create_literal_df
from cardcensus.sources.formats import FORMATS
from cardcensus.sources.jdbc import Database
from cardcensus.sources.schemas import COPY_KEY, CORE_TABLES, WAREHOUSE_TABLES
from cardcensus.sources.table import ConcurrentWrite, MissingTable
from cardcensus.sources.warehouse import Warehouse
from cardcensus.streaming.runner import Arrivals

logger = logging.getLogger("cardcensus")

MAX_DISPLAY_ROWS = 20

_HANDLED_ERRORS = (
    MissingTable,
    ConcurrentWrite,
    RefusedStatement,
    extracts.LossyExport,
    refresh.StageFailed,
    deletes.BadKey,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 for success, 1 for failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    if arguments.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30} {_get_doc_summary(job)}")
        return 0

    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(),
        arguments.warehouse,
        arguments.source,
    )
    try:
        return arguments.handler(warehouse, arguments) or 0
    except (*_HANDLED_ERRORS, PySparkException) as failure:
        logger.error("%s: %s", type(failure).__name__, failure)
        return 1


def _setup(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Create missing tables and add the default sports and grades."""
    lifecycle.initialize_warehouse(warehouse)


def _migrate(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Bring tables up to their declared schemas."""
    for name in arguments.tables or [
        name for name in WAREHOUSE_TABLES if warehouse.table(name).exists
    ]:
        print(
            name,
            (
                "migrated"
                if lifecycle.migrate(warehouse, name, arguments.at)
                else "is up to date"
            ),
        )


def _load(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Merge the upsert feed and the scraped grade rows into their tables."""
    feeds.load_feeds(warehouse)


def _crawl(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Load the stored crawls into the discovery tables."""
    only = CrawlFilter(
        arguments.sports, arguments.years, arguments.sets, arguments.cards
    )
    site = Site(arguments.origin)
    if arguments.dry_run:
        preview(Traversal(warehouse.read("page_fetches"), only, site)).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
        return 0
    stats = ingest(warehouse, only, site).drop("scope")
    stats.orderBy("start_time", ascending=False).show(MAX_DISPLAY_ROWS, truncate=False)
    return int(arguments.strict and not stats.filter("failed").isEmpty())


def _snapshot(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Count the scraped graded copies into a new snapshot."""
    copies = snapshots.scraped_copies(warehouse.read("grade_rows"))
    print("snapshot", snapshots.add_snapshot(warehouse, copies, arguments.at))


def _update(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Run the scheduled job: crawls, catalog, snapshot and totals. The exit code is 1 if a stage fails."""
    refresh.refresh(warehouse, arguments.at, Site(arguments.origin))


def _totals(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Bring the totals of the graded copies or the cards up to date from their changes, and show the sports'."""
    if arguments.cards:
        totals = tallies.update_hierarchy_totals(warehouse, datetime.now(UTC)).filter(
            "scope = 'category'"
        )
        sports = (
            warehouse.read("categories")
            .selectExpr("id", "name AS sport")
            .join(totals, "id")
            .drop("id", "scope")
        )
    else:
        running_totals.update_totals(warehouse)
        totals = running_totals.read_current_totals(warehouse).filter("scope = 'sport'")
        sports = totals.select("sport", *running_totals.METRIC_COLUMNS)
    sports.orderBy("total_graded", ascending=False).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _months(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Bring the report history's totals by month and grade up to date from its changes, and show the newest."""
    totals = update_report_totals(warehouse)
    totals.orderBy("snapshot_month", "population", ascending=False).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _record(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Add the new audit entries to the JSON log and to the trail, which is stored for searches."""
    audit_lookups.cluster_audit_trail(warehouse)
    record(warehouse, warehouse.read("audit_logs"))


def _trail(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Look up entries of the audit trail by age, level, error code or run, and show the newest."""
    if arguments.runs:
        runs = create_literal_df(warehouse.spark, zip(arguments.runs), "run_id STRING")
        found = audit_lookups.find_entries_by_runs(warehouse, runs)
    elif arguments.hours is not None:
        found = audit_lookups.find_recent_entries(warehouse, arguments.hours)
    elif arguments.level is not None:
        found = audit_lookups.find_entries_by_level(warehouse, arguments.level)
    else:
        found = audit_lookups.find_entries_by_error_code(
            warehouse, arguments.error_code
        )
    shown = found.select("created_at", "id", "level", "status", "run_id", "message")
    shown.orderBy("created_at", "id", ascending=False).show(
        MAX_DISPLAY_ROWS, truncate=60
    )


def _find(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Look up graded copies by certificate, player or time of discovery."""
    if arguments.certificates:
        found = lookups.find_copies_by_certificates(warehouse, arguments.certificates)
    elif arguments.discovered:
        found = lookups.find_copies_discovered_between(warehouse, *arguments.discovered)
    else:
        found = lookups.find_copies_by_player(warehouse, arguments.player)
    found.select(*COPY_KEY, "grade", "discovered_at").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _cards(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Look up cards by certificate or player."""
    if arguments.certificates:
        found = lookups.find_cards_by_certificates(warehouse, arguments.certificates)
    else:
        found = lookups.find_cards_by_player(warehouse, arguments.player)
    found.select("card_uid", "set_id", "player", "cert_number", "is_active").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _delete(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Delete rows of a table, and everything that depends on them."""
    if arguments.key:
        deleted = deletes.delete_discovered(
            warehouse, {arguments.table: [dict(arguments.key)]}
        )
        deleted.groupBy("table_name", "cause").count().show(truncate=False)
    else:
        deletes.delete_cascading(warehouse, {arguments.table: arguments.where}).show(
            truncate=False
        )


def _compact(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Rewrite tables into few files, and list the folders that a retention job may then remove."""
    name = arguments.table
    compacted = (
        {name: lifecycle.compact(warehouse, name)}
        if name
        else lifecycle.compact_tables_if_needed(warehouse)
    )
    logger.info("Compacted: %s", ", ".join(compacted) or "none was due")
    for path in chain(*compacted.values()):
        print(path)


def _cluster(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Store the cards by player and with Bloom filters, so that lookups and small loads skip most of them."""
    lookups.cluster_cards(warehouse)


def _bucket(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Store cards and populations in the same buckets, so that reports don't shuffle populations."""
    bucketed.bucket_by_card(warehouse, arguments.buckets)


def _validate(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Run all data checks; the exit code is 1 if any ends in an error."""
    summary = (validation.validate_stored if arguments.stored else validation.validate)(
        warehouse
    )
    findings = warehouse.read(validation.RESULTS_TABLE).filter("outcome <> 'passed'")
    findings.orderBy("outcome", "kind", "subject").show(summary.checks, truncate=60)
    print(
        f"{summary.passed} passed, {summary.errors} errors, {summary.warnings} warnings"
    )
    return summary.exit_code


def _export(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Export tables as files, and check that they read back unchanged."""
    for done in extracts.export(
        warehouse, arguments.out, arguments.tables, arguments.formats
    ):
        print(f"{done.row_count} rows in {done.path}")


def _mirror(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Keep a table of the database that the environment names equal to a warehouse table, sending only changes."""
    mirror_table(
        warehouse,
        arguments.table,
        Database.from_environment(),
        arguments.target,
        arguments.compare,
    )


def _refresh(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Reload the last year of the population extract, or build it if there is none."""
    feed = warehouse.read("upsert_feed")
    if extracts.has_history_extract(warehouse):
        extracts.refresh_history_extract(warehouse, feed, arguments.today)
    else:
        extracts.build_history_extract(warehouse, feed)


def _sql(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Answer a read-only SQL query."""
    answer = run_query(
        warehouse,
        arguments.statement,
        {name: _parse_json_or_text(text) for name, text in arguments.set},
    )
    for row in [answer.rows.columns, *answer.preview]:
        print(*row, sep="\t")
    print(f"{answer.row_count} rows")


def _run(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    """Run any job by name and show its result."""
    job = discover_jobs()[arguments.job]
    options = {name: _parse_job_option(job, name, text) for name, text in arguments.set}
    accepted = inspect.signature(job).parameters
    if "out" in accepted:
        options["out"] = arguments.out
    if "arrivals" in accepted:
        options["arrivals"] = Arrivals(
            arguments.landing, arguments.max_files, arguments.every
        )
    result = job(warehouse.spark, warehouse.location, **options)
    if arguments.save:
        result.write.options(**FORMATS[arguments.format].write_options).save(
            arguments.save, arguments.format
        )
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardcensus", description="Population analytics for graded trading cards."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that 'run' knows.")
    now = datetime.now(UTC)
    today = _instant(f"{now:%Y-%m-%d}")

    def command(handler: Callable) -> argparse.ArgumentParser:
        own = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
        )
        own.set_defaults(handler=handler, source=None)
        own.add_argument("warehouse", help="the warehouse's folder")
        if handler is not _run:
            own.add_argument(
                "--source",
                help="a read-only folder for the tables that the warehouse doesn't have",
            )
        return own

    for handler in (_setup, _load, _cluster, _months, _record):
        command(handler)

    command(_totals).add_argument(
        "--cards",
        action="store_true",
        help="the totals tables of sports, years and sets",
    )
    command(_validate).add_argument(
        "--stored", action="store_true", help="check the loaded tables, not the feeds"
    )

    migrate = command(_migrate)
    migrate.add_argument(
        "--tables",
        nargs="+",
        choices=WAREHOUSE_TABLES,
        metavar="TABLE",
        help="default: all",
    )
    migrate.add_argument(
        "--at", type=_instant, default=now, help="the value of added time stamps"
    )

    crawl = command(_crawl)
    for level in ("sports", "years", "sets", "cards"):
        crawl.add_argument(
            f"--{level}",
            nargs="+",
            default=(),
            metavar="NAME",
            help=f"follow only these {level}",
        )
    crawl.add_argument(
        "--dry-run",
        action="store_true",
        help="show what would be loaded, and change no table",
    )
    crawl.add_argument(
        "--strict",
        action="store_true",
        help="exit with 1 if a crawl lost a listing page",
    )

    command(_snapshot).add_argument(
        "--at", type=_instant, default=now, help="the snapshot's time"
    )

    update = command(_update)
    update.add_argument(
        "--at",
        type=_instant,
        default=today,
        help="the snapshot's time (default: last midnight, UTC)",
    )
    for reads_pages in (crawl, update):
        reads_pages.add_argument(
            "--origin", default=SITE.origin, help="scheme and host of the crawled site"
        )

    delete = command(_delete)
    delete.add_argument("table", choices=WAREHOUSE_TABLES, metavar="table")
    rows = delete.add_mutually_exclusive_group(required=True)
    rows.add_argument("--where", help="an SQL condition on the table's rows")
    rows.add_argument(
        "--key",
        nargs="+",
        type=_assignment,
        metavar="FIELD=VALUE",
        help="for the discovery tables",
    )

    command(_compact).add_argument(
        "table", nargs="?", help="default: those whose revisions have piled up"
    )
    command(_bucket).add_argument(
        "buckets", type=int, help="enough to keep each at a few gigabytes"
    )

    copies, cards = (
        command(handler).add_mutually_exclusive_group(required=True)
        for handler in (_find, _cards)
    )
    for search in (copies, cards):
        search.add_argument(
            "--certificates",
            nargs="+",
            metavar="NUMBER",
            help="only their digits count",
        )
        search.add_argument("--player", help="the whole name, in any case")
    copies.add_argument(
        "--discovered", nargs=2, type=_instant, metavar=("FROM", "BEFORE")
    )

    trail = command(_trail).add_mutually_exclusive_group(required=True)
    trail.add_argument(
        "--hours", type=float, help="at most this much older than the newest entry"
    )
    trail.add_argument("--level", help="such as ERROR, in any case")
    trail.add_argument("--error-code", help="the error_code in the entry's context")
    trail.add_argument("--runs", nargs="+", metavar="RUN_ID")

    export = command(_export)
    export.add_argument("out", help="the folder to export to")
    export.add_argument("--tables", nargs="+", default=CORE_TABLES, metavar="TABLE")
    export.add_argument("--formats", nargs="+", default=["parquet"], choices=FORMATS)

    mirror = command(_mirror)
    with_ids = [
        name
        for name, spec in WAREHOUSE_TABLES.items()
        if spec.columns.startswith("id ")
    ]
    mirror.add_argument("table", choices=with_ids, metavar="table")
    mirror.add_argument("target", help="the table's name in the database")
    mirror.add_argument(
        "--compare", action="store_true", help="also find what other tools have changed"
    )

    command(_refresh).add_argument("--today", type=_instant, default=today)

    sql = command(_sql)
    sql.add_argument("statement", help="a query, with :name for parameters")

    run = command(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job", help="see 'jobs'")
    run.add_argument(
        "--out",
        help="where the job's tables go; may be the warehouse itself (default: thrown away)",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing it",
    )
    run.add_argument(
        "--format", default="parquet", choices=FORMATS, help="the format for --save"
    )
    run.add_argument("--landing", help="streams: the folder in which files arrive")
    run.add_argument(
        "--max-files", type=int, help="streams: the most files in one batch"
    )
    run.add_argument(
        "--every", help="streams: keep running, with a batch at this interval"
    )
    for takes_values in (sql, run):
        takes_values.add_argument(
            "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
        )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _instant(text: str) -> datetime:
    """An ISO date or time; UTC unless it names an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_json_or_text(text: str) -> object:
    """JSON if it parses as such, so that numbers and lists can be given; else the text itself."""
    try:
        return json.loads(text)
    except ValueError:
        return text


def _parse_job_option(job: Job, name: str, text: str) -> object:
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}")
    if datetime in (parameter.annotation, *get_args(parameter.annotation)):
        return _instant(text)
    if is_dataclass(parameter.annotation):
        try:
            return parameter.annotation(**_parse_json_or_text(text))
        except TypeError:
            raise SystemExit(
                f"{name} takes a JSON object such as {json.dumps(asdict(parameter.default))}"
            ) from None
    return (
        text if parameter.annotation in (str, str | None) else _parse_json_or_text(text)
    )
