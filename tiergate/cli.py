"""CLI entry point. Run with ``python -m tiergate <command>`` or through ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tiergate.errors import GateError, RulesMismatchError
from tiergate.operators.audit import Audit
from tiergate.plans import (
    backfill,
    history,
    landing,
    mart,
    outputs,
    staging,
    upsert,
    versions,
)
from tiergate.plans.database_gate import DatabaseGate
from tiergate.plans.dedupe import DEDUPLICATING_AUDIT
from tiergate.plans.gate import audit_staging
from tiergate.plans.referential import read_referential_audit
from tiergate.plans.replay import replay_quarantine
from tiergate.plans.staging import DEFAULT_SEED_ROWS
from tiergate.reports.changes import tier_changes
from tiergate.reports.dashboard import read_dashboard
from tiergate.reports.verification import control_totals
from tiergate.sales import SALES_AUDIT
from tiergate.session import build_session
from tiergate.sources.database import Database
from tiergate.sources.publication import open_publication, publish, unused_folders
from tiergate.sources.scratch import materialize
from tiergate.sources.tables import (
    read_staging_with_metadata,
    read_checked,
    read_staging,
    read_table,
)
from tiergate.sources.tiers import read_tiers, matches_recorded_audit
from tiergate.stewardship.queries import proposed_corrections
from tiergate.streaming import bursts, gate, health, lifecycle
from tiergate.streaming.completion import track_batch_completion
from tiergate.streaming.corrections import track_correction_matches
from tiergate.streaming.runner import Sink

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans reports profiling stewardship streaming models synthetic".split()
)
FEED_MONITORS = {
    "gate": gate.route_messages,
    "merge": gate.merge_messages,
    "source-health": health.track_source_health,
    "health-windows": health.track_health_windows,
    "status-alerts": health.track_status_alerts,
    "lifecycles": lifecycle.track_lifecycles,
    "reject-bursts": bursts.track_reject_bursts,
}
COMMANDS: list[Callable[..., None]] = []


def _command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a kebab-case subcommand, using its docstring as help text."""
    COMMANDS.append(function)
    return function


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tiergate.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@_command
def seed(
    spark: SparkSession, destination: str, rows: int = DEFAULT_SEED_ROWS, seed: int = 0
) -> None:
    """Seed a staging table with synthetic, deliberately dirty sales data."""
    _print_report(staging.seed_staging(spark, destination, rows, seed))


@_command
def stage(spark: SparkSession, source: str, destination: str) -> None:
    """Overwrite a staging table with data from a Parquet source."""
    _print_report(staging.refresh_staging(spark.read.parquet(source), destination))


@_command
def audit(
    spark: SparkSession,
    source: str,
    destination: str,
    run_time: datetime | None = None,
    no_row_numbers: bool = False,
    least_health: int = 0,
) -> None:
    """Audit staging and overwrite the clean and quarantine tables."""
    _print_report(
        audit_staging(
            spark, source, destination, run_time, not no_row_numbers, least_health
        )
    )


@_command
def audit_database(
    spark: SparkSession,
    source: str | None = None,
    run_time: datetime | None = None,
    identity_columns: bool = False,
    limit_texts: bool = False,
) -> None:
    """Run the gate in the database at TIERGATE_JDBC_URL, first staging a source if one is given."""
    database_gate = DatabaseGate(
        spark,
        _get_database_from_env(),
        identity_columns=identity_columns,
        limit_texts=limit_texts,
    )
    if source:
        database_gate.stage(read_staging(spark, source))
    _print_report(database_gate.run(run_time))


@_command
def report_database(spark: SparkSession, output: str) -> None:
    """Generate the reports, dashboard and CSV exports directly from the database."""
    _show(control_totals(DatabaseGate(spark, _get_database_from_env()).report(output)))


@_command
def snapshot_database(spark: SparkSession, destination: str) -> None:
    """Snapshot staging and both tiers from the database for reports, the dashboard and exports."""
    _show(
        DatabaseGate(spark, _get_database_from_env()).snapshot(destination).row_counts()
    )


@_command
def reports(
    spark: SparkSession, published: str, output: str, source: str | None = None
) -> None:
    """Write the fifteen standard reports for a published audit."""
    _show(outputs.write_report_pack(spark, published, output, source).row_counts())


@_command
def dashboard(spark: SparkSession, published: str, output: str | None = None) -> None:
    """Show the health metrics and chart data, and publish them if an output is given."""
    if output:
        panels = outputs.refresh_dashboard(spark, published, output)
    else:
        panels = read_dashboard(spark, published)
    for panel in vars(panels).values():
        _show(panel)


@_command
def export(spark: SparkSession, published: str, output: str) -> None:
    """Export both tiers as CSV."""
    outputs.export_tiers(spark, published, output)


@_command
def verify(spark: SparkSession, published: str, version: int | None = None) -> None:
    """Validate published tiers against their staging data and the rules; fail on a mismatch."""
    checks_df = materialize(outputs.verify_publication(spark, published, version))
    _show(checks_df)
    if not checks_df.filter("NOT passed").isEmpty():
        raise GateError(f"the tiers at {published} did not pass every check")


@_command
def sql(
    spark: SparkSession, published: str, statement: str, output: str | None = None
) -> None:
    """Run Spark SQL against an audit's raw_sales, clean_sales and quarantine_sales views."""
    outputs.create_views(spark, published)
    _publish_and_show(spark.sql(statement), "result", output)


@_command
def ingest(
    spark: SparkSession, drop_folder: str, destination: str, audit: bool = False
) -> None:
    """Ingest new CSV files from a drop folder."""
    load_fn = landing.gate_files if audit else landing.ingest_files
    _show(
        load_fn(
            landing.pending_lines(spark, drop_folder, destination), destination
        ).row_counts()
    )


@_command
def merge(
    spark: SparkSession,
    feed: str,
    published: str,
    loads: int = 1,
    data_dir: str | None = None,
) -> None:
    """Upsert sales into published tiers, using the rules the tiers were built with."""
    messages_df = read_checked(spark, feed, "sales_feed")
    rules = _resolve_audit(spark, published, data_dir)
    merged_sales = upsert.merge_backlog(messages_df, published, loads, audit=rules)
    print(json.dumps({"merged_sales": merged_sales}))


@_command
def propose(spark: SparkSession, published: str, data_dir: str, output: str) -> None:
    """Propose corrections to rejected sales from master data and write them out for replay."""
    quarantine_df = read_tiers(spark, published).quarantine
    proposed_corrections(spark, data_dir, quarantine_df, datetime.now()).write.parquet(
        output
    )
    _show(spark.read.parquet(output).groupBy("steward_note").count())


@_command
def replay(
    spark: SparkSession, corrections: str, published: str, data_dir: str | None = None
) -> None:
    """Apply corrections to the quarantine and release the sales that now pass the tiers' rules."""
    corrections_df = read_checked(spark, corrections, "sales_corrections")
    outcomes_df = replay_quarantine(
        corrections_df, published, _resolve_audit(spark, published, data_dir)
    )
    _show(outcomes_df.groupBy("outcome").count())


@_command
def load_mart(
    spark: SparkSession, published: str, data_dir: str, destination: str
) -> None:
    """Load clean sales from published tiers into a star schema for BI tools."""
    master_dfs = (
        read_table(spark, data_dir, name)
        for name in ("product_catalog", "customer_accounts")
    )
    _show(
        mart.load_sales_mart(
            read_tiers(spark, published), *master_dfs, destination
        ).row_counts()
    )


@_command
def load_versions(spark: SparkSession, feed: str, destination: str) -> None:
    """Merge feed messages into each sale's version history."""
    _show(
        versions.load_versions(
            read_checked(spark, feed, "sales_feed"), destination
        ).row_counts()
    )


@_command
def as_of(
    spark: SparkSession, published: str, time: datetime, output: str | None = None
) -> None:
    """Show each sale's values and tier as of a point in time, using the version history."""
    _publish_and_show(
        versions.versions_as_of(open_publication(spark, published), time),
        "sales",
        output,
    )


@_command
def audit_by_month(spark: SparkSession, source: str, destination: str) -> None:
    """Audit staging and publish tiers partitioned by sale month."""
    sales_df, metadata = read_staging_with_metadata(spark, source)
    publication = backfill.publish_by_month(sales_df, destination, notes=metadata)
    _show(backfill.monthly_row_counts(publication).orderBy("sale_month"))


@_command
def add_late_sales(
    spark: SparkSession, feed: str, published: str, closed_at: datetime
) -> None:
    """Backfill late-arriving sales from the feed into tiers partitioned by month."""
    messages_df = read_checked(spark, feed, "sales_feed")
    counts_df = backfill.monthly_row_counts(
        backfill.backfill_late_sales(messages_df, published, closed_at)
    )
    _show(counts_df.orderBy("sale_month"))


@_command
def log_runs(
    spark: SparkSession, feed: str, destination: str, through: date | None = None
) -> None:
    """Append feed dates that have not been logged yet to the permanent run log."""
    publication = history.log_daily_runs(
        read_checked(spark, feed, "sales_feed"), destination, through
    )
    _show(publication.read(history.RUN_LOG).orderBy("run_date", ascending=False))


@_command
def follow(
    spark: SparkSession,
    job: str,
    feed: str,
    destination: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Run the gate, the merge or a monitor as a streaming query over the feed."""
    FEED_MONITORS[job](
        spark, feed, Sink(destination, progress, interval)
    ).awaitTermination()


@_command
def follow_corrections(
    spark: SparkSession,
    feed: str,
    corrections: str,
    destination: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Match rejected messages to corrections in a streaming query."""
    sink = Sink(destination, progress, interval)
    track_correction_matches(spark, feed, corrections, sink).awaitTermination()


@_command
def follow_batches(
    spark: SparkSession,
    feed: str,
    batches: str,
    destination: str,
    progress: str,
    interval: str | None = None,
) -> None:
    """Track which declared batches have fully arrived."""
    batches_df = read_checked(spark, batches, "load_batches")
    sink = Sink(destination, progress, interval)
    track_batch_completion(spark, feed, batches_df, sink).awaitTermination()


@_command
def show(
    spark: SparkSession,
    published: str,
    table: str | None = None,
    version: int | None = None,
) -> None:
    """Show row counts for the published tables, or preview a single table."""
    publication = open_publication(spark, published, version)
    _show(publication.read(table) if table else publication.row_counts())


@_command
def locate(
    spark: SparkSession, published: str, table: str, version: int | None = None
) -> None:
    """List a published table's Parquet folders so other tools can read them."""
    for folder in open_publication(spark, published, version).paths(table):
        print(folder)


@_command
def changes(
    spark: SparkSession, published: str, since: int, output: str | None = None
) -> None:
    """List the sales added to or removed from the tiers since an earlier version."""
    publications = (
        open_publication(spark, published, version) for version in (since, None)
    )
    _publish_and_show(tier_changes(*publications), "tier_changes", output)


@_command
def unused(spark: SparkSession, published: str, keep: int = 2) -> None:
    """List the data folders referenced only by older versions. Nothing is deleted."""
    for folder in unused_folders(spark, published, keep):
        print(folder)


@_command
def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    destination: str | None = None,
) -> None:
    """Run a built-in query. Any tables it writes are retained only if a destination is given."""
    query_fn = discover_queries()[name]
    if destination:
        if "destination" not in inspect.signature(query_fn).parameters:
            raise GateError(f"{name} writes no tables; store its result with --output")
        query_fn = partial(query_fn, destination=destination)
    _publish_and_show(query_fn(spark, data_dir), name, output)


# Each command parameter maps to the CLI option of the same name.
OPTIONS = {
    "source": {"help": "staged sales: Parquet data or a published staging table"},
    "destination": {"help": "folder to publish to"},
    "published": {"help": "folder that an earlier command published to"},
    "output": {"help": "folder for the results"},
    "feed": {"help": "Parquet data of feed messages"},
    "corrections": {"help": "Parquet data of corrections"},
    "batches": {"help": "Parquet data of batch declarations"},
    "drop_folder": {"help": "folder of CSV files"},
    "data_dir": {"help": "folder that holds the input tables as <name>.parquet"},
    "progress": {"help": "folder in which the stream records how far it has come"},
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "job": {"choices": FEED_MONITORS},
    "rows": {"type": int, "help": "how many sales (default %(default)s)"},
    "seed": {"type": int, "help": "the same seed gives the same sales"},
    "loads": {"type": int, "help": "commit the feed in this many steps"},
    "least_health": {
        "type": int,
        "help": "publish only if this percentage of the rows is clean",
    },
    "keep": {
        "type": int,
        "help": "how many versions must stay readable (default %(default)s)",
    },
    "version": {"type": int, "help": "an earlier version in place of the newest"},
    "since": {"type": int, "help": "the version to compare the newest with"},
    "statement": {"help": "a query in Spark SQL"},
    "table": {"help": "name of a table"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "processing time to record (default now)",
    },
    "closed_at": {
        "type": datetime.fromisoformat,
        "help": "sales before this time count as late",
    },
    "time": {"type": datetime.fromisoformat, "help": "the moment to look back to"},
    "through": {"type": date.fromisoformat, "help": "the last day that is finished"},
    "no_row_numbers": {
        "action": "store_true",
        "help": "scan staging once in place of twice",
    },
    "identity_columns": {
        "action": "store_true",
        "help": "the database numbers the tiers' rows",
    },
    "limit_texts": {
        "action": "store_true",
        "help": "declare and enforce the lengths of texts",
    },
    "audit": {
        "action": "store_true",
        "help": "go straight to the tiers instead of staging",
    },
}


def build_parser() -> argparse.ArgumentParser:
    names = sorted(discover_queries())
    options = OPTIONS | {
        "name": {"choices": names, "metavar": "NAME", "help": ", ".join(names)}
    }
    parser = argparse.ArgumentParser(
        prog="tiergate", description="A data-quality gate for sales."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **options[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, returning 0 on success or 1 on ``GateError``. Other exceptions propagate."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiergate").setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **args)
    except GateError as error:
        log.error("%s failed: %s", _to_kebab_case(command.__name__), error)
        return 1
    return 0


def _resolve_audit(spark: SparkSession, published: str, data_dir: str | None) -> Audit:
    """Return the built-in audit used for the tiers. The referential audit requires master data."""
    publication = open_publication(spark, published)
    candidates = [SALES_AUDIT, DEDUPLICATING_AUDIT]
    if data_dir:
        candidates.append(read_referential_audit(spark, data_dir))
    for candidate in candidates:
        if matches_recorded_audit(publication, candidate):
            return candidate
    raise RulesMismatchError(
        f"the tiers at {published} were made with further rules: name the master data with "
        "--data-dir, or pass your own rules from Python"
    )


def _get_database_from_env() -> Database:
    if database := Database.from_environment():
        return database
    raise GateError(
        "set TIERGATE_JDBC_URL, and TIERGATE_JDBC_USER and _PASSWORD if needed"
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _print_report(report: object) -> None:
    print(json.dumps(asdict(report)))


def _publish_and_show(rows: DataFrame, name: str, output: str | None) -> None:
    _show(
        publish(rows.sparkSession, output, {name: rows}).read(name) if output else rows
    )


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=60)
