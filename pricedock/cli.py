"""Fetch, load, stream and review month-end price files."""

import argparse
import inspect
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricedock import queries
from pricedock.layout import REPORTING_NAMES, STAGES
from pricedock.models import actions, marks
from pricedock.models.holdout import Scored
from pricedock.operators.downloads import DOWNLOAD_URL_FIELD
from pricedock.plans import history
from pricedock.plans.changes import CHANGE_FEED, compute_price_changes
from pricedock.plans.fetching import Fetcher
from pricedock.plans.loader import Loader, RunFailed
from pricedock.plans.originals import (
    snapshot_originals,
    read_original_rows,
    seed_target_tables,
)
from pricedock.plans.stages import get_run_faults
from pricedock.plans.uploads import load_uploads
from pricedock.reports import quality, review
from pricedock.session import build_session
from pricedock.sinks.views import publish_views
from pricedock.sinks.warehouse import TARGETS, Warehouse
from pricedock.sources.folders import land_folder
from pricedock.sources.landing import (
    CONTENT_TABLES,
    Landing,
    create_run_df,
    read_landed,
    stream_landed,
)
from pricedock.sources.store import Store
from pricedock.streaming.readiness import track_readiness
from pricedock.streaming.runs import start_landing_stream, start_runs_stream
from pricedock.streaming.staging import stage_csv_lines, stage_workbooks
from pricedock.streaming.volume import count_landings

log = logging.getLogger(__name__)

CLIENT_SECRET_ENV_VAR = "PRICEDOCK_CLIENT_SECRET"

# Reports on the target tables. Each report's parameter names identify its input tables.
REPORTS = {
    report.__name__: report
    for report in (
        quality.typed_prices,
        quality.price_column_profile,
        quality.identifier_checks,
        quality.security_identity_groups,
        quality.lookup_gaps,
        quality.trader_code_lists,
        quality.trader_code_pages,
        review.prices_for_review,
        review.mark_deviations_by_trader,
        review.top_mark_deviations,
        review.approx_deviation_quantiles,
        review.marks_by_round,
        actions.predict_review_action,
        marks.estimate_missing_marks,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a run specified with ``--manifest`` fails."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.run is _load and options.manifest is not None and options.run_id is None:
        parser.error("--manifest needs --run-id")
    if options.run is _fetch or getattr(options, "store_url", None):
        if not (options.store_url and options.token_url and options.client_id):
            parser.error("fetching needs --store-url, --token-url and --client-id")
        if CLIENT_SECRET_ENV_VAR not in os.environ:
            parser.error(f"set {CLIENT_SECRET_ENV_VAR} to the client secret")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricedock").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except RunFailed as exc:
        log.error("%s", exc)
        return 1
    return 0


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch the files listed in manifests from the document store into the landing area."""
    outcomes = _fetcher(options).fetch(_read_runs(spark, options))
    outcomes.groupBy("kind", "outcome").count().show(truncate=False)


def _land(spark: SparkSession, options: Namespace) -> None:
    """Ingest a folder of CSV files and sheet payloads into the landing area; print rejects."""
    for rejected_file in land_folder(
        spark, options.folder, options.landing
    ).toLocalIterator():
        print(json.dumps(rejected_file.asDict()))


def _seed(spark: SparkSession, options: Namespace) -> None:
    """Seed from existing tables: snapshot them for rollback and initialize the history tables."""
    warehouse = _create_warehouse(spark, options)
    if options.copy_from:
        source = Warehouse(
            spark, options.schema, existing=_get_reporting_tables(options.copy_from)
        )
        seed_target_tables(
            warehouse, {name: source.target(name).read() for name in TARGETS}
        )
    snapshot_originals(warehouse)
    history.initialize_histories(warehouse, read_original_rows(warehouse, "prices"))
    print(json.dumps(warehouse.totals()))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load one run from its manifest, or all pending runs. Fetch first if a store is configured."""
    loader = _create_loader(spark, options)
    if options.manifest is None:
        totals = loader.load(loader.landing.load_runs)
    else:
        totals = loader.load_manifest(
            options.manifest, options.run_id, options.triggered_at
        )
    print(json.dumps(totals))


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Permanently roll back runs, restoring the rows they replaced."""
    loader = Loader(_create_landing(spark, options), _create_warehouse(spark, options))
    runs = spark.createDataFrame(list(zip(options.run_ids)), "run_id bigint")
    print(json.dumps(loader.withdraw(runs)))


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Complete interrupted merge commits and print the names of the recovered tables."""
    warehouse = _create_warehouse(spark, options)
    for table in (warehouse.prices, warehouse.table(history.MONTH_END_HISTORY)):
        if table.recover():
            print(table.name)


def _changes(spark: SparkSession, options: Namespace) -> None:
    """Write the rows inserted or deleted by each load to the price_changes table."""
    warehouse = _create_warehouse(spark, options)
    changes = compute_price_changes(
        _create_landing(spark, options), read_original_rows(warehouse, "prices")
    )
    warehouse.table(CHANGE_FEED).refresh(changes)


def _uploads(spark: SparkSession, options: Namespace) -> None:
    """Load manually uploaded CSV files and quarantine unreadable ones."""
    warehouse = _create_warehouse(spark, options)
    load_uploads(Landing.at(spark, options.landing), warehouse)
    print(json.dumps(warehouse.totals(["prices"])))


def _correct(spark: SparkSession, options: Namespace) -> None:
    """Upsert price files as corrections, replacing only the securities they contain."""
    warehouse = _create_warehouse(spark, options)
    landing = _create_landing(spark, options)
    runs = _read_runs(spark, options)
    if options.manifest is not None and (
        faults := get_run_faults(landing, runs).collect()
    ):
        raise RunFailed(faults)
    history.upsert_by_code(warehouse.prices, landing, runs)
    print(json.dumps(warehouse.totals(["prices"])))


def _history(spark: SparkSession, options: Namespace) -> None:
    """Update the price archive, month-end history and trader history."""
    history.update_histories(
        _create_landing(spark, options), _create_warehouse(spark, options)
    )


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    warehouse = _create_warehouse(spark, options)
    trigger_interval = options.every
    read_stream = partial(
        stream_landed, spark, options.landing, files_per_batch=options.files_per_batch
    )
    match options.job:
        case "runs" if options.store_url:
            query = start_runs_stream(
                read_stream("load_runs"),
                _create_loader(spark, options),
                trigger_interval,
            )
        case "runs":
            content_streams = map(read_stream, CONTENT_TABLES)
            loader = _create_loader(spark, options)
            query = start_landing_stream(
                read_stream("load_runs"), content_streams, loader, trigger_interval
            )
        case "csv-lines":
            query = stage_csv_lines(
                read_stream("csv_lines"), warehouse, trigger_interval
            )
        case "workbooks":
            query = stage_workbooks(
                read_stream("sheet_ranges"), warehouse, trigger_interval
            )
        case "readiness":
            streams = map(read_stream, ["load_runs", "sheet_ranges", "csv_lines"])
            query = track_readiness(*streams, warehouse, trigger_interval)
        case _:
            query = count_landings(
                read_stream("csv_lines"), warehouse, trigger_interval
            )
    query.awaitTermination()


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show which target tables exist, their row counts and the action their next write requires."""
    _create_warehouse(spark, options).status().show()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Create the risk reporting views over the target tables."""
    print(*publish_views(_create_warehouse(spark, options)), sep="\n")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a review or data quality report on the warehouse tables."""
    warehouse = _create_warehouse(spark, options)
    report = REPORTS[options.name]
    input_tables = TARGETS.keys() & inspect.signature(report).parameters.keys()
    result = report(**{name: warehouse.target(name).read() for name in input_tables})
    _deliver(result.rows if isinstance(result, Scored) else result, options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query or dry-run load on a directory of tables without modifying it."""
    _deliver(queries.discover_queries()[options.name](spark, options.landing), options)


def _create_landing(spark: SparkSession, options: Namespace) -> Landing:
    return Landing.at(spark, options.landing, options.join_lines)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    existing_tables = (
        _get_reporting_tables(options.tables_in) if options.tables_in else {}
    )
    existing_tables |= dict(options.table)
    return Warehouse(
        spark, options.schema, options.location, options.format, existing_tables
    )


def _get_reporting_tables(schema: str) -> dict[str, str]:
    return {target: f"{schema}.{name}" for target, (name, _) in REPORTING_NAMES.items()}


def _create_loader(spark: SparkSession, options: Namespace) -> Loader:
    fetcher = _fetcher(options) if options.store_url else None
    return Loader(
        _create_landing(spark, options),
        _create_warehouse(spark, options),
        options.stages,
        fetcher,
    )


def _fetcher(options: Namespace) -> Fetcher:
    store = Store(
        base_url=options.store_url,
        token_url=options.token_url,
        client_id=options.client_id,
        client_secret=os.environ[CLIENT_SECRET_ENV_VAR],
        scope=options.scope,
        tasks=options.tasks,
    )
    return Fetcher(store, options.landing, options.link_member)


def _read_runs(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.manifest is None:
        return read_landed(spark, options.landing, "load_runs")
    return create_run_df(spark, options.manifest, run_id=0)


def _deliver(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _parser() -> argparse.ArgumentParser:
    landing, lines, manifest, stages, warehouse, store, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    landing.add_argument(
        "--landing", required=True, help="folder of the landed Parquet tables"
    )
    lines.add_argument(
        "--join-lines", action="store_true", help="let quoted cells span lines"
    )
    manifest.add_argument(
        "--manifest", help='JSON array of "name->item id" (default: all runs)'
    )
    stages.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    warehouse.add_argument(
        "--schema", default="pricing", help="schema of the target tables"
    )
    warehouse.add_argument(
        "--location", help="its folder (default: in Spark's warehouse folder)"
    )
    warehouse.add_argument("--format", choices=["parquet", "orc"], default="parquet")
    warehouse.add_argument(
        "--tables-in", metavar="SCHEMA", help="load its reporting tables"
    )
    warehouse.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("TARGET", "NAME"),
        help="use an existing table of any name as a target",
    )
    store.add_argument("--store-url", help="address that item paths are added to")
    store.add_argument("--token-url", help="OAuth token endpoint")
    store.add_argument("--client-id", help=f"its secret is in {CLIENT_SECRET_ENV_VAR}")
    store.add_argument("--scope", default="", help="OAuth scope to ask for")
    store.add_argument(
        "--tasks", type=int, default=Store.tasks, help="tasks that ask at once"
    )
    store.add_argument(
        "--link-member",
        default=DOWNLOAD_URL_FIELD,
        help="where descriptors hold the link",
    )
    output.add_argument(
        "--output", help="new folder for the whole result (default: a preview)"
    )

    parser = argparse.ArgumentParser(prog="pricedock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("fetch", _fetch, landing, manifest, store)

    seed_parser = add_command("seed", _seed, warehouse)
    seed_parser.add_argument(
        "--copy-from", metavar="SCHEMA", help="first copy its reporting tables"
    )

    land_parser = add_command("land", _land, landing)
    land_parser.add_argument(
        "folder", help="holds <item id>.csv and <item id>@<sheet name>.json"
    )

    load_parser = add_command(
        "load", _load, landing, lines, warehouse, manifest, stages, store
    )
    load_parser.add_argument(
        "--run-id", type=int, help="the manifest's run; give it again to retry"
    )
    load_parser.add_argument(
        "--triggered-at", type=datetime.fromisoformat, help="ISO time (default: now)"
    )

    withdraw_parser = add_command("withdraw", _withdraw, landing, lines, warehouse)
    withdraw_parser.add_argument("run_ids", type=int, nargs="+", metavar="run_id")

    add_command("recover", _recover, warehouse)
    add_command("changes", _changes, landing, lines, warehouse)
    add_command("uploads", _uploads, landing, warehouse)
    add_command("correct", _correct, landing, lines, warehouse, manifest)
    add_command("history", _history, landing, lines, warehouse)

    follow_parser = add_command(
        "follow", _follow, landing, lines, warehouse, stages, store
    )
    follow_parser.add_argument(
        "job", choices=["runs", "csv-lines", "workbooks", "readiness", "volume"]
    )
    follow_parser.add_argument(
        "--every", help='polling interval such as "1 minute" (default: drain once)'
    )
    follow_parser.add_argument(
        "--files-per-batch", type=int, help="most landed files in one micro-batch"
    )

    add_command("status", _status, warehouse)
    add_command("publish", _publish, warehouse)

    report_parser = add_command("report", _report, warehouse, output)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
    )
    query_parser = add_command("query", _query, landing, output)
    query_parser.add_argument(
        "name",
        choices=queries.discover_queries(),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser
