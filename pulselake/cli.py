"""Command-line interface with one subcommand per job. Run with `spark-submit` or `python -m pulselake`."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.models.marts import MARTS, Mart
from pulselake.operators.incremental import MarkPolicy
from pulselake.plans import (
    canonical,
    documents,
    fetch,
    maintenance,
    marts,
    refresh,
    wearable,
)
from pulselake.plans.catalog import CatalogWarehouse
from pulselake.plans.identity import IdentityClash, import_identities
from pulselake.plans.load import load_feed
from pulselake.session import build_session
from pulselake.sources.documents import Decoder, scan_uploads, text_layer
from pulselake.sources.fhir import OBSERVATIONS, PATIENTS
from pulselake.sources.landing import Landing
from pulselake.sources.paging import PageSource, live_source
from pulselake.sources.pdf import pdf_decoder
from pulselake.sources.wearable import RESOURCES, get_resources_by_name
from pulselake.storage.warehouse import Warehouse

Arguments = argparse.Namespace


def bootstrap(arguments: Arguments) -> None:
    """Create any missing tables."""
    maintenance.bootstrap(_warehouse(arguments))


def ingest(arguments: Arguments) -> None:
    """Load landed API pages into the raw wearable tables."""
    report = wearable.ingest_pages(
        _warehouse(arguments),
        _build_landing(arguments).table("api_pages"),
        arguments.resources,
        arguments.since,
        arguments.until,
        arguments.daily_refresh,
        body_per_account=arguments.body_per_account,
    )
    _print_rows(report)


def backfill(arguments: Arguments) -> None:
    """Backfill the given landed batches with their daily refreshes, even if completed. Order does not matter."""
    warehouse = _warehouse(arguments)
    pages = _build_landing(arguments).table("api_pages")
    _print_rows(
        wearable.ingest_pages(
            warehouse,
            pages,
            arguments.resources,
            daily_refresh=True,
            batches=arguments.batches,
        )
    )


def fetch_ingest(arguments: Arguments) -> None:
    """Fetch account data from the API using a page function, load it, and list failed fetches."""
    options = {
        name: getattr(arguments, name)
        for name in ("since", "until", "daily_refresh", "run_time")
    }
    run = fetch.fetch_and_load(
        _warehouse(arguments),
        _build_live_source(arguments),
        arguments.resources,
        **options,
    )
    _print_rows(run.resources)
    if arguments.daily_refresh:
        _print_rows(
            run.deleted.groupBy("resource").agg(
                F.sum("rows_deleted").alias("rows_deleted")
            )
        )
    _print_rows(run.failed_fetches)


def ingest_lab_feeds(arguments: Arguments) -> None:
    """Load landed patient entries and coded observations into the raw lab tables."""
    landing = _build_landing(arguments)
    feed = landing.feed(PATIENTS).unionByName(landing.feed(OBSERVATIONS))
    _print_rows(load_feed(_warehouse(arguments), feed, [PATIENTS, OBSERVATIONS]))


def ingest_reports(arguments: Arguments) -> None:
    """Ingest lab reports from a path, parse the queued reports, and print each file's outcome."""
    warehouse = _warehouse(arguments)
    run = documents.ingest_documents(
        warehouse, arguments.path, limit=arguments.limit, **_report_options(arguments)
    )
    _print_rows(run.files.select("filename", "outcome", "result_lines", "error"))
    print(run)


def show_queue(arguments: Arguments) -> None:
    """List the reports queued for parsing, with the error from their last attempt."""
    _print_rows(
        documents.read_queued_documents(_warehouse(arguments)).select(
            "sha256", "filename", "attempts", "error"
        )
    )


def queue_again(arguments: Arguments) -> None:
    """Requeue parsed reports so that the next run replaces their results."""
    digests = arguments.sha256 and build_session().range(1).select(
        F.explode(F.lit(arguments.sha256)).alias("sha256")
    )
    documents.queue_again(_warehouse(arguments), digests)


def parse_reports(arguments: Arguments) -> None:
    """Parse the lab reports at a path without storing anything (dry run)."""
    uploads = scan_uploads(build_session(), arguments.path, arguments.patient_id)
    result = documents.dry_run(uploads, _get_decoder(arguments))
    _print_rows(result.totals)
    _print_rows(result.failures)


def import_known_identities(arguments: Arguments) -> None:
    """Import a legacy system's identity table from the landing zone."""
    import_identities(
        _warehouse(arguments), _build_landing(arguments).table("known_identities")
    )


def load_canonical(arguments: Arguments) -> None:
    """Load landed API pages and observations into the canonical tables."""
    landing = _build_landing(arguments)
    canonical.load_canonical_tables(
        _warehouse(arguments), canonical.build_mixed_feed(landing)
    )


def update_marts(arguments: Arguments) -> None:
    """Update the marts from the raw tables."""
    policy = MarkPolicy(
        "user_id" if arguments.per_user else None,
        timedelta(days=arguments.lookback_days),
    )
    marts.update_marts(
        _warehouse(arguments),
        arguments.run_time,
        _select_marts(arguments),
        policy,
        arguments.rebuild,
    )


def check(arguments: Arguments) -> None:
    """Run data quality checks on the marts."""
    print(
        len(marts.check_marts(_warehouse(arguments), _select_marts(arguments))),
        "checks passed",
    )


def full_refresh(arguments: Arguments) -> None:
    """Load all data, then update and validate the marts."""
    _run_end_to_end(
        refresh.full_refresh, _build_landing(arguments).table("api_pages"), arguments
    )


def daily_update(arguments: Arguments) -> None:
    """Replace the previous day from each pending batch, ingest new reports, then update and validate the marts."""
    _run_end_to_end(
        refresh.daily_update, _build_landing(arguments).table("api_pages"), arguments
    )


def fetch_update(arguments: Arguments) -> None:
    """Run the daily update directly from the API and list failed fetches."""
    try:
        _run_end_to_end(
            refresh.full_refresh if arguments.full else refresh.daily_update,
            _build_live_source(arguments),
            arguments,
        )
    finally:
        _print_rows(fetch.failed_fetches(_warehouse(arguments), arguments.batch_no))


def delete_window(arguments: Arguments) -> None:
    """Delete the activity records that start in a time window."""
    print(
        maintenance.delete_window(_warehouse(arguments), arguments.start, arguments.end)
    )


def reset(arguments: Arguments) -> None:
    """Truncate the raw activity tables."""
    maintenance.reset_wearable_tables(_warehouse(arguments), arguments.including_users)


def publish(arguments: Arguments) -> None:
    """Register each table's current snapshot in the Spark catalog. Jobs run with --catalog keep them in sync."""
    CatalogWarehouse(
        build_session(), arguments.warehouse, arguments.catalog or ""
    ).publish()


def unused_folders(arguments: Arguments) -> None:
    """List superseded partition directories, which are safe to delete once no running job reads them."""
    print(*maintenance.unused_folders(_warehouse(arguments)), sep="\n")


def _run_end_to_end(
    run: Callable, pages: DataFrame | PageSource, arguments: Arguments
) -> None:
    report = run(
        _warehouse(arguments),
        pages,
        arguments.labs,
        arguments.run_time,
        **_report_options(arguments),
    )
    print(len(report), "checks passed")


def _report_options(arguments: Arguments) -> dict:
    options = {
        name: getattr(arguments, name)
        for name in ("patient_id", "dated", "max_attempts")
    }
    return {**options, "decoder": _get_decoder(arguments)}


def _warehouse(arguments: Arguments) -> Warehouse:
    if arguments.catalog is None:
        return Warehouse(build_session(), arguments.warehouse)
    return CatalogWarehouse(build_session(), arguments.warehouse, arguments.catalog)


def _build_landing(arguments: Arguments) -> Landing:
    return Landing(
        build_session(), arguments.landing, getattr(arguments, "batch", None)
    )


def _build_live_source(arguments: Arguments) -> PageSource:
    resource_names = [
        resource.name for resource in get_resources_by_name(arguments.resources)
    ]
    accounts = (
        build_session().read.parquet(arguments.accounts).select("account_id").distinct()
    )
    requests = accounts.withColumn("resource", F.explode(F.lit(resource_names)))
    if arguments.retry is not None:
        requests = requests.join(
            fetch.failed_fetches(_warehouse(arguments), arguments.retry),
            requests.columns,
            "semi",
        )
    return live_source(
        requests, pkgutil.resolve_name(arguments.page_function), arguments.batch_no
    )


def _get_decoder(arguments: Arguments) -> Decoder:
    return pdf_decoder() if arguments.pdf else text_layer


def _select_marts(arguments: Arguments) -> list[Mart]:
    return [
        mart for mart in MARTS if not arguments.select or mart.name in arguments.select
    ]


def _print_rows(rows: DataFrame) -> None:
    """Print all rows as tab-separated values, holding only one partition on the driver at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*["" if value is None else value for value in row], sep="\t")


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "warehouse": {"help": "root folder of the tables"},
    "landing": {"help": "folder of the landed tables"},
    "path": {"help": "a report, or a folder of them"},
    "accounts": {"help": "Parquet table with the account_id of each account to fetch"},
    "page_function": {
        "help": "module:function that makes one request; the executors must be able to import it"
    },
    "batch_no": {
        "type": int,
        "help": "the number of this load; a later load has a greater one",
    },
    "batches": {"type": int, "nargs": "+", "help": "the numbers of the landed loads"},
    "start": {"type": _instant, "help": "start of the window, included"},
    "end": {"type": _instant, "help": "end of the window, excluded"},
    "--catalog": {
        "nargs": "?",
        "const": "",
        "metavar": "PREFIX",
        "help": "keep the tables in Spark's catalog",
    },
    "--batch": {"type": int, "help": "read only the landed rows of this load"},
    "--resources": {
        "nargs": "+",
        "choices": [resource.name for resource in RESOURCES],
        "help": "default: all",
    },
    "--since": {
        "type": _instant,
        "help": "load only records that start at or after this time",
    },
    "--until": {
        "type": _instant,
        "help": "load only records that start before this time",
    },
    "--daily-refresh": {
        "action": "store_true",
        "help": "replace the previous UTC day; overrides the window",
    },
    "--retry": {
        "type": int,
        "metavar": "BATCH_NO",
        "help": "make only the fetches that failed in this earlier load",
    },
    "--full": {
        "action": "store_true",
        "help": "fetch the whole history instead of replacing the previous day",
    },
    "--body-per-account": {
        "action": "store_true",
        "help": "keep one body measurement per account",
    },
    "--labs": {"help": "a lab report, or a folder of them"},
    "--patient-id": {"help": "whom the reports belong to; default: self"},
    "--pdf": {
        "action": "store_true",
        "help": "decode with pdfplumber instead of reading UTF-8 text",
    },
    "--limit": {
        "type": int,
        "help": "parse only this many of the oldest queued reports",
    },
    "--max-attempts": {
        "type": int,
        "help": "do not try a report again that has failed this often",
    },
    "--sha256": {"nargs": "+", "help": "digests of the reports; default: all"},
    "--dated": {
        "action": "store_true",
        "help": "give results the report's time, and their name as a code",
    },
    "--select": {
        "nargs": "+",
        "choices": [mart.name for mart in MARTS],
        "help": "default: all",
    },
    "--run-time": {"type": _instant, "help": "the run's clock; default: now"},
    "--per-user": {"action": "store_true", "help": "keep one high-water mark per user"},
    "--lookback-days": {
        "type": float,
        "default": 0,
        "help": "lower the high-water mark by this much",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "replace the marts instead of merging into them",
    },
    "--including-users": {
        "action": "store_true",
        "help": "empty profiles and body measurements too",
    },
}

_REPORT_OPTIONS = "--patient-id --pdf --dated --max-attempts"
_SERVICE = "accounts page_function batch_no --resources --retry"
_COMMANDS = {
    bootstrap: "warehouse",
    ingest: "warehouse landing --batch --resources --since --until --daily-refresh --body-per-account",
    backfill: "warehouse landing batches --resources",
    fetch_ingest: f"warehouse {_SERVICE} --since --until --daily-refresh --run-time",
    ingest_lab_feeds: "warehouse landing --batch",
    ingest_reports: f"warehouse path --limit {_REPORT_OPTIONS}",
    show_queue: "warehouse",
    queue_again: "warehouse --sha256",
    parse_reports: "path --patient-id --pdf",
    import_known_identities: "warehouse landing",
    load_canonical: "warehouse landing --batch",
    update_marts: "warehouse --select --run-time --per-user --lookback-days --rebuild",
    check: "warehouse --select",
    full_refresh: f"warehouse landing --labs --run-time {_REPORT_OPTIONS}",
    daily_update: f"warehouse landing --batch --labs --run-time {_REPORT_OPTIONS}",
    fetch_update: f"warehouse {_SERVICE} --full --labs --run-time {_REPORT_OPTIONS}",
    delete_window: "warehouse start end",
    reset: "warehouse --including-users",
    publish: "warehouse",
    unused_folders: "warehouse",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit status 1 if mart checks fail or an identity import has conflicts."""
    parser = argparse.ArgumentParser(
        prog="pulselake", description="Times without a zone are UTC."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in options.replace("warehouse", "warehouse --catalog").split():
            subparser.add_argument(option, **_OPTIONS[option])
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        arguments.command(arguments)
    except marts.ChecksFailed as exc:
        print(f"checks failed: {exc}", file=sys.stderr)
        return 1
    except IdentityClash as exc:
        _print_rows(exc.clashes)
        print(exc, file=sys.stderr)
        return 1
    return 0
