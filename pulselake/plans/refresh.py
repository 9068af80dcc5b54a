"""End-to-end full and daily pipelines, from landed data to validated marts."""

from datetime import datetime

from pyspark.sql import DataFrame, Row

from pulselake.functions.times import utc_now
from pulselake.models.marts import LAB_RESULTS, MARTS
from pulselake.plans.documents import ingest_documents
from pulselake.plans.fetch import fetch_and_load
from pulselake.plans.maintenance import bootstrap
from pulselake.plans.marts import check_marts, update_marts
from pulselake.plans.wearable import ingest_pages
from pulselake.session import run_concurrently
from pulselake.sources.paging import PageSource
from pulselake.storage.warehouse import Warehouse


def full_refresh(
    warehouse: Warehouse,
    pages: DataFrame | PageSource,
    labs: DataFrame | str | None = None,
    run_time: datetime | None = None,
    **report_options,
) -> list[Row]:
    """Bootstrap the warehouse, load all pages and lab reports, then update and validate the marts.

    `pages` holds landed responses, or is a source whose failed fetches are logged without failing the run. `labs`
    is a directory or a DataFrame of uploads, and `report_options` are passed to `ingest_documents`. Existing marts
    are updated incrementally. Returns the check report, or raises `ChecksFailed` after all writes complete.
    """
    bootstrap(warehouse)
    return _run_pipeline(
        warehouse,
        pages,
        labs,
        run_time or utc_now(),
        report_options,
        daily_refresh=False,
    )


def daily_update(
    warehouse: Warehouse,
    pages: DataFrame | PageSource,
    labs: DataFrame | str | None = None,
    run_time: datetime | None = None,
    **report_options,
) -> list[Row]:
    """Replace the previous UTC day from `pages`, ingest new lab reports, then update and validate the marts.

    All pending landed batches are applied in order, which backfills missed days.
    See `full_refresh` for the arguments, return value and exceptions.
    """
    return _run_pipeline(
        warehouse,
        pages,
        labs,
        run_time or utc_now(),
        report_options,
        daily_refresh=True,
    )


def _run_pipeline(
    warehouse: Warehouse,
    pages: DataFrame | PageSource,
    labs: DataFrame | str | None,
    run_time: datetime,
    report_options: dict,
    daily_refresh: bool,
) -> list[Row]:
    """Run the wearable and lab pipelines concurrently, as they share no tables, then validate the marts."""

    def run_wearable_pipeline() -> None:
        load = ingest_pages if isinstance(pages, DataFrame) else fetch_and_load
        load(warehouse, pages, daily_refresh=daily_refresh, run_time=run_time)
        update_marts(
            warehouse, run_time, [mart for mart in MARTS if mart is not LAB_RESULTS]
        )

    def run_lab_pipeline() -> None:
        if labs is not None:
            ingest_documents(warehouse, labs, run_time=run_time, **report_options)
        update_marts(warehouse, run_time, [LAB_RESULTS])

    run_concurrently(warehouse.spark, [run_wearable_pipeline, run_lab_pipeline])
    return check_marts(warehouse)
