"""Resolve identities for records from any source and load them into the canonical tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.models.canonical import FACTS, Fact
from pulselake.models.identity import (
    IDENTITIES,
    attach_identity,
    count_orphaned_facts,
    extract_user_references,
)
from pulselake.operators.frames import union_all, union_labelled
from pulselake.operators.merge import get_new_rows
from pulselake.plans.identity import register_users
from pulselake.plans.load import quarantine, stage_batch
from pulselake.session import run_concurrently
from pulselake.sources.fhir import OBSERVATIONS
from pulselake.sources.landing import Landing
from pulselake.sources.pages import scan_pages
from pulselake.sources.resource import Resource, route_feed, select_resource_rows
from pulselake.sources.wearable import PROFILE, RECOVERIES, SLEEPS, WORKOUTS
from pulselake.storage.scratch import Scratch
from pulselake.storage.warehouse import Warehouse

# The resources that reference a user. Cycles and body measurements have no canonical form.
WEARABLE_RESOURCES = (PROFILE, SLEEPS, WORKOUTS, RECOVERIES)
CANONICAL_RESOURCES = (*WEARABLE_RESOURCES, OBSERVATIONS)


def build_mixed_feed(landing: Landing) -> DataFrame:
    """Union the landed observations and the landed API records that have a canonical form into one feed."""
    return union_all(
        [
            scan_pages(landing.table("api_pages"), WEARABLE_RESOURCES),
            landing.feed(OBSERVATIONS),
        ]
    )


def load_canonical_tables(
    warehouse: Warehouse,
    feed: DataFrame,
    resources: Sequence[Resource] = CANONICAL_RESOURCES,
) -> None:
    """Load a mixed feed of wearable records and lab observations into the canonical tables, parsing it once."""
    with Scratch(warehouse.spark) as scratch:
        batch = stage_batch(route_feed(feed, resources), resources, scratch)
        # Observations have their own validation rules: one without an id is still a canonical result.
        is_usable = F.isnull("reason") | (F.col("target") == OBSERVATIONS.name)
        decoded = {
            resource: select_resource_rows(batch.filter(is_usable), resource)
            for resource in resources
        }
        load_canonical(warehouse, decoded, unusable=batch.filter(~is_usable))


def extract_all_user_references(decoded: Mapping[Resource, DataFrame]) -> DataFrame:
    """Return every user reference in the decoded records, including records that cannot be loaded."""
    return union_all(
        extract_user_references(resource.flatten(df), resource.owner)
        for resource, df in decoded.items()
    )


def load_canonical(
    warehouse: Warehouse,
    decoded: Mapping[Resource, DataFrame],
    facts: Sequence[Fact] = FACTS,
    unusable: DataFrame | None = None,
) -> None:
    """Register the users in the decoded records, then insert the facts that are not stored yet.

    The identity table is written first to preserve referential integrity. Records without a key,
    user or start time are quarantined, together with any `unusable` rows of a routed feed.
    """
    spark, facts = warehouse.spark, [fact for fact in facts if fact.draws_on(decoded)]
    with Scratch(spark) as scratch:
        tasks = [partial(_stage_candidates, fact, decoded, scratch) for fact in facts]
        _, *candidates = run_concurrently(
            spark,
            [
                lambda: register_users(warehouse, extract_all_user_references(decoded)),
                *tasks,
            ],
        )
        writes = [
            partial(_write_facts, warehouse, fact, df, decoded)
            for fact, df in zip(facts, candidates)
        ]
        if rejected := [
            *map(_build_quarantine_rows, facts, candidates),
            *([] if unusable is None else [unusable]),
        ]:
            writes.append(lambda: quarantine(warehouse, union_all(rejected)))
        run_concurrently(spark, writes)


def find_foreign_key_violations(
    warehouse: Warehouse, identities: DataFrame | None = None
) -> DataFrame:
    """Count the rows whose internal id is missing from `identities`, per fact table and source user.

    By default the stored identity table is checked; pass a backup to see what restoring it would orphan.
    """
    identities = (
        warehouse.table(IDENTITIES).read() if identities is None else identities
    )
    return count_orphaned_facts(
        {fact.name: warehouse.table(fact.table).read() for fact in FACTS}, identities
    )


def _stage_candidates(
    fact: Fact, decoded: Mapping[Resource, DataFrame], scratch: Scratch
) -> DataFrame:
    """Materialise a fact's candidate rows. If rows can share a payload, only rejected rows keep `raw`."""
    candidates = fact.offers(decoded)
    if fact.several_per_delivery:
        candidates = candidates.withColumn(
            "raw", F.when(F.isnotnull("reason"), F.col("raw"))
        )
    return scratch.keep(candidates)


def _write_facts(
    warehouse: Warehouse,
    fact: Fact,
    offers: DataFrame,
    decoded: Mapping[Resource, DataFrame],
) -> None:
    table = warehouse.table(fact.table)
    valid_df = (
        offers.filter("reason IS NULL")
        .drop("reason")
        .withColumnRenamed("received_at", "created_at")
    )
    new_rows = attach_identity(
        get_new_rows(table, valid_df), warehouse.table(IDENTITIES).read()
    )
    if fact.several_per_delivery:
        # Join the payloads back after the rows' own shuffles, so each payload is shuffled only once.
        join_key = ["resource", "arrival"]
        payloads = {
            r.name: decoded[r].select("arrival", "raw")
            for r in fact.contributors
            if r in decoded
        }
        new_rows = new_rows.drop("raw").join(
            union_labelled(payloads, "resource").dropDuplicates(join_key), join_key
        )
    table.append(new_rows.drop("resource"))


def _build_quarantine_rows(fact: Fact, offers: DataFrame) -> DataFrame:
    rejected = offers.filter("reason IS NOT NULL").select(
        "resource", "arrival", "received_at", "reason", "raw"
    )
    return rejected.distinct().withColumns(
        {"target": F.lit(fact.table.name), "is_record": F.lit(True)}
    )
