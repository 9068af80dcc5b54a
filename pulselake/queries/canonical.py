"""Queries for identity resolution and the canonical tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.analytics.audits import reconcile_sleep_layers
from pulselake.analytics.people import resolve_identities
from pulselake.models import canonical
from pulselake.models.identity import (
    IDENTITY_ATTRIBUTES,
    IDENTITIES,
    SOURCE_USER_KEY,
    attach_identity,
    classify_identity_imports,
    count_orphaned_facts,
)
from pulselake.operators.frames import union_labelled
from pulselake.operators.merge import first_per_key
from pulselake.plans.canonical import (
    CANONICAL_RESOURCES,
    WEARABLE_RESOURCES,
    extract_all_user_references,
    load_canonical_tables,
    load_canonical,
    build_mixed_feed,
)
from pulselake.plans.identity import IdentityClash, import_identities, register_users
from pulselake.queries.shared import build_identity_table, create_seeded_warehouse
from pulselake.sources.fhir import OBSERVATIONS, PATIENTS
from pulselake.sources.landing import Landing
from pulselake.sources.wearable import PROFILE, SLEEPS, WEARABLE
from pulselake.storage.warehouse import Warehouse

_USER_COLUMNS = (*SOURCE_USER_KEY, "internal_user_id")


def _build_fact_table(
    spark: SparkSession, data_dir: str, fact: canonical.Fact
) -> DataFrame:
    landing = Landing(spark, data_dir)
    warehouse = create_seeded_warehouse(landing)
    load_canonical(
        warehouse,
        {resource: landing.decoded(resource) for resource in fact.contributors},
        [fact],
    )
    return warehouse.table(fact.table).read().drop("raw", "arrival", "created_at")


def identity_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internal id of every known or referenced user. New ids are assigned in first-seen order."""
    identities = build_identity_table(Landing(spark, data_dir), CANONICAL_RESOURCES)
    return identities.select(*_USER_COLUMNS, "is_new", "first_batch")


def identity_attribute_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wearable user's latest non-null email and names, with first-seen and last-seen timestamps."""
    identities = build_identity_table(Landing(spark, data_dir), WEARABLE_RESOURCES)
    wearable_users = identities.filter(F.col("source_system") == WEARABLE)
    return wearable_users.select(
        "source_user_id", *IDENTITY_ATTRIBUTES, "first_seen", "last_seen"
    )


def identity_import_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register referenced users, then try to import known identities. Return the per-row and overall import status."""
    warehouse = Warehouse.in_scratch(spark)
    landing = Landing(spark, data_dir)
    register_users(
        warehouse,
        extract_all_user_references(
            {resource: landing.decoded(resource) for resource in CANONICAL_RESOURCES}
        ),
    )
    known_identities = landing.table("known_identities")
    import_statuses = classify_identity_imports(
        warehouse.table(IDENTITIES).read(), known_identities
    )
    try:
        import_identities(warehouse, known_identities)
    except IdentityClash:
        return import_statuses.withColumn("accepted", F.lit(False))
    return import_statuses.withColumn("accepted", F.lit(True))


def canonical_sleep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid version of each sleep session, with its internal user id."""
    return _build_fact_table(spark, data_dir, canonical.SLEEP_SESSIONS)


def canonical_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid version of each workout, with its internal user id."""
    return _build_fact_table(spark, data_dir, canonical.WORKOUTS)


def canonical_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first value received for each vital per sleep or recovery, with its internal user id."""
    vitals = _build_fact_table(spark, data_dir, canonical.VITALS)
    return vitals.select(
        "raw_source_id", "type", *_USER_COLUMNS, "recorded_at", "value_num", "unit"
    )


def canonical_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each observation, identified by `seq`, with the patient's internal user id."""
    landing = Landing(spark, data_dir)
    warehouse = create_seeded_warehouse(landing)
    load_canonical_tables(warehouse, landing.feed(OBSERVATIONS), [OBSERVATIONS])
    results = warehouse.table(canonical.LAB_RESULTS.table).read()
    return results.selectExpr(
        "arrival.seq", "* EXCEPT (raw, arrival, created_at, result_key)"
    )


def canonical_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API records and lab observations into the canonical layer and count fact rows per user."""
    landing = Landing(spark, data_dir)
    warehouse = create_seeded_warehouse(landing)
    load_canonical_tables(warehouse, build_mixed_feed(landing))

    facts = dict(
        zip(("sleep_rows", "workout_rows", "vital_rows", "lab_rows"), canonical.FACTS)
    )
    user_id_dfs = {
        name: warehouse.table(fact.table).read().select("internal_user_id")
        for name, fact in facts.items()
    }
    count_exprs = [F.count_if(F.col("kind") == name).alias(name) for name in facts]
    counts_by_user = (
        union_labelled(user_id_dfs, "kind")
        .groupBy("internal_user_id")
        .agg(*count_exprs)
    )
    users = (
        warehouse.table(IDENTITIES)
        .read()
        .join(counts_by_user, "internal_user_id", "left")
    )
    return users.select(
        *_USER_COLUMNS, "email", *[F.zeroifnull(name).alias(name) for name in facts]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the canonical fact rows that would be orphaned by restoring the identity table to its initial state."""
    landing = Landing(spark, data_dir)
    decoded = {resource: landing.decoded(resource) for resource in CANONICAL_RESOURCES}
    identities = build_identity_table(landing, CANONICAL_RESOURCES)
    facts = {
        fact.name: attach_identity(
            first_per_key(fact.offers(decoded).filter("reason IS NULL"), fact.key),
            identities,
        )
        for fact in canonical.FACTS
    }
    return count_orphaned_facts(facts, landing.table("known_identities"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sleep sessions that differ between the mart and the canonical table, with the cause."""
    return reconcile_sleep_layers(Landing(spark, data_dir).deliveries(SLEEPS))


def person_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wearable users and lab patients into connected components linked by shared email addresses."""
    landing = Landing(spark, data_dir)
    return resolve_identities(
        PROFILE.flatten(landing.decoded(PROFILE)), landing.deliveries(PATIENTS)
    )
