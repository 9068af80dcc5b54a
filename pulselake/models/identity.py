"""Identity table: maps each user of each source system to a stable internal id.

Users are never matched by email or name. The same id in different systems refers to different users.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.checks import find_orphans
from pulselake.operators.frames import union_labelled
from pulselake.operators.lookup import lookup_join
from pulselake.sources.resource import ARRIVAL_TYPE, Owner
from pulselake.storage.layout import TableSpec

SOURCE_USER_KEY = ["source_system", "source_user_id"]
IDENTITY_ATTRIBUTES = ("email", "first_name", "last_name")

# `is_new` is false for users imported from an earlier identity table. `first_batch` is null until a delivery
# references the user. The arrival columns track each attribute's source delivery, so load order does not matter.
IDENTITIES = TableSpec(
    "unified.user_identity",
    key=tuple(SOURCE_USER_KEY),
    columns=f"""internal_user_id BIGINT, source_system STRING, source_user_id STRING,
        email STRING, first_name STRING, last_name STRING, first_seen TIMESTAMP, last_seen TIMESTAMP,
        is_new BOOLEAN, first_batch INT,
        email_arrival {ARRIVAL_TYPE}, first_name_arrival {ARRIVAL_TYPE}, last_name_arrival {ARRIVAL_TYPE}""",
    sought_by="source_user_id",
)


def with_source_user(df: DataFrame, owner: Owner) -> DataFrame:
    """Add `source_system` and `source_user_id`."""
    return df.withColumns(
        {
            "source_system": F.lit(owner.system),
            "source_user_id": F.col(owner.field).cast("string"),
        }
    )


def extract_user_references(deliveries_df: DataFrame, owner: Owner) -> DataFrame:
    """Return one row per flattened delivery that references a user, with any available identity attributes."""
    attribute_exprs = [
        name if name in deliveries_df.columns else f"string(NULL) AS {name}"
        for name in IDENTITY_ATTRIBUTES
    ]
    references_df = with_source_user(deliveries_df, owner).filter(
        "source_user_id IS NOT NULL"
    )
    return references_df.selectExpr(
        *SOURCE_USER_KEY, "arrival", "received_at", *attribute_exprs
    )


def aggregate_user_references(references_df: DataFrame) -> DataFrame:
    """Aggregate to one row per user, with first and last seen times and each attribute's latest non-null value."""
    latest_values = [
        F.expr(
            f"max(struct(arrival, {name} AS value)) FILTER (WHERE {name} IS NOT NULL) AS seen_{name}"
        )
        for name in IDENTITY_ATTRIBUTES
    ]
    return references_df.groupBy(*SOURCE_USER_KEY).agg(
        F.expr("min(struct(arrival.batch_no, received_at)) AS debut"),
        F.expr("min(received_at) AS earliest"),
        F.expr("max(received_at) AS latest"),
        *latest_values,
    )


def merge_identity_updates(
    identities_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Build the identity rows to upsert from aggregated user references. New users have no `internal_user_id` yet.

    Each attribute keeps its latest non-null value. The extra `debut` column holds a user's first batch
    and earliest timestamp in that batch, and is the sort key for assigning ids to new users.
    """
    attribute_exprs = []
    for name in IDENTITY_ATTRIBUTES:
        keep_existing = f"seen_{name} IS NULL OR seen_{name}.arrival < {name}_arrival"
        attribute_exprs.append(
            f"if({keep_existing}, {name}, seen_{name}.value) AS {name}"
        )
        attribute_exprs.append(
            f"greatest({name}_arrival, seen_{name}.arrival) AS {name}_arrival"
        )
    return updates_df.join(identities_df, SOURCE_USER_KEY, "left").selectExpr(
        *SOURCE_USER_KEY,
        "internal_user_id",
        *attribute_exprs,
        "if(NOT is_new, first_seen, least(first_seen, earliest)) AS first_seen",
        "if(first_batch IS NULL, latest, greatest(last_seen, latest)) AS last_seen",
        "coalesce(is_new, true) AS is_new",
        "least(first_batch, debut.batch_no) AS first_batch",
        "debut",
    )


def classify_identity_imports(
    identities_df: DataFrame, imported_df: DataFrame
) -> DataFrame:
    """Check imported identities for conflicts, adding each user's `stored_id` and the owner of its `imported_id`.

    The `verdict` is 'same' if the ids match, 'id_taken' if the id belongs to another user, 'other_id' if the user
    has a different id, 'ambiguous' if `imported_df` has conflicting mappings for the id or user, and 'new' otherwise.
    """
    mappings_df = imported_df.selectExpr(
        *SOURCE_USER_KEY, "internal_user_id AS imported_id"
    ).distinct()
    existing_df = identities_df.selectExpr(
        *SOURCE_USER_KEY, "internal_user_id AS stored_id"
    )
    id_owners_df = existing_df.toDF("holder_system", "holder_user_id", "imported_id")
    joined_df = lookup_join(
        lookup_join(mappings_df, existing_df, SOURCE_USER_KEY),
        id_owners_df,
        ["imported_id"],
    )
    for count_col, join_keys in (("ids", SOURCE_USER_KEY), ("users", ["imported_id"])):
        joined_df = lookup_join(
            joined_df,
            mappings_df.groupBy(*join_keys).agg(F.count("*").alias(count_col)),
            join_keys,
        )
    verdict_expr = """CASE
        WHEN stored_id = imported_id THEN 'same'
        WHEN holder_user_id IS NOT NULL THEN 'id_taken'
        WHEN stored_id IS NOT NULL THEN 'other_id'
        WHEN ids > 1 OR users > 1 THEN 'ambiguous'
        ELSE 'new' END AS verdict"""
    return joined_df.selectExpr("* EXCEPT (ids, users)", verdict_expr)


def attach_identity(facts_df: DataFrame, identities_df: DataFrame) -> DataFrame:
    """Add `internal_user_id` by joining on the source user key. It is null for unregistered users."""
    return lookup_join(
        facts_df,
        identities_df.select(*SOURCE_USER_KEY, "internal_user_id"),
        SOURCE_USER_KEY,
    )


def count_orphaned_facts(
    fact_tables: Mapping[str, DataFrame], identities_df: DataFrame
) -> DataFrame:
    """Count rows whose internal id is missing from `identities_df`, per fact table and source user."""
    user_columns = ["internal_user_id", *SOURCE_USER_KEY]
    fact_users_df = union_labelled(
        {name: df.select(*user_columns) for name, df in fact_tables.items()},
        "table_name",
    )
    counts_df = fact_users_df.groupBy("table_name", *user_columns).agg(
        F.count("*").alias("orphan_rows")
    )
    return find_orphans(counts_df, identities_df, "internal_user_id").drop(
        "internal_user_id"
    )
