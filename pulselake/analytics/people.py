"""Identity resolution between wearable users and lab patients by email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.text import normalize_text
from pulselake.operators.components import find_connected_components
from pulselake.operators.lookup import lookup_join
from pulselake.sources.fhir import LAB
from pulselake.sources.wearable import WEARABLE
from pulselake.storage.scratch import Scratch


def map_patients_to_users(patients: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map each `patient_id` to the smallest `user_id` whose profile matches one of the patient's emails."""
    user_emails = (
        profiles.groupBy(normalize_text("email").alias("address"))
        .agg(F.min("user_id").alias("user_id"))
        .dropna()
    )
    patient_emails = patients.select(
        "id", F.explode("emails").alias("email")
    ).withColumn("address", normalize_text("email"))
    matches = lookup_join(patient_emails, user_emails, ["address"], "inner")
    return matches.groupBy(F.expr("id AS patient_id")).agg(
        F.min("user_id").alias("user_id")
    )


def resolve_identities(profiles: DataFrame, patients: DataFrame) -> DataFrame:
    """Group users and patients that are transitively linked by shared emails into candidate identities.

    Takes all deliveries, because historical emails link records just as current ones do. `person_key`
    is the group's smallest member, formatted as 'system:id'.
    """
    user_emails = profiles.selectExpr(
        f"concat('{WEARABLE}:', user_id) AS member", "email"
    )
    patient_emails = patients.selectExpr(
        f"concat('{LAB}:', id) AS member", "explode_outer(emails) AS email"
    )
    edges = (
        user_emails.unionByName(patient_emails)
        .filter("member IS NOT NULL")
        .select("member", normalize_text("email").alias("tie"))
    )
    scratch = Scratch(profiles.sparkSession)
    members = scratch.keep(
        find_connected_components(scratch.keep(edges.distinct()), scratch)
    )
    groups = members.groupBy("group").agg(
        F.min("member").alias("person_key"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["group"]).selectExpr(
        "substring_index(member, ':', 1) AS source_system",
        "substring(member, instr(member, ':') + 1) AS source_user_id",
        "person_key",
        "group_size",
    )
