"""Schemas and raw table definitions for FHIR-like Patient and Observation payloads."""

from pulselake.sources.resource import Field, Owner, Resource

LAB = "lab"
LAB_PATIENT = Owner(LAB, "patient_id")
PATIENT_PREFIX = "Patient/"

PATIENTS = Resource(
    name="patients",
    schema="id STRING, telecom ARRAY<STRUCT<system: STRING, value: STRING>>",
    table_name="lab_raw.patient",
    key=("id",),
    required=("id",),
    empty_is_missing=True,
    fields=(
        Field("id", "STRING", "record.id"),
        Field(
            "emails",
            "ARRAY<STRING>",
            "filter(record.telecom, contact -> contact.system = 'email').value",
        ),
    ),
)

# The text value of an observation without a quantity. An explicit null `valueString` still
# counts as present and takes precedence over `valueCodeableConcept`.
TEXT_VALUE_SQL = """CASE
    WHEN record.valueString IS NOT NULL OR record.valueCodeableConcept IS NULL THEN record.valueString
    WHEN NOT array_contains(json_object_keys(raw), 'valueString')
        THEN coalesce(record.valueCodeableConcept.text, '')
END"""

OBSERVATIONS = Resource(
    name="observations",
    schema="""
        id STRING,
        subject STRUCT<reference: STRING>,
        code STRUCT<text: STRING, coding: ARRAY<STRUCT<system: STRING, code: STRING, display: STRING>>>,
        effectiveDateTime TIMESTAMP,
        issued TIMESTAMP,
        valueQuantity STRUCT<value: DOUBLE, unit: STRING>,
        valueString STRING,
        valueCodeableConcept STRUCT<text: STRING>,
        referenceRange ARRAY<STRUCT<low: STRUCT<value: DOUBLE>, high: STRUCT<value: DOUBLE>>>,
        interpretation STRUCT<coding: ARRAY<STRUCT<code: STRING>>>""",
    table_name="lab_raw.observations",
    owner=LAB_PATIENT,
    key=("id",),
    required=("id",),
    empty_is_missing=True,
    day_of="effective_datetime",
    grain="month",
    bucketed_by="document_sha256",
    fields=(
        Field("id", "STRING", "record.id"),
        Field(
            "patient_id",
            "STRING",
            f"""CASE WHEN startswith(record.subject.reference, '{PATIENT_PREFIX}')
                THEN substring(record.subject.reference, {len(PATIENT_PREFIX) + 1}) END""",
        ),
        Field("code", "STRING", "get(record.code.coding, 0).code"),
        Field("code_system", "STRING", "get(record.code.coding, 0).system"),
        Field("code_display", "STRING", "get(record.code.coding, 0).display"),
        Field("code_text", "STRING", "record.code.text"),
        Field(
            "effective_datetime",
            "TIMESTAMP",
            "coalesce(record.effectiveDateTime, record.issued)",
        ),
        Field("value_num", "DOUBLE", "record.valueQuantity.value"),
        Field(
            "value_text",
            "STRING",
            f"CASE WHEN record.valueQuantity IS NULL THEN {TEXT_VALUE_SQL} END",
        ),
        Field("unit", "STRING", "record.valueQuantity.unit"),
        Field("reference_low", "DOUBLE", "get(record.referenceRange, 0).low.value"),
        Field("reference_high", "DOUBLE", "get(record.referenceRange, 0).high.value"),
        Field("abnormal_flag", "STRING", "get(record.interpretation.coding, 0).code"),
    ),
)
