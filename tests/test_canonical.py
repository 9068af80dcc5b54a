"""Tests for identity resolution and for differences in how the raw and canonical tables parse observations."""

from dataclasses import replace

import pytest

from pulselake.models import canonical
from pulselake.models.identity import IDENTITIES
from pulselake.queries.canonical import identity_import_check
from pulselake.sources.fhir import OBSERVATIONS
from pulselake.sources.landing import DELIVERY_TABLES
from pulselake.sources.wearable import RECOVERIES, SLEEPS
from tests.builders import (
    at,
    decoded,
    deliveries,
    make_delivery,
    write_landing_file,
    payload,
    values,
)

KNOWN_IDENTITIES = [
    {"internal_user_id": 40, "source_system": "lab", "source_user_id": "9"},
    {
        "internal_user_id": 7,
        "source_system": "wearable",
        "source_user_id": "1",
        "last_name": "Old",
    },
]
PATIENT = {"subject": {"reference": "Patient/9"}}


def test_observation_fields_map_to_raw_and_canonical_columns(spark):
    # Each case: (payload fields, (raw column, expected value, canonical column, expected value))
    cases = [
        (
            {"code": {"coding": [{"code": "a"}, {"code": "b"}]}},
            ("code", "a", "loinc_code", "a"),
        ),
        (
            {"code": {"text": "T", "coding": [{"display": ""}]}},
            ("code_display", "", "test_name", "T"),
        ),
        (
            {"code": {"text": "T", "coding": []}},
            ("code_display", None, "test_name", None),
        ),
        (
            {"valueQuantity": {}, "valueString": "s"},
            ("value_text", None, "value_text", "s"),
        ),
        (
            {"valueQuantity": {"value": None}, "valueString": "s"},
            ("value_text", None, "value_text", None),
        ),
        (
            {"valueQuantity": None, "valueString": "s"},
            ("value_text", "s", "value_text", "s"),
        ),
        (
            {"valueString": None, "valueCodeableConcept": {"text": "c"}},
            ("value_text", None, "value_text", None),
        ),
        ({"valueCodeableConcept": {}}, ("value_text", "", "value_text", "")),
        (
            {"interpretation": [{"coding": [{"code": "H"}]}]},
            ("abnormal_flag", None, "abnormal_flag", None),
        ),
        (
            {"interpretation": [], "valueQuantity": {"value": 3}},
            ("value_num", 3, "value_num", 3),
        ),
        (
            {"interpretation": "", "referenceRange": [{"high": {"value": 2}}]},
            ("reference_high", 2, "unit", None),
        ),
        (
            {"subject": {"reference": "Patient/p/_history/2"}},
            ("patient_id", "p/_history/2", "reason", None),
        ),
        (
            {"subject": {"reference": "patient/p"}},
            ("patient_id", None, "reason", "missing patient"),
        ),
        (
            {"subject": '{"reference": "Patient/p"}'},
            ("patient_id", None, "reason", "missing patient"),
        ),
        (
            {"effectiveDateTime": "unknown", "issued": "2025-09-01"},
            ("effective_datetime", at("2025-09-01"), "collected_at", at("2025-09-01")),
        ),
    ]
    rows = [
        payload(i, {**PATIENT, **fields, "id": f"o{i}"})
        for i, (fields, _) in enumerate(cases)
    ]
    raw_rows = (
        deliveries(spark, OBSERVATIONS, rows).orderBy("arrival").toArrow().to_pylist()
    )
    canonical_rows = (
        canonical.lab_results(decoded(spark, OBSERVATIONS, rows))
        .orderBy("arrival")
        .toArrow()
        .to_pylist()
    )
    for (fields, (raw_column, raw_value, column, value)), raw_row, row in zip(
        cases, raw_rows, canonical_rows, strict=True
    ):
        assert (raw_row[raw_column], row[column]) == (raw_value, value), fields


@pytest.mark.parametrize("clashing", [False, True])
def test_identity_import_check_reports_stored_id_and_owner_of_imported_id(
    spark, tmp_path, clashing
):
    # Users 10, 20 and 30 are first seen in the same batch, so they are assigned IDs 1, 2 and 3.
    expected = [("10", 1, 1, "10", "same"), ("50", 8, None, None, "new")]
    expected += [
        ("20", 9, 2, None, "other_id"),
        ("40", 3, None, "30", "id_taken"),
    ] * clashing
    tables = dict.fromkeys(DELIVERY_TABLES.values(), [])
    tables["sleep_records"] = [
        make_delivery(user_id, id=str(user_id), user_id=user_id)
        for user_id in (10, 20, 30)
    ]
    tables["known_identities"] = [
        (imported_id, "wearable", user_id) for user_id, imported_id, *_ in expected
    ]
    for name, rows in tables.items():
        write_landing_file(tmp_path, name, name, rows)
    result_df = identity_import_check(spark, str(tmp_path))
    assert values(
        result_df,
        "source_user_id",
        "imported_id",
        "stored_id",
        "holder_user_id",
        "verdict",
    ) == sorted(expected)
    assert set(values(result_df, "accepted", "holder_system")) == {
        (not clashing, "wearable"),
        (not clashing, None),
    }
