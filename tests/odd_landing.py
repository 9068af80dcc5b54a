"""Generate a small synthetic landing zone in which almost every row is an edge case.

Keys and timestamps are drawn from small pools to force duplicates and ties. Any nullable value may be null,
batch numbers have gaps, and sequence numbers and received timestamps do not follow batch order.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import DataType, StructType

from pulselake.functions.schemas import struct_type
from pulselake.sources.landing import DELIVERY_TABLES, SCHEMAS
from pulselake.sources.wearable import COLLECTIONS, RESOURCES
from tests.builders import make_arrow_table, at, write_landing_file

_EMAILS = [
    "",
    " ",
    " A@Example.test ",
    *[f"{letter}@example.test" for letter in "abcdefghijklmnopqrst"],
]
_UUIDS = [f"{prefix}{i}" for prefix in "0aA" for i in range(25)]
_TEXTS = {
    "id": _UUIDS,
    "sleep_id": _UUIDS,
    "email": _EMAILS,
    "sport_name": ["running", " Running", "", "yoga", "PÉTANQUE"],
    "score_state": ["SCORED", "PENDING_SCORE"],
}
_PATIENTS = ["self", "1", "", "a:b", "é", "p/2"]
_REPORT_LINES = [
    "Collected: 2025-03-04 07:30",
    "Collected: 2025-02-30",
    "Test  Result  Range",
    "Glucose  95 mg/dL H  65-99",
    " Glucose  95 mg/dL H  65-99",
    "LDL \t<0.00001  x  0 - 1000000000000000",
    "Note  fasting",
    "",
]


class _EdgeCaseGenerator(random.Random):
    def instant(self) -> datetime:
        day_offset = self.choice(
            [-40, -1, 0, 0, 1, 3, 4, 4, 9, 10, 10, 11, 11, 12, *range(20)]
        )
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1, 59_500_000]))
        return (
            at("2025-09-01")
            + timedelta(days=day_offset, minutes=self.choice([0, 0, 30, 60, 720]))
            + jitter
        )

    def value(self, name: str, data_type: DataType):
        if self.random() < 0.1:
            return None
        if isinstance(data_type, StructType):
            return self.record(data_type)
        if data_type.typeName() == "timestamp":
            return self.instant()
        int_pool = (
            [0, 30_000, 90_000, 150_000, -90_000, 7_200_000]
            if "milli" in name
            else range(-3, 60)
        )
        pools = {
            "string": _TEXTS.get(name, ["", "Ada", " Zoë"]),
            "boolean": [True, False],
            "double": [0.0, 0.5, 60.5, 61.5, -2.5, 12.25, 97.0],
        }
        return self.choice(
            [1, 1, 1, 2, 9, 10]
            if name == "user_id"
            else pools.get(data_type.typeName(), int_pool)
        )

    def record(self, schema: StructType) -> dict:
        return {field.name: self.value(field.name, field.dataType) for field in schema}

    def sparse(self, fields: dict) -> dict:
        """Return a copy with random fields dropped and random nested objects emptied, at any depth."""
        retained = {
            name: value for name, value in fields.items() if self.random() > 0.08
        }
        nested = {
            name: value for name, value in retained.items() if isinstance(value, dict)
        }
        return retained | {
            name: self.sparse(value) if self.random() > 0.1 else {}
            for name, value in nested.items()
        }

    def json_text(self, fields: dict) -> str | None:
        def format_timestamp(timestamp: datetime) -> str:
            return self.choice(
                [timestamp.isoformat()] * 8 + [str(timestamp.date()), "", "unknown"]
            )

        text = json.dumps(
            fields,
            default=format_timestamp,
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.choice(
            [text] * 25 + [text[:-1], text + "x", f"[{text}]", "", " ", None]
        )

    def deliveries(self, count: int, make_record) -> list[dict]:
        rows = [
            {
                **make_record(),
                "seq": seq,
                "batch_no": self.choice([2, 3, 7]),
                "received_at": self.instant(),
            }
            for seq in self.sample(range(-(10**7), 10**8), count)
        ]
        return rows + self.sample(rows, count // 10)

    def page(self, page_id: int) -> dict:
        fetch_id = self.randrange(42)
        resource = RESOURCES[fetch_id % len(RESOURCES)]
        extra_fields = {
            "extra": {
                "a.b": [1, {"c": ': \\" 2'}],
                ":": {"deep": {"deeper": {"x": -1e-3}}},
            }
        }
        records = [
            self.sparse(self.record(struct_type(resource.schema)) | extra_fields)
            for _ in range(self.randint(1, 6))
        ]
        cursors = {
            name: self.choice([None, "", "a", "b", "c"])
            for name in ("next_token", "nextToken")
        }
        body = (
            self.sparse({"records": records[1:], **cursors})
            if resource in COLLECTIONS
            else records[0]
        )
        return {
            "page_id": page_id,
            "batch_no": self.choice([2, 3, 7]),
            "fetched_at": self.instant(),
            "fetch_id": fetch_id,
            "account_id": self.choice([1, 2]),
            "resource": self.choice([resource.name] * 20 + ["journal"]),
            "daily_refresh": self.random() < 0.6,
            "page_token": self.choice([None, None, "", "a", "b", "c"]),
            "http_status": self.choice([200] * 15 + [401, 429, 503]),
            "body": self.json_text(body),
        }

    def observation(self) -> dict:
        def pick_number() -> float | None:
            return self.choice([0, 1, 2.5, 95, 1e-5, 1e15, 1234567.5, -3, None])

        coding = {
            "system": "test",
            "code": self.choice("AB"),
            "display": self.choice(["Glucose", " ldl", ""]),
        }
        flag = {"coding": [{"code": self.choice("HLN")}]}
        patient = {"reference": f"Patient/{self.choice(_PATIENTS)}"}
        reference_range = self.sparse(
            {"low": {"value": pick_number()}, "high": {"value": pick_number()}}
        )
        fields = {
            "id": self.choice(["", None, *[f"o{i}" for i in range(60)]]),
            "subject": self.choice([patient] * 8 + ["x", {"reference": "G/1"}]),
            "code": {
                "text": "Sugar",
                "coding": self.choice([[self.sparse(coding)]] * 5 + [[]]),
            },
            "effectiveDateTime": self.instant(),
            "issued": self.choice([None, self.instant()]),
            "valueQuantity": self.choice(
                [{"value": pick_number(), "unit": "mg"}] * 3 + [None]
            ),
            "valueString": self.choice(["positive", None]),
            "valueCodeableConcept": self.choice([{"text": "seen"}, None]),
            "referenceRange": self.choice([[reference_range], []]),
            "interpretation": self.choice([flag, [flag], None]),
        }
        return {"payload": self.json_text(self.sparse(fields))}

    def patient(self) -> dict:
        contacts = [
            {"system": system, "value": self.choice(_EMAILS)}
            for system in ("email", "phone", "email")
        ]
        return {
            "payload": self.json_text(
                self.sparse({"id": self.choice(_PATIENTS), "telecom": contacts})
            )
        }

    def lab_file(self, file_id: int) -> dict:
        lines = self.choices(_REPORT_LINES, k=self.randrange(5))
        text = "".join(line + self.choice(["\n", "\r\n", "\f"]) for line in lines)
        return {
            "file_id": file_id,
            "batch_no": self.choice([1, 3, 7]),
            "uploaded_at": self.instant(),
            "patient_id": self.choice([None, *_PATIENTS]),
            "file_path": self.choice(
                ["a.pdf", "b c.pdf", "é.pdf"] * 4
                + [".pdf", "_a.pdf", "a.PDF", "old/a.pdf"]
            ),
            "metadata": self.choice([None, '{"by": "post"}']),
            "content": text.encode() + self.choice([b""] * 9 + [b"\xff"]),
        }

    def event(self) -> tuple:
        props = self.choice(
            ['{"k": 1}', '{"k": -2}'] * 3 + ['{"k": 1.0}', '{"k": "1"}', "{", None]
        )
        ts = self.choice([None, datetime(2024, 1, 1), datetime(2024, 1, 2)])
        value = self.choice([None, 1.5, float("nan")])
        return (
            self.randrange(5),
            ts,
            self.choice([None, *range(6)]),
            self.choice([None, "a", "A"]),
            value,
            props,
        )


def write_edge_case_landing(landing_dir: Path, seed: int = 0, scale: int = 1) -> None:
    """Write all landing tables. A `scale` of 0 writes empty tables."""
    generator = _EdgeCaseGenerator(seed)

    def make_typed_rows(table: str) -> list[dict]:
        def make_record() -> dict:
            return generator.record(struct_type(SCHEMAS[table])) | {
                "account_id": generator.choice([1, 2])
            }

        return generator.deliveries(
            scale * (12 if table == "profile_records" else 200), make_record
        )

    known_users = (
        [(-5, "wearable", "1"), (3, "wearable", "77"), (12, "lab", "self")]
        if scale
        else []
    )
    tables = {
        **{
            DELIVERY_TABLES[resource.name]: make_typed_rows(
                DELIVERY_TABLES[resource.name]
            )
            for resource in RESOURCES
        },
        "api_pages": [generator.page(page_id) for page_id in range(300 * scale)],
        "observation_feed": generator.deliveries(200 * scale, generator.observation),
        "patient_feed": generator.deliveries(10 * scale, generator.patient),
        "lab_files": [generator.lab_file(file_id) for file_id in range(150 * scale)],
        "known_identities": [
            (*user, "old@example.test", "Old", None, None, generator.instant())
            for user in known_users
        ],
    }
    for name, rows in tables.items():
        write_landing_file(landing_dir, name, name, rows)
    events_schema = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
    pq.write_table(
        make_arrow_table(
            events_schema, [generator.event() for _ in range(200 * scale)]
        ),
        landing_dir / "events.parquet",
    )
