"""Tests for bootstrap, deletion, reset and retention, and the CLI that runs the jobs."""

import json
import sys
from types import SimpleNamespace

import pytest

from pulselake import cli
from pulselake.operators.merge import upsert_latest
from pulselake.sources.wearable import RECOVERIES
from tests.builders import at, deliveries, write_landing_file, page, payload, values


@pytest.fixture
def command(spark, warehouse, tmp_path, monkeypatch):
    """Return a CLI runner backed by a small landing zone and a directory with one lab report."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    sleeps = [
        {"id": key, "user_id": 1, "start": f"2025-09-{day}T03:00:00Z"}
        for key, day in (("a", 10), ("b", 11))
    ]
    pages = [
        page(1, "sleeps", sleeps[:1]),
        page(2, "sleeps", sleeps[1:], batch_no=2, daily_refresh=True),
    ]
    tables = {
        "api_pages": pages,
        "patient_feed": [payload(1, {"id": "p"})],
        "observation_feed": [
            payload(1, {"id": "o", "subject": {"reference": "Patient/p"}})
        ],
        "known_identities": [
            {"internal_user_id": 5, "source_system": "lab", "source_user_id": "p"}
        ],
    }
    for name, rows in tables.items():
        write_landing_file(tmp_path / "landing", name, name, rows)
    (tmp_path / "labs").mkdir()
    (tmp_path / "labs" / "report.pdf").write_text("GLUCOSE  95 mg/dL  65-99")
    paths = {
        "warehouse": warehouse.root,
        "landing": tmp_path / "landing",
        "labs": tmp_path / "labs",
    }
    return lambda line: cli.main([arg.format(**paths) for arg in line.split()])


def test_exit_code_reflects_check_results(command, warehouse, capsys):
    assert command("daily-update {warehouse} {landing} --batch 1") == 0
    assert command("full-refresh {warehouse} {landing} --labs {labs}") == 0
    assert values(warehouse.read("marts.sleep_sessions"), "sleep_id") == ["a", "b"]
    # The report's result has no timestamp, so only a rebuild loads it.
    assert command("update-marts {warehouse} --select lab_results --rebuild") == 0
    assert command("check {warehouse}") == 1
    assert "lab_results.collected_at not_null: 1" in capsys.readouterr().err


def test_each_job_has_a_command(command, warehouse):
    lines = [
        "bootstrap {warehouse}",
        "ingest {warehouse} {landing} --resources sleeps --since 2025-09-11",
        "ingest-lab-feeds {warehouse} {landing}",
        "parse-reports {labs}",
        "ingest-reports {warehouse} {labs} --patient-id q",
        "import-known-identities {warehouse} {landing}",
        "load-canonical {warehouse} {landing}",
        "delete-window {warehouse} 2025-01-01 2025-01-02",
        "queue-again {warehouse} --sha256 00",
        "show-queue {warehouse}",
        "unused-folders {warehouse}",
    ]
    assert [command(line) for line in lines] == [0] * len(lines)
    assert values(warehouse.read("wearable_raw.sleeps"), "id") == ["b"]
    assert command("reset {warehouse} --including-users") == 0
    assert warehouse.read("wearable_raw.sleeps").count() == 0
    assert values(warehouse.read("lab_raw.observations"), "patient_id") == ["p", "q"]
    assert values(warehouse.read("unified.sleep_sessions"), "internal_user_id") == [
        6,
        6,
    ]


def test_daily_update_loads_missed_batch_and_forwards_report_options(
    command, warehouse, tmp_path
):
    (tmp_path / "labs" / "report.pdf").write_text(
        "Collected: 2025-09-01\nGLUCOSE  95 mg/dL  65-99"
    )
    assert (
        command(
            "daily-update {warehouse} {landing} --labs {labs} --dated --patient-id q"
        )
        == 0
    )
    assert values(warehouse.read("marts.sleep_sessions"), "sleep_id") == ["a", "b"]
    assert values(warehouse.read("marts.lab_results"), "user_id", "collected_at") == [
        ("q", at("2025-09-01"))
    ]


@pytest.mark.parametrize(
    "line", ["parse-reports {labs}", "ingest-reports {warehouse} {labs}"]
)
def test_reports_every_undecodable_file(command, tmp_path, capsys, line):
    filenames = [f"damaged{index}.pdf" for index in range(25)]
    for name in filenames:
        # Simulate corruption with a byte that is not valid UTF-8.
        (tmp_path / "labs" / name).write_bytes(name.encode() + b"\xff")
    assert command(line) == 0
    stdout = capsys.readouterr().out
    assert (
        all(name in stdout for name in filenames)
        and stdout.count("not valid UTF-8") == 25
    )


def test_identity_import_after_registration_is_rejected_before_any_write(
    command, warehouse, capsys
):
    assert command("load-canonical {warehouse} {landing}") == 0
    files_before = warehouse.read("unified.user_identity").inputFiles()
    assert command("import-known-identities {warehouse} {landing}") == 1
    assert "other_id" in capsys.readouterr().out
    assert warehouse.read("unified.user_identity").inputFiles() == files_before


def test_fetch_ingest_uses_page_function_from_import_path(
    command, warehouse, monkeypatch, capsys
):
    def get_page(account_id, resource, query, token):
        body = {
            "records": [{"id": "a", "nap": token == "t"}],
            "next_token": None if token else "t",
        }
        return (200, json.dumps(body)) if resource == "sleeps" else (401, None)

    monkeypatch.setitem(sys.modules, "service", SimpleNamespace(get_page=get_page))
    options = "service:get_page 1 --resources sleeps profile"
    assert (
        command(f"fetch-ingest {{warehouse}} {{landing}}/api_pages.parquet {options}")
        == 0
    )
    assert values(warehouse.read("wearable_raw.sleeps"), "id", "nap") == [("a", True)]
    assert "profile\t0\tbroken\thttp status 401" in capsys.readouterr().out


def test_daily_fetch_and_backfill_commands_update_catalog(spark, command, monkeypatch):
    monkeypatch.setitem(
        sys.modules, "service", SimpleNamespace(get_page=lambda *_: (200, ""))
    )
    options = "service:get_page 3 --resources sleeps --daily-refresh --run-time 2025-09-11T01:00 --catalog daily_"
    assert (
        command(f"fetch-ingest {{warehouse}} {{landing}}/api_pages.parquet {options}")
        == 0
    )
    assert (
        command(
            "backfill {warehouse} {landing} 2 1 --resources sleeps --catalog daily_"
        )
        == 0
    )
    assert command("publish {warehouse} --catalog again_") == 0
    assert [
        values(spark.table(f"{prefix}_wearable_raw.sleeps"), "id")
        for prefix in ("daily", "again")
    ] == [["b"]] * 2


def test_fetch_update_loads_from_api_and_retry_recovers_failed_account(
    spark, command, warehouse, tmp_path, monkeypatch, capsys
):
    def run_update(batch_no: int, failing_account: int, options: str = "") -> int:
        def get_page(account_id, resource, query, token):
            if account_id == failing_account:
                raise TimeoutError("no answer")
            sleep = {
                "id": f"s{account_id}",
                "user_id": account_id,
                "start": f"{query.since:%F}T0{account_id}:00:00Z",
            }
            return 200, json.dumps({"records": [sleep]})

        monkeypatch.setitem(sys.modules, "service", SimpleNamespace(get_page=get_page))
        fetch_args = (
            f"{tmp_path}/accounts service:get_page {batch_no} --resources sleeps"
        )
        return command(
            f"fetch-update {{warehouse}} {fetch_args} --run-time 2025-09-12T01:00 {options}"
        )

    spark.range(1, 3).toDF("account_id").write.parquet(str(tmp_path / "accounts"))
    assert run_update(1, failing_account=2) == 0
    assert "TimeoutError: no answer" in capsys.readouterr().out
    assert values(warehouse.read("marts.sleep_sessions"), "sleep_id") == ["s1"]
    assert run_update(2, failing_account=1, options="--retry 1") == 0
    assert values(warehouse.read("marts.sleep_sessions"), "sleep_id") == ["s1", "s2"]
    logged_failures = values(
        warehouse.read("meta.failed_fetches"), "batch_no", "account_id", "since"
    )
    assert logged_failures == [(1, 2, at("2025-09-11"))]
