"""Tests for lab report file discovery, result line parsing and the parse queue."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from pulselake.plans import documents
from pulselake.plans.documents import (
    DOCUMENTS,
    PARSED,
    QUEUE,
    DocumentRun,
    ingest_documents,
)
from pulselake.queries.labs import lab_parse_dry_run
from pulselake.sources import reports
from pulselake.sources.documents import (
    decode_documents,
    landed_uploads,
    explode_pages,
    python_decoder,
    read_uploads_from_paths,
    scan_upload_folders,
    scan_uploads,
)
from pulselake.sources.fhir import OBSERVATIONS
from pulselake.sources.pdf import Word, layout_text, pdf_decoder
from pulselake.sources.resource import json_feed
from pulselake.storage.warehouse import Table
from tests.builders import (
    at,
    make_df,
    lab_file,
    write_landing_file,
    make_landed_df,
    values,
)
from tests.comparison import assert_same_rows

GLUCOSE = "GLUCOSE  95 mg/dL  65-99"
# Simulated corruption: the trailing bytes are not valid UTF-8.
CORRUPT_REPORT = GLUCOSE.encode() + b"\n\xff\xfe"

# Maps each result line to (value_num, value_text, unit, abnormal_flag, reference_low, reference_high).
EXPECTED_READINGS = {
    GLUCOSE: (95, None, "mg/dL", None, 65, 99),
    "LDL  130 mg/dL H  0 - 99 mg/dL": (130, None, "mg/dL", "H", 0, 99),
    "LDL  130 mg/dL HI  <100": (130, None, "mg/dL", "H", None, None),
    "LDL  130 H  0-99": (130, None, "H", None, 0, 99),
    "LDL  130  H  0-99": (130, None, None, None, 0, 99),
    "CRP  <0.5 mg/L  0.0-3.0": (0.5, None, "mg/L", None, 0, 3),
    "A1C  5.4 %*  4.0-5.6": (5.4, None, "%", "*", 4, 5.6),
    "WBC  6.1 x10E3/uL  3.8\N{EN DASH}10.8": (6.1, None, "x", None, None, None),
    "COUNT  1,200 cells  500-1500": (1, None, None, None, 500, 1500),
    "IRON  7\N{NO-BREAK SPACE}\N{MICRO SIGN}g/dL  1-9": (
        7,
        None,
        "\N{MICRO SIGN}g/dL",
        None,
        1,
        9,
    ),
    "IRON  7 \N{GREEK SMALL LETTER MU}g/dL  1-9": (7, None, None, None, 1, 9),
    "BASE  -2.0  -3-3": (None, "-2.0", None, None, None, None),
    "\tKETONES \tNEGATIVE  NEGATIVE  ": (None, "NEGATIVE", None, None, None, None),
}


@pytest.fixture
def uploads(spark):
    return lambda *files: landed_uploads(
        make_landed_df(spark, "lab_files", list(files))
    )


def test_values_and_ranges_are_parsed_from_cell_start(uploads):
    text = "\n".join(
        [*EXPECTED_READINGS, "GLUCOSE 95 65-99", "NOTE  fasting", "A\tB\tC", ""]
    )
    run = documents.dry_run(uploads(lab_file(1, text), lab_file(2, CORRUPT_REPORT)))
    columns = (
        "line_no",
        "value_num",
        "value_text",
        "unit",
        "abnormal_flag",
        "reference_low",
        "reference_high",
    )
    assert [row[1:] for row in values(run.results, *columns)] == list(
        EXPECTED_READINGS.values()
    )
    assert values(run.totals) == [(len(EXPECTED_READINGS), 1)]
    assert values(run.failures, "filename") == ["report2.pdf"]


def test_line_and_cell_splitting_matches_python(spark):
    rng = random.Random(1)
    tokens = ["a", "7", "\N{TEST TUBE}", " ", " ", "\t", "\xa0", "\N{EM SPACE}"] * 14
    tokens += [
        "\n",
        "\r",
        "\r\n",
        "\x0b",
        "\x1d",
        "\x85",
        "\N{LINE SEPARATOR}",
        "\N{PARAGRAPH SEPARATOR}",
    ]
    text = (
        "".join(rng.choices(tokens, k=20_000))
        + "\n"
        + "long " * 50_000
        + " " * 100_000
        + "b  c"
    )
    lines = [
        (line_no, line, re.split(r"\s\s+", line.strip()))
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    expected = [
        (line_no, line, len(cells), cells[0], cells[1], cells[-1])
        for line_no, line, cells in lines
        if cells[2:]
    ]
    assert (
        values(reports.result_lines(make_df(spark, "text STRING", [(text,)])))
        == expected
    )


def test_explode_pages_keeps_blank_pages_and_emits_error_rows(uploads):
    pages_df = explode_pages(
        decode_documents(
            uploads(lab_file(1, "a\r\n\f\f"), lab_file(2, CORRUPT_REPORT))
        ),
        ["file_id"],
    )
    expected = [
        (1, 1, "a\r\n", False),
        (1, 2, "", False),
        (1, 3, "", False),
        (2, 0, None, True),
    ]
    assert values(pages_df.drop("error")) == expected


def test_folder_scan_finds_only_top_level_report_files(spark, tmp_path):
    folder = tmp_path / "my labs [2025]"
    report_names = ["10:30 #1?.pdf", "a%2Fb+c*.pdf", "résumé 100%.pdf"]
    for name in [
        *report_names,
        "b.PDF",
        "c.txt",
        ".d.pdf",
        "_e.pdf",
        "_f=1.pdf",
        "old/g.pdf",
        "year=1/h.pdf",
    ]:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(name)
    (folder / "empty.pdf").touch()
    actual = values(
        scan_uploads(spark, str(folder), "p1"),
        "filename",
        "patient_id",
        "metadata",
        "sha256",
    )
    assert actual == [
        (name, "p1", "{}", hashlib.sha256(name.encode()).hexdigest())
        for name in report_names
    ]
    listing_df = spark.read.parquet(*scan_uploads(spark, str(folder)).inputFiles())
    assert values(listing_df, "substring_index(path, '/', -1)") == report_names
    assert scan_uploads(spark, str(tmp_path)).isEmpty()
    for name in ("c.txt", "_e.pdf", ".d.pdf", "empty.pdf", report_names[0]):
        assert values(scan_uploads(spark, str(folder / name)), "filename") == [name]


def test_multi_folder_scan_joins_file_metadata_from_manifest(spark, tmp_path):
    for name in (
        "one/a.pdf",
        "two/a.pdf",
        "two/unlisted.pdf",
        "two/old/a.pdf",
        "top.pdf",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    base_schema = "folder STRING, filename STRING, file_id BIGINT, patient_id STRING"
    rows = [
        ("one", "a.pdf", 1, "p1"),
        ("two", "a.pdf", 2, "p2"),
        ("two", "gone.pdf", 3, "p3"),
    ]
    manifest_df = make_df(
        spark,
        f"{base_schema}, batch_no INT, uploaded_at TIMESTAMP, metadata STRING",
        rows,
    )
    assert values(
        scan_upload_folders(str(tmp_path), manifest_df),
        "file_id",
        "patient_id",
        "string(pdf_data)",
    ) == [
        (None, None, "two/unlisted.pdf"),
        (1, "p1", "one/a.pdf"),
        (2, "p2", "two/a.pdf"),
    ]


def test_file_deleted_after_listing_is_reported_without_failing_run(
    warehouse, tmp_path, monkeypatch
):
    for name, content in {
        "a b%.pdf": GLUCOSE.encode(),
        "copy.pdf": GLUCOSE.encode(),
        "d.pdf": CORRUPT_REPORT,
    }.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "gone.pdf").write_text("soon gone")

    def scan_then_delete_file(*args, **kwargs):
        uploads_df = scan_uploads(*args, **kwargs)
        (tmp_path / "gone.pdf").unlink()
        return uploads_df

    monkeypatch.setattr(documents, "scan_uploads", scan_then_delete_file)
    run = ingest_documents(warehouse, str(tmp_path))
    assert run == DocumentRun(3, 1, 1)
    assert values(
        run.files, "filename", "outcome", "result_lines", "error IS NULL"
    ) == [
        ("a b%.pdf", "parsed", 1, True),
        ("copy.pdf", "duplicate", 0, True),
        ("d.pdf", "failed", 0, False),
        ("gone.pdf", "unreadable", 0, False),
    ]


def test_explicit_paths_bypass_filename_filters(spark, warehouse, tmp_path):
    (tmp_path / "_a.txt").write_text(GLUCOSE)
    (tmp_path / ".empty").touch()
    rows = [
        (str(tmp_path / name), {"batch_no": 1}) for name in ("_a.txt", ".empty", "gone")
    ]
    schema = "path STRING, arrival STRUCT<batch_no: INT>, patient_id STRING, metadata STRING, uploaded_at TIMESTAMP"
    run = ingest_documents(
        warehouse, read_uploads_from_paths(make_df(spark, schema, rows))
    )
    expected = [(".empty", "failed"), ("_a.txt", "parsed"), ("gone", "unreadable")]
    assert values(run.files, "filename", "outcome") == expected


def test_documents_are_deduplicated_and_only_failures_are_retried(warehouse, uploads):
    report = f"{GLUCOSE}\n{GLUCOSE}\f {GLUCOSE}"
    initial_df = uploads(
        lab_file(2, report, patient_id="p2"),
        lab_file(1, report),
        lab_file(3, CORRUPT_REPORT),
        lab_file(4, "hi"),
    )
    assert ingest_documents(
        warehouse, initial_df, run_time=at("2025-09-01")
    ) == DocumentRun(4, 2, 1)
    reupload_df = uploads(lab_file(0, report, batch_no=2, patient_id="p3"))
    assert ingest_documents(
        warehouse, reupload_df, run_time=at("2025-09-02")
    ) == DocumentRun(1, 0, 1)

    columns = (
        "filename",
        "parsed_at",
        "attempts",
        "result_lines",
        "observations",
        "error IS NULL",
        "pdf_data",
    )
    assert values(documents.read_documents(warehouse), *columns) == [
        ("report1.pdf", at("2025-09-01"), 1, 3, 2, True, report.encode()),
        ("report3.pdf", None, 2, 0, 0, False, CORRUPT_REPORT),
        ("report4.pdf", at("2025-09-01"), 1, 0, 0, True, b"hi"),
    ]
    assert (
        values(warehouse.table(OBSERVATIONS.table).read(), "patient_id", "value_num")
        == [("self", 95)] * 2
    )


def test_limited_run_parses_oldest_documents_and_leaves_rest_queued(warehouse, uploads):
    ingest_documents(
        warehouse,
        uploads(*[lab_file(file_id, f"T  {file_id}  1-9") for file_id in (3, 1, 2)]),
        limit=2,
    )
    assert values(
        documents.read_queued_documents(warehouse), "filename", "attempts"
    ) == [("report3.pdf", 0)]
    assert documents.parse_queue(warehouse, at("2025-09-02")) == (1, 0)
    assert values(warehouse.table(OBSERVATIONS.table).read(), "value_num") == [1, 2, 3]


def test_content_is_written_once_across_retries_and_limited_runs(
    warehouse, uploads, tmp_path
):
    files = [
        lab_file(1, CORRUPT_REPORT),
        lab_file(2, GLUCOSE),
        lab_file(2, GLUCOSE),
        lab_file(3, GLUCOSE),
        lab_file(4, "hi"),
    ]
    for limit in (1, 2, None):
        ingest_documents(warehouse, uploads(*files), limit=limit)
    parts = [pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet")]
    contents = [
        content
        for part in parts
        if "pdf_data" in part.column_names
        for content in part["pdf_data"]
    ]
    assert sorted(content.as_py() for content in contents) == [
        GLUCOSE.encode(),
        CORRUPT_REPORT,
        b"hi",
    ]
    assert documents.parse_queue(warehouse, at("2025-09-02"), max_attempts=3) == (0, 0)


def test_pdf_decoded_as_text_is_logged_and_can_be_reparsed(warehouse, uploads, caplog):
    ingest_documents(
        warehouse, uploads(lab_file(1, "%PDF-1.4\n1  0  obj"), lab_file(2, GLUCOSE))
    )
    assert "1 documents are PDFs" in caplog.text
    documents.queue_again(
        warehouse, warehouse.table(DOCUMENTS).read().filter("filename = 'report1.pdf'")
    )

    assert documents.parse_queue(
        warehouse, at("2025-09-02"), python_decoder(lambda _: 1 / 0)
    ) == (0, 1)
    assert values(warehouse.table(OBSERVATIONS.table).read(), "code_text") == [
        "1",
        "GLUCOSE",
    ]
    assert documents.parse_queue(
        warehouse, at("2025-09-03"), python_decoder(lambda _: ["LDL  9  1-9"])
    ) == (1, 0)
    assert values(warehouse.table(OBSERVATIONS.table).read(), "code_text") == [
        "GLUCOSE",
        "LDL",
    ]
    assert values(documents.read_documents(warehouse), "attempts") == [1, 3]


@pytest.mark.parametrize(
    "failing",
    [QUEUE, DOCUMENTS, OBSERVATIONS.table, PARSED],
    ids=lambda spec: spec.name,
)
def test_interrupted_run_loses_no_documents(warehouse, uploads, monkeypatch, failing):
    original_switch = Table._switch

    def switch_or_fail(table, *states):
        if table.spec == failing:
            raise OSError("stopped")
        original_switch(table, *states)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_switch", switch_or_fail)
        ingest_documents(warehouse, uploads(lab_file(1, GLUCOSE)))
    # Once its content is stored, the document does not need to be re-uploaded.
    retry_df = (
        uploads(lab_file(1, GLUCOSE)) if failing in (QUEUE, DOCUMENTS) else uploads()
    )
    assert ingest_documents(warehouse, retry_df) == DocumentRun(retry_df.count(), 1, 0)
    assert warehouse.table(OBSERVATIONS.table).read().count() == 1


def test_exported_payload_round_trips_to_same_row(warehouse, uploads):
    ingest_documents(
        warehouse,
        uploads(lab_file(1, "\n".join(["Collected: 2025-03-04", *EXPECTED_READINGS]))),
        dated=True,
    )
    stored_df = warehouse.table(OBSERVATIONS.table).read()
    feed = json_feed(
        stored_df.selectExpr(
            "'observations' AS resource", "arrival", "updated_at AS received_at", "raw"
        )
    )
    fields = [field.name for field in OBSERVATIONS.fields]
    assert_same_rows(
        OBSERVATIONS.accepted(OBSERVATIONS.decode(feed)).select(*fields),
        stored_df.select(*fields),
    )


def test_collection_time_uses_first_pattern_match_on_first_page(uploads):
    cases = {
        "Collected: soon Collected: 2025-03-04 07:30 Collected: 2025-03-05": at(
            "2025-03-04T07:30"
        ),
        "Collected: 2025-03-04  07:30": at("2025-03-04"),
        "Collected: 2025-02-30 Collected: 2025-03-04": None,
        "Collected: 2025-03-04 24:00": None,
        "collected: 2025-03-04\fCollected: 2025-03-04": None,
    }
    parsed_df = reports.extract_result_lines(
        decode_documents(uploads(*[lab_file(n, text) for n, text in enumerate(cases)]))
    )
    assert values(parsed_df, "file_id", "collected_at") == list(
        enumerate(cases.values())
    )


def test_custom_decoder_errors_are_captured_per_document(uploads):
    decoder = python_decoder(lambda content: [content.decode().upper(), None])
    pages_df = explode_pages(
        decode_documents(
            uploads(lab_file(1, "a"), lab_file(2, CORRUPT_REPORT)), decoder
        ),
        ["file_id"],
    )
    actual = values(pages_df, "file_id", "page_no", "text", "split_part(error, ':', 1)")
    assert actual == [
        (1, 1, "A", None),
        (1, 2, "", None),
        (2, 0, None, "UnicodeDecodeError"),
    ]


def test_column_gaps_are_reconstructed_from_word_bounding_boxes(warehouse, uploads):
    words = [
        Word("0.8-1.7", 300, 335, 99.5, 10),
        Word("T4", 33, 45, 100, 10),
        Word("Thyroid", 10, 45, 88, 10),
        Word("Free", 10, 30, 100, 10),
        Word("1.6", 150, 164, 101, 10),
        Word("ng/dL", 167, 192, 101, 10),
    ]
    assert layout_text(words) == "Thyroid\nFree T4  1.6 ng/dL  0.8-1.7"
    ingest_documents(
        warehouse,
        uploads(lab_file(1, b"%PDF")),
        decoder=pdf_decoder(lambda _: [[], words]),
    )
    stored_df = warehouse.table(OBSERVATIONS.table).read()
    assert values(stored_df, "code_text", "value_num", "unit", "reference_high") == [
        ("Free T4", 1.6, "ng/dL", 1.7)
    ]


def test_dry_run_logs_totals_and_failures_at_default_level(spark, tmp_path, caplog):
    write_landing_file(
        tmp_path,
        "lab_files",
        "lab_files",
        [lab_file(1, GLUCOSE), lab_file(2, CORRUPT_REPORT)],
    )
    lab_parse_dry_run(spark, str(tmp_path))
    assert caplog.messages == [
        "1 results, 1 undecodable files",
        "file 2: content is not valid UTF-8",
    ]
