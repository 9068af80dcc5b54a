"""Tests for listing and reading files on the executors."""

import pyarrow as pa

from pulselake.sources.documents import scan_upload_folders, scan_uploads
from pulselake.sources.files import has_arrow_filesystem, read_file_batches
from tests.builders import make_df, values

MANIFEST_SCHEMA = """folder STRING, filename STRING, file_id BIGINT, patient_id STRING, batch_no INT, uploaded_at TIMESTAMP,
    metadata STRING"""


def test_py4j_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def count_and_send(command: str, *args, **kwargs):
        call_counts[-1] += command.startswith("c\n")
        return original_send(command, *args, **kwargs)

    for file_count in (3, 3000):
        (tmp_path / str(file_count)).mkdir()
        for index in range(file_count):
            (tmp_path / str(file_count) / f"{index}.pdf").write_text("x")
        call_counts.append(0)
        monkeypatch.setattr(client, "send_command", count_and_send)
        assert (
            scan_uploads(spark, str(tmp_path / str(file_count)))
            .filter("size_bytes = 1")
            .count()
            == file_count
        )
    assert 0 < call_counts[1] < call_counts[0] + 50


def test_unreadable_file_yields_error_row_with_manifest_metadata(spark, tmp_path):
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "good.pdf").write_text("x")
    (tmp_path / "one" / "dangling.pdf").symlink_to(tmp_path / "nowhere")
    manifest_df = make_df(
        spark, MANIFEST_SCHEMA, [("one", "good.pdf", 1), ("one", "dangling.pdf", 2)]
    )
    uploads_df = scan_upload_folders(str(tmp_path), manifest_df)
    columns = ("file_id", "size_bytes", "split_part(read_error, ':', 1)")
    assert values(uploads_df, *columns) == [
        (1, 1, None),
        (2, None, "FileNotFoundError"),
    ]


def test_folder_listing_failure_yields_error_row(spark, tmp_path):
    missing_dir = str(tmp_path / "missing")
    for df in (
        scan_uploads(spark, missing_dir),
        scan_upload_folders(missing_dir, make_df(spark, MANIFEST_SCHEMA, []), levels=2),
    ):
        assert values(df, "filename", "split_part(read_error, ':', 1)") == [
            ("missing", "FileNotFoundError")
        ]


def test_read_file_batches_flushes_at_byte_threshold(tmp_path):
    sizes = [400, 400, 400, 5000, 0, 400]
    for index, size in enumerate(sizes):
        (tmp_path / str(index)).write_bytes(bytes(size))
    paths = pa.record_batch(
        {"path": [*[str(tmp_path / str(index)) for index in range(len(sizes))], None]}
    )
    batches = [
        batch["content"].to_pylist()
        for batch in read_file_batches(iter([paths]), batch_bytes=1000)
    ]
    assert batches == [[bytes(400)] * 3, [bytes(5000)], [b"", bytes(400), None]]


def test_hadoop_only_uri_scheme_falls_back_to_spark_reader(spark, tmp_path):
    for name in ("a.pdf", "b.txt", "old/c.pdf"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.uploads.link./labs", tmp_path.as_uri()
    )
    folder = "viewfs://uploads/labs"
    assert not has_arrow_filesystem(folder)
    assert values(scan_uploads(spark, folder), "string(pdf_data)") == ["a.pdf"]
    assert values(scan_uploads(spark, f"{folder}/b.txt"), "string(pdf_data)") == [
        "b.txt"
    ]
