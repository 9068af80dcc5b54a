"""Streaming jobs that keep the raw tables, the document store and the identity table up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pulselake.plans.canonical import extract_all_user_references
from pulselake.plans.documents import ingest_documents
from pulselake.plans.identity import register_users
from pulselake.plans.wearable import ingest_pages
from pulselake.sources.documents import Decoder, text_layer
from pulselake.sources.landing import decode_landed
from pulselake.sources.wearable import PROFILE
from pulselake.storage.warehouse import Warehouse


def raw_tables(warehouse: Warehouse, pages: DataFrame) -> DataStreamWriter:
    """Upsert API pages into the six raw tables, keeping each record's latest arrival regardless of file order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_pages(warehouse, batch_df)

    return pages.writeStream.foreachBatch(process_batch)


def ingest_new_documents(
    warehouse: Warehouse, uploads: DataFrame, decoder: Decoder = text_layer
) -> DataStreamWriter:
    """Store and parse each distinct uploaded report once. Reports that fail remain queued.

    `uploads` comes from `watch_uploads`, or from `landed_uploads` on a stream of landed files.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_documents(warehouse, batch_df, decoder=decoder)

    return uploads.writeStream.foreachBatch(process_batch)


def identity_registry(
    warehouse: Warehouse, profile_records: DataFrame
) -> DataStreamWriter:
    """Register wearable users as their profiles arrive. IDs are stored in the table, not in the checkpoint."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        register_users(
            warehouse,
            extract_all_user_references({PROFILE: decode_landed(batch_df, PROFILE)}),
        )

    return profile_records.writeStream.foreachBatch(process_batch)
