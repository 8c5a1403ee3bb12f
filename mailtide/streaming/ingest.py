"""Streaming ingestion of tracking messages and contact imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtide.operators import contacts
from mailtide.operators.imports import CONTACT_FORMATS, filter_rejected_lines
from mailtide.plans.loading import LOADED_MESSAGES, REJECTED_CONTACTS, append_events
from mailtide.settings import DEFAULTS, Settings
from mailtide.sources.scratch import stage
from mailtide.sources.store import Change, Store, append, upsert
from mailtide.sources.tables import EVENT_FEED, RECIPIENT_IMPORTS, RECIPIENTS, Table
from mailtide.streaming.runner import read_stream, run_stream

# The import line last applied to each upserted recipient. stored_id is null for inserts.
APPLIED_LINES = Table(
    "applied_lines",
    "line_no bigint, recipient_id bigint, stored_id bigint",
    key=("recipient_id",),
)


def stream_load_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Continuously append the tracking feed to the event log with exactly-once semantics.

    Deduplication state is shared with ``load_events``, so either job can run after the other.
    """
    store = Store(spark, data_dir, settings.store_dir)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        return [append_events(store, batch_df)]

    feed = read_stream(store, EVENT_FEED, settings.streaming)
    run_stream(store, "load_events", feed, process_batch, settings.streaming)
    return store.read(LOADED_MESSAGES)


def stream_load_recipients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Continuously upsert contact import lines into the recipients table, matching on email.

    The highest ``line_no`` per email takes precedence regardless of arrival order, and assigned ids
    are stable. Only recipients affected by a batch are written. Returns the upserted recipients.
    """
    store = Store(spark, data_dir, settings.store_dir)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        matched = contacts.match_contacts(batch_df, store.read(RECIPIENTS))
        latest_lines = stage(
            contacts.drop_superseded(matched, store.read(APPLIED_LINES))
        )
        updates = contacts.assign_recipient_ids(
            latest_lines, store.highest_id(RECIPIENTS)
        )
        return [
            upsert(updates, RECIPIENTS, APPLIED_LINES),
            append(filter_rejected_lines(batch_df, CONTACT_FORMATS), REJECTED_CONTACTS),
        ]

    import_lines = read_stream(store, RECIPIENT_IMPORTS, settings.streaming)
    run_stream(
        store, "load_recipients", import_lines, process_batch, settings.streaming
    )
    non_key_columns = [name for name in RECIPIENTS.columns if name != "recipient_id"]
    upserted = store.read(APPLIED_LINES).join(store.read(RECIPIENTS), "recipient_id")
    return upserted.select(*APPLIED_LINES.columns, *non_key_columns)
