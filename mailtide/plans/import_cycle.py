"""Import pipeline that loads all pending inputs into a store."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from mailtide.operators import counters, segments
from mailtide.plans import loading
from mailtide.plans.upkeep import count_new_messages
from mailtide.settings import DEFAULTS, Settings, compute_digest
from mailtide.sources import files, tables
from mailtide.sources.store import Change, Store, replace, upsert
from mailtide.sources.tables import (
    CAMPAIGNS,
    EMAIL_EVENTS,
    EVENT_FEED,
    RECIPIENTS,
    Table,
)

INPUT_TABLES = (
    tables.RECIPIENT_IMPORTS,
    tables.CAMPAIGN_IMPORTS,
    tables.RESPONSE_IMPORTS,
    EVENT_FEED,
    tables.SEGMENT_MOVES,
)


def run_import_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load contacts, campaign history and the feed, then update counters, segments and totals.

    Each stage reads the output of the previous stages. As long as the input files are unchanged,
    a restart or rerun skips completed stages. Returns every recipient and campaign with its final
    metrics and an ``is_new`` flag.
    """
    initial_store = Store(spark, data_dir, settings.store_dir)
    initial_store.create_missing(*tables.STORED_TABLES)
    settings = dataclasses.replace(settings, store_dir=initial_store.root)
    # Both loaders are idempotent: they detect previously loaded exports by content.
    loading.load_recipients(spark, data_dir, settings)
    loading.load_campaign_responses(spark, data_dir, settings)

    store = Store(spark, data_dir, settings.store_dir)
    input_digest = compute_digest(
        [
            files.get_path_signature(spark, store.given_path(table))
            for table in INPUT_TABLES
        ]
    )
    stages = {
        "events": _load_feed,
        "counters": _update_recipient_counters,
        "moves": _apply_segment_moves,
        "totals": _backfill_campaign_totals,
    }
    for stage_name, build_changes in stages.items():
        if store.mark(f"imports/{stage_name}") != input_digest:
            store.commit(
                *build_changes(store), marks={f"imports/{stage_name}": input_digest}
            )
    recipient_summary = _summarize_table(
        store, RECIPIENTS, "segment", "last_contact_date"
    )
    return recipient_summary.unionByName(
        _summarize_table(store, CAMPAIGNS, "target_segment", "sent_date")
    )


def _load_feed(store: Store) -> list[Change]:
    return [loading.append_events(store, store.read(EVENT_FEED))]


def _update_recipient_counters(store: Store) -> list[Change]:
    recipients, counted_messages_change = count_new_messages(
        store, store.read(EVENT_FEED)
    )
    return [replace(recipients, RECIPIENTS), counted_messages_change]


def _apply_segment_moves(store: Store) -> list[Change]:
    updated_recipients = segments.apply_moves(
        store.read(RECIPIENTS), store.read(tables.SEGMENT_MOVES)
    )
    return [replace(updated_recipients, RECIPIENTS)]


def _backfill_campaign_totals(store: Store) -> list[Change]:
    event_totals = counters.logged_totals(store.read(EMAIL_EVENTS))
    backfilled_campaigns = counters.fill_campaign_totals(
        store.read(CAMPAIGNS), event_totals
    )
    return [upsert(backfilled_campaigns.filter("changed"), CAMPAIGNS)]


def _summarize_table(
    store: Store, table: Table, segment: str, mail_date: str
) -> DataFrame:
    (key,) = table.key
    source_store = Store(store.spark, store.data_dir)
    source_df = (
        source_store.read(table)
        if source_store.has(table)
        else table.empty(store.spark)
    )
    return (
        store.read(table)
        .join(source_df.select(key, lit(True).alias("was_given")), key, "left")
        .join(store.read(EMAIL_EVENTS).groupBy(key).count(), key, "left")
        .select(
            lit(table.name).alias("table_name"),
            col(key).alias("row_id"),
            isnull("was_given").alias("is_new"),
            col(segment).alias("segment"),
            col(mail_date).alias("mail_date"),
            "total_opens",
            "total_clicks",
            zeroifnull("count").alias("logged_events"),
        )
    )
