"""Entry point for the end-to-end campaign cycle."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mailtide.operators.sends import count_recipient_sends
from mailtide.plans import reports
from mailtide.plans.segmenting import segment
from mailtide.plans.sending import send_drafts
from mailtide.plans.training import train
from mailtide.settings import DEFAULTS, Settings, compute_digest
from mailtide.sources.store import Store, replace
from mailtide.sources.tables import (
    CAMPAIGN_DRAFTS,
    EMAIL_EVENTS,
    RECIPIENTS,
    STORED_TABLES,
)

log = logging.getLogger(__name__)


def run_campaign_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the train, segment, send, report and recommend stages, resuming an interrupted cycle.

    Each stage reads the tables committed by earlier stages. A rerun with the same settings,
    including ``as_of``, skips completed stages; different settings start a new cycle. Returns each
    recipient's new segment, matching draft count, and send counts before and after the cycle.
    """
    store = Store(spark, data_dir, settings.store_dir)
    store.create_missing(*STORED_TABLES)
    settings = dataclasses.replace(settings, store_dir=store.root)
    cycle_id = compute_digest(settings)
    if store.mark("cycle/begun") != cycle_id:
        max_event_id = store.highest_id(EMAIL_EVENTS)
        store.commit(
            marks={"cycle/begun": cycle_id, "cycle/last_earlier_event": max_event_id}
        )

    stages = {
        "trained": train,
        "segmented": segment,
        "sent": _run_send_stage,
        "reported": _report,
        "recommended": _run_recommendation_stage,
    }
    for stage_name, run_stage in stages.items():
        if store.mark(f"cycle/{stage_name}") != cycle_id:
            run_stage(store, settings, {f"cycle/{stage_name}": cycle_id})
            log.info("Cycle as of %s: %s", settings.as_of, stage_name)

    return count_recipient_sends(
        store.read(RECIPIENTS),
        store.read(CAMPAIGN_DRAFTS),
        store.read(EMAIL_EVENTS),
        store.mark("cycle/last_earlier_event"),
    )


def _run_send_stage(store: Store, settings: Settings, marks: Mapping[str, Any]) -> None:
    send_drafts(store, settings, "models")
    store.commit(marks=marks)


def _report(store: Store, settings: Settings, marks: Mapping[str, Any]) -> None:
    store.commit(*reports.build_performance_tables(store, settings), marks=marks)


def _run_recommendation_stage(
    store: Store, settings: Settings, marks: Mapping[str, Any]
) -> None:
    recommendations_df = reports.recommendations(store, settings)
    store.commit(replace(recommendations_df, reports.RECOMMENDATIONS), marks=marks)
