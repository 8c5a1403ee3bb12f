"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from mailtide.plans import loading_sql, reports_sql, targeting, training, training_sql
from mailtide.settings import Streaming, Training
from mailtide.sources.store import Store
from mailtide.sources.tables import (
    EMAIL_EVENTS,
    EVENT_FEED,
    RECIPIENT_IMPORTS,
    RECIPIENTS,
)
from mailtide.streaming import ingest, monitors, monitors_sql, scoring
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    query,
    stopped_after,
    collect_sorted_tuples,
    value,
    write_tables,
)


def run_stream_with_restarts(spark, job, table, base_dir, settings):
    """Stream a table as three out-of-order files, crashing just before and just after a commit.

    The later files have their modification times backdated by years, as if restored from an archive.
    """
    rows_by_table = generate_edge_case_rows()
    first_chunk, *later_chunks = (
        rows_by_table[table.name][start::3] for start in range(3)
    )
    data_dir = write_tables(
        base_dir / "data", **{**rows_by_table, table.name: first_chunk}
    )
    initial_result = job(spark, data_dir, settings).toArrow()
    for chunk in later_chunks:
        os.utime(add_parquet_file(data_dir, table, chunk), (10**9, 10**9))
    with stopped_after(commits=0):
        job(spark, data_dir, settings)
    with stopped_after(commits=0, published=True):
        job(spark, data_dir, settings)
    return data_dir, initial_result, job(spark, data_dir, settings)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (monitors.stream_top_send_hours, EMAIL_EVENTS, reports_sql.TOP_SEND_HOURS),
        (
            monitors.stream_segment_engagement,
            EMAIL_EVENTS,
            reports_sql.SEGMENT_ENGAGEMENT,
        ),
        (monitors.stream_campaign_windows, EVENT_FEED, monitors_sql.CAMPAIGN_WINDOWS),
        (monitors.stream_send_outcomes, EVENT_FEED, monitors_sql.SEND_OUTCOMES),
        (scoring.stream_training_rows, EVENT_FEED, training_sql.FEED_TRAINING_ROWS),
    ],
    ids=["top_hours", "segments", "windows", "outcomes", "training_rows"],
)
def test_stream_result_matches_batch_query(spark, tmp_path, lasting, job, table, sql):
    data_dir, initial_result, final_result = run_stream_with_restarts(
        spark, job, table, tmp_path, lasting
    )
    assert initial_result.num_rows > 0
    assert_same_rows(final_result, query(data_dir, sql))


def test_import_row_matches_lowest_recipient_id_for_duplicate_email(spark, tmp_path):
    existing_recipients = [
        {"recipient_id": recipient_id, "email": "twice"} for recipient_id in (8, 3)
    ]
    import_rows = [{"line_no": 1, "email": "twice"}]
    data_dir = write_tables(
        tmp_path, recipients=existing_recipients, recipient_imports=import_rows
    )
    merged = ingest.stream_load_recipients(spark, data_dir)
    assert collect_sorted_tuples(
        merged.select("line_no", "recipient_id", "stored_id")
    ) == [(1, 3, 3)]


def test_late_send_event_shifts_attribution_window(spark, tmp_path, lasting):
    data_dir = write_tables(tmp_path / "data")
    start_time = datetime(2024, 1, 1)
    sequence_numbers = iter(range(100))

    def ingest_and_get_outcomes(event_type, offset_hours):
        event_time = start_time + timedelta(hours=offset_hours)
        add_parquet_file(
            data_dir,
            EVENT_FEED,
            [
                (
                    next(sequence_numbers),
                    start_time,
                    1,
                    1,
                    event_type,
                    event_time,
                    None,
                    None,
                )
            ],
        )
        return collect_sorted_tuples(
            monitors.stream_send_outcomes(spark, data_dir, lasting).select("outcome")
        )

    assert ingest_and_get_outcomes("click", 172) == []
    assert ingest_and_get_outcomes("open", 50) == []
    assert ingest_and_get_outcomes("sent", 100) == [("click",)]
    assert ingest_and_get_outcomes("sent", 99) == [("sent",)]
    assert ingest_and_get_outcomes("sent", 50) == [("open",)]
    assert ingest_and_get_outcomes("sent", 171) == [("open",)]


def test_send_decisions_pin_initial_models_and_are_written_exactly_once(
    spark, tmp_path, lasting
):
    rows_by_table = generate_edge_case_rows()
    recipients = rows_by_table["recipients"]
    data_dir = write_tables(
        tmp_path / "data", **{**rows_by_table, "recipients": recipients[:40]}
    )
    scoring.stream_send_decisions(spark, data_dir, lasting)
    add_parquet_file(data_dir, RECIPIENTS, recipients[40:])
    expected = targeting.predict_optimal_time(spark, data_dir, lasting).toArrow()

    training.train_response_models(
        spark, data_dir, replace(lasting, training=Training(trees=1))
    )
    add_parquet_file(data_dir, RECIPIENTS, recipients[:5])
    with stopped_after(commits=0, published=True):
        scoring.stream_send_decisions(spark, data_dir, lasting)
    decisions = scoring.stream_send_decisions(spark, data_dir, lasting)
    assert_same_rows(decisions.drop("sent", "reason"), expected)


def test_polling_stream_runs_until_stopped(spark, awkward_tables, lasting):
    polling_settings = replace(lasting, streaming=Streaming(poll_seconds=0.5))
    with stopped_after(commits=0, published=True):
        monitors.stream_top_send_hours(spark, awkward_tables, polling_settings)
    published = Store(spark, awkward_tables, lasting.store_dir).read(
        monitors.TOP_SEND_HOURS
    )
    assert_same_rows(published, query(awkward_tables, reports_sql.TOP_SEND_HOURS))
    assert not spark.streams.active


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        monitors.stream_campaign_windows(spark, str(tmp_path))


def test_stream_reads_partitioned_input_tables(
    spark, awkward_tables, tmp_path, lasting
):
    data_dir = str(tmp_path / "data")
    for table in (EMAIL_EVENTS, EVENT_FEED):
        input_df = Store(spark, awkward_tables).read(table)
        df_with_month = input_df.selectExpr("*", "month(event_time) AS month")
        df_with_month.write.partitionBy("month", "ip_address").parquet(
            f"{data_dir}/{table.file_name}"
        )
    single_batch_settings = replace(lasting, streaming=Streaming())
    ingest.stream_load_events(spark, data_dir, single_batch_settings)
    expected_sql = f"""
        FROM email_events UNION ALL SELECT * EXCLUDE (feed_seq) FROM ({loading_sql.LOADED_MESSAGES})
    """
    stored_events = Store(spark, data_dir, lasting.store_dir).read(EMAIL_EVENTS)
    assert_same_rows(stored_events, query(awkward_tables, expected_sql))


def test_late_duplicates_do_not_rewrite_unchanged_daily_partitions(
    spark, tmp_path, lasting
):
    def make_message(day):
        event_time = datetime(2024, 1, day, 9)
        return (day, event_time, 1, 1, "open", event_time, None, None)

    data_dir = write_tables(tmp_path / "data", event_feed=[make_message(1)])
    first_day_files = monitors.stream_campaign_windows(
        spark, data_dir, lasting
    ).inputFiles()
    for day in range(2, 18):
        add_parquet_file(
            data_dir, EVENT_FEED, [make_message(day), make_message(day // 2)]
        )
    final_result = monitors.stream_campaign_windows(spark, data_dir, lasting)
    assert_same_rows(final_result, query(data_dir, monitors_sql.CAMPAIGN_WINDOWS))
    assert set(first_day_files) < set(final_result.inputFiles())
    written_files = Path(lasting.store_dir, monitors.CAMPAIGN_WINDOWS.name).rglob(
        "*.parquet"
    )
    assert len(list(written_files)) == 17, "each day is written once"
