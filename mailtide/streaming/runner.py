"""Read a table as a stream and commit each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from mailtide.settings import Streaming
from mailtide.sources import files
from mailtide.sources.scratch import staging_scope
from mailtide.sources.store import Change, Store
from mailtide.sources.tables import Table

# By default, Spark ignores files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_stream(store: Store, table: Table, config: Streaming) -> DataFrame:
    """Stream a table's files from the data directory, using its declared schema."""
    path = store.given_path(table)
    if files.is_file(store.spark, path):
        # The file source accepts a directory or a glob, but not the path of a single file.
        path = f"{store.data_dir}/{{{table.file_name}}}"
    reader = store.spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=config.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(path).select(table.columns)


def run_table_stream(
    store: Store,
    stream_name: str,
    table: Table,
    columns: Sequence[str],
    process_batch: Callable[[DataFrame], Sequence[Change]],
    config: Streaming,
    reset_state: Callable[[], Sequence[Change]] = list,
) -> None:
    """Apply ``run_stream`` to a stored table that other jobs may append to or rewrite.

    Rows committed since the last run are processed first, as one catch-up batch. The store has a
    single writer, so no other job can commit while the stream runs. If the table was rewritten, the
    changes from ``reset_state`` are committed and the whole table is reprocessed. Source files in
    the data directory are streamed for as long as the table includes them.
    """
    paths_key = f"stream/{stream_name}/paths"
    source_paths = [store.given_path(table)]
    tracked_paths = store.mark(paths_key, source_paths)
    if not store.only_appended_since(table, tracked_paths):
        tracked_paths = []
        store.commit(*reset_state(), marks={paths_key: tracked_paths})
    if tracked_paths != store.paths(table):
        with staging_scope():
            backlog_df = store.read(table, skip_paths=len(tracked_paths)).select(
                *columns
            )
            store.commit(
                *process_batch(backlog_df), marks={paths_key: store.paths(table)}
            )
    if tracked_paths[:1] == source_paths:
        stream_df = read_stream(store, table, config).select(*columns)
        run_stream(store, stream_name, stream_df, process_batch, config)


def run_stream(
    store: Store,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], Sequence[Change]],
    config: Streaming,
) -> None:
    """Commit the changes for each micro-batch of ``stream_df`` until the query terminates.

    The batch id is committed atomically with the changes, which makes retries idempotent. When
    Spark replays the last batch from its checkpoint, the id shows whether it was already applied.
    """
    last_batch_key = f"stream/{stream_name}/last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.mark(last_batch_key, -1):
            with staging_scope():
                store.commit(*process_batch(batch_df), marks={last_batch_key: batch_id})

    checkpoint_dir = f"{store.root}/_streams/{stream_name}"
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(commit_batch)
    if config.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.poll_seconds} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
