"""Staging and checkpointing of intermediate results on storage that survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mailtide.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STEPS_PER_CHECKPOINT = 10

_staged_in_scope: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "staged_in_scope"
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder inside the shared one that ``spark.checkpoint.dir`` names.

    It is also where checkpoints go. Only a session on a single machine may leave the setting
    out, and then gets a local temporary folder, which is removed when Python ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir:
        if not (
            current_dir
            and current_dir.startswith(f"{files.qualify_path(spark, shared_dir)}/")
        ):
            sc.setCheckpointDir(shared_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="mailtide-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the scratch directory and read them back.

    This truncates lineage, so executor loss causes a re-read instead of recomputation. Parquet
    also provides size statistics for join planning and allows column pruning in later steps.
    """
    spark = rows.sparkSession
    staging_dir = files.TemporaryFolder(spark, get_scratch_dir(spark))
    _staged_in_scope.get([]).append(staging_dir)
    return files.write_parquet(rows, f"{staging_dir.path}/rows", *partition_by)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged inside the block on exit, so it does not accumulate in long loops."""
    staging_dirs: list[files.TemporaryFolder] = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``stage``, this preserves partitioning and row order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


class IterationCache:
    """Caches the latest state of an iteration and checkpoints it periodically to truncate lineage.

    Older states and checkpoints are released as the iteration advances, and the rest on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        get_scratch_dir(spark)
        self._spark = spark
        self._steps = 0
        self._cached: list[RDD] = []
        self._checkpoints: list[files.TemporaryCheckpoint] = []

    def __enter__(self) -> IterationCache:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def advance(self, state: RDD) -> RDD:
        """Lazily cache the next state. The previous state must already be materialized."""
        self._release(keep=1)
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._steps += 1
        if self._steps % STEPS_PER_CHECKPOINT == 0:
            self._checkpoints.append(files.TemporaryCheckpoint(self._spark, state))
        return state

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            self._checkpoints.pop(0).remove()
