"""Cluster utilities for the operators: ship code to executors and free shuffle disk space."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import mailtide
from mailtide.sources import files, scratch

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, unless it was already loaded from an archive."""
    package_dir = Path(mailtide.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    temp_dir = files.TemporaryFolder(spark, scratch.get_scratch_dir(spark))
    path = f"{files.make_unique_path(temp_dir.path, package_dir.name)}.zip"
    files.create(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, deleting its shuffle files.

    Otherwise, corpus-sized shuffle files would accumulate until the next garbage collection.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return scratch.stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
