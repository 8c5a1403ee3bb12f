"""Tests for the store and the scratch directory."""

import json
from pathlib import Path
from unittest import mock

import pytest

from mailtide.session import parallel_map
from mailtide.sources import files
from mailtide.sources.scratch import stage, staging_scope, get_scratch_dir
from mailtide.sources.store import Store, append, replace, upsert
from mailtide.sources.tables import IDS_PER_PARTITION, Table
from tests.support import (
    add_parquet_file,
    make_dataframe,
    stopped_after,
    collect_sorted_tuples,
)

NOTES = Table("notes", "id bigint, note string", key=("id",), given=True)
SOURCES = Table("sources", "id bigint, source string")


@pytest.fixture
def reopen(spark, tmp_path):
    add_parquet_file(tmp_path / "data", NOTES, [(1, "given"), (2, "given")])
    return lambda: Store(spark, str(tmp_path / "data"), str(tmp_path / "store"))


def make_notes_df(spark, *rows):
    return make_dataframe(spark, NOTES, rows)


def test_commits_overlay_input_table_without_modifying_its_files(
    spark, tmp_path, reopen
):
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "data").rglob("*/*.parquet")
    }
    reopen().commit(append(make_notes_df(spark, (3, "added")), NOTES))
    reopen().commit(upsert(make_notes_df(spark, (1, "first"), (4, "first")), NOTES))
    reopen().commit(upsert(make_notes_df(spark, (4, None), (3, "second")), NOTES))

    assert collect_sorted_tuples(reopen().read(NOTES)) == [
        (1, "first"),
        (2, "given"),
        (3, "second"),
        (4, None),
    ]
    assert {
        path: path.read_bytes() for path in (tmp_path / "data").rglob("*/*.parquet")
    } == original_files


def test_read_is_isolated_from_later_commits(spark, reopen):
    store = reopen()
    snapshot = store.read(NOTES)
    store.commit(replace(make_notes_df(spark, (9, "only")), NOTES))
    assert (snapshot.count(), collect_sorted_tuples(store.read(NOTES))) == (
        2,
        [(9, "only")],
    )


def test_crash_before_publish_commits_no_rows_or_markers(spark, reopen):
    with stopped_after(commits=0):
        reopen().commit(
            replace(make_notes_df(spark, (9, "lost")), NOTES), marks={"done": True}
        )
    assert collect_sorted_tuples(reopen().read(NOTES)) == [(1, "given"), (2, "given")]
    assert reopen().mark("done") is None


def test_concurrent_writer_is_rejected(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.commit(append(make_notes_df(spark, (3, "first")), NOTES))
    with pytest.raises(RuntimeError, match="Another job"):
        second_writer.commit(append(make_notes_df(spark, (3, "second")), NOTES))
    assert collect_sorted_tuples(reopen().read(NOTES).filter("id = 3")) == [
        (3, "first")
    ]


def test_append_to_two_tables_shares_data_files(spark, reopen):
    df = make_dataframe(
        spark, "id bigint, note string, source string", [(3, "added", "export")]
    )
    reopen().commit(append(df, NOTES, SOURCES))
    assert collect_sorted_tuples(reopen().read(SOURCES)) == [(3, "export")]
    assert reopen().paths(SOURCES) == reopen().paths(NOTES)[1:]


def test_append_rejects_schema_mismatch(spark):
    with pytest.raises(ValueError, match="lack the columns"):
        append(make_dataframe(spark, "id int, note string", [(3, "wrong type")]), NOTES)


def test_upsert_rewrites_only_affected_partitions(spark, reopen):
    high_id = 3 * IDS_PER_PARTITION
    reopen().commit(upsert(make_notes_df(spark, (1, "edit"), (high_id, "far")), NOTES))
    input_path, low_partition_path, high_partition_path = reopen().paths(NOTES)
    reopen().commit(upsert(make_notes_df(spark, (2, "edit")), NOTES))
    store = reopen()
    assert store.paths(NOTES)[:2] == [
        input_path,
        high_partition_path,
    ] and low_partition_path not in store.paths(NOTES)
    assert collect_sorted_tuples(store.read(NOTES)) == [
        (1, "edit"),
        (2, "edit"),
        (high_id, "far"),
    ]
    assert collect_sorted_tuples(store.at(1).read(NOTES)) == [
        (1, "edit"),
        (2, "given"),
        (high_id, "far"),
    ]
    (scanned_file,) = store.read_touched(
        NOTES, make_notes_df(spark, (high_id + 1, None))
    ).inputFiles()
    assert "partition=3" in scanned_file


def test_store_opens_latest_version_after_each_commit(reopen):
    for version in range(1, 19):
        reopen().commit(marks={"number": version})
        assert reopen().mark("number") == reopen().version == version


def test_highest_id_tracks_appends_and_overwrites(spark, tmp_path, reopen):
    store = reopen()
    assert store.highest_id(NOTES) == 2
    store.commit(append(make_notes_df(spark, (2**40, "added")), NOTES))
    manifest = json.loads(
        next((tmp_path / "store" / "_manifests").glob("*.json")).read_text()
    )
    assert [
        part.get("highest_id") for part in manifest["tables"]["notes"]["parts"]
    ] == [2, None]
    assert reopen().highest_id(NOTES) == 2**40
    store.commit(replace(make_notes_df(spark, (-5, "negative")), NOTES))
    assert store.highest_id(NOTES) == -5
    store.commit(replace(make_notes_df(spark), NOTES))
    assert store.highest_id(NOTES) == 0


def test_only_missing_tables_are_created(spark, reopen):
    missing_table = Table("absent", "id bigint, seen timestamp_ntz", given=True)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reopen().read(missing_table)
    reopen().create_missing(NOTES, missing_table)
    assert reopen().read(NOTES).count() == 2
    created_df = spark.read.parquet(*reopen().paths(missing_table))
    assert (created_df.dtypes, created_df.count()) == (
        list(missing_table.types.items()),
        0,
    )


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    paths = stage(spark.range(3)).inputFiles()
    assert paths and all(path.startswith(checkpoint_uri) for path in paths)


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        (scoped_df,) = parallel_map(spark, stage, [spark.range(3)])
        assert scoped_df.count() == 3
    assert outer_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
