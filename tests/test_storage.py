from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from doseflow.storage.releases import Release
from doseflow.storage.scratch import discard, materialize, scratch_folder, scratch_scope
from tests.comparing import assert_rows_equal
from tests.failures import get_file_mtimes


def numbers(spark, location):
    return Release(spark, location).read("numbers", "id bigint")


def publish(spark, location, rows) -> Release:
    release = Release(spark, location)
    release.replace("numbers", rows)
    release.publish()
    return release


def test_writes_are_not_visible_until_published(spark, location):
    publish(spark, location, spark.range(2))
    pending_release = Release(spark, location)
    pending_release.append("numbers", spark.range(5, 6))
    assert_rows_equal(numbers(spark, location), [(0,), (1,)])

    pending_release.publish(note="kept")
    assert_rows_equal(numbers(spark, location), [(0,), (1,), (5,)])
    assert Release(spark, location).notes == {"note": "kept"}


def test_rejects_conflicting_concurrent_publish(spark, location):
    stale_release = Release(spark, location)
    stale_release.replace("numbers", spark.range(9))
    publish(spark, location, spark.range(1))
    with pytest.raises(FileExistsError):
        stale_release.publish()
    assert_rows_equal(numbers(spark, location), [(0,)])


def test_purges_superseded_directories_beyond_retention_limit(spark, location):
    for num_rows in range(1, 5):
        previous_release = publish(spark, location, spark.range(num_rows))
    publish(spark, location, spark.range(5))
    assert previous_release.read("numbers", "id bigint").count() == 4
    assert len(list(Path(location).glob("*/[!.]*"))) == 2 + 2

    pending_df = Release(spark, location).replace("numbers", spark.range(6))
    Release(spark, location).purge(keep=0)
    assert (numbers(spark, location).count(), pending_df.count()) == (5, 6)
    assert spark.read.parquet(f"{location}/numbers/*").count() == 5 + 6


def test_externally_written_files_are_listed_but_never_purged(
    spark, location, tmp_path
):
    publish(spark, str(tmp_path / "elsewhere"), spark.range(1))
    shutil.copytree(tmp_path / "elsewhere", location)
    Path(location, "numbers", "notes.txt").write_text("not ours")
    external_files = get_file_mtimes(location, "[!.]*.*")
    first_release = Release(spark, location)

    release = publish(spark, location, spark.range(2))
    release.purge(keep=0)
    assert external_files < get_file_mtimes(location, "[!.]*.*")
    assert release.unused(keep=1) == []
    release_file = f"{release.root.uri}/_releases/0000000001.json"
    assert release.unused(keep=0) == [release_file, *first_release.folders["numbers"]]


def test_only_scratch_tables_are_discarded(spark, location):
    published_df = publish(spark, location, spark.range(2)).read("numbers", "id bigint")
    with scratch_scope():
        files = materialize(published_df, "numbers").inputFiles()
    discard(published_df)
    assert published_df.count() == 2
    assert files and not any(Path(uri.removeprefix("file:")).exists() for uri in files)


def test_copied_location_reads_its_own_files(spark, location, tmp_path):
    publish(spark, location, spark.range(1))
    shutil.copytree(location, tmp_path / "backup")
    files = numbers(spark, str(tmp_path / "backup")).inputFiles()
    assert files and all("/backup/" in uri for uri in files)


def test_existing_raises_when_location_has_no_release(spark, location):
    with pytest.raises(FileNotFoundError):
        Release.existing(spark, location)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in uri for uri in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "numbers")
