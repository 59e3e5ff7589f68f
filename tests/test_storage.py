"""Test checkpoint locations, deletion safeguards and atomic writes."""

from types import SimpleNamespace

import pytest

from rimelake.session import settings, run_concurrently
from rimelake.sources import storage
from rimelake.sources.scratch import CHECKPOINT_SETTING, materialize, get_checkpoint_dir
from tests.support import list_parquet_files


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_settings), settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert set(materialized_df.inputFiles()) == {
        file.as_uri() for file in list_parquet_files(tmp_path)
    }


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_removes_only_paths_owned_by_current_run(spark, tmp_path):
    owned_path = storage.reserve_location(str(tmp_path), "work")
    storage.make_folder(spark, owned_path)
    for unowned_path in (str(tmp_path), f"{owned_path}/..", f"{owned_path}/../other"):
        with pytest.raises(PermissionError):
            storage.remove_owned(spark, unowned_path)
    storage.remove_owned(spark, owned_path)
    assert not list(tmp_path.iterdir())


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    def try_write(text):
        return storage.write_text_if_absent(spark, str(tmp_path), "claim", text)

    texts = [f"writer {writer_id}" for writer_id in range(8)]
    outcomes = run_concurrently(spark, try_write, texts)
    assert outcomes.count(True) == 1
    assert (
        storage.read_text(spark, str(tmp_path / "claim")) == texts[outcomes.index(True)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["claim"]
