from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import StorageLevel

from sessioncast.runtime import (
    CHECKPOINT_SETTING,
    cached,
    cached_on_disk,
    materialize,
    resolve_output_folder,
    run_concurrently,
    get_shared_folder,
)


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 10


def test_output_folder_defaults_to_unique_path_in_shared_folder(spark):
    first_path = resolve_output_folder(spark, None)
    second_path = resolve_output_folder(spark, None)
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    assert resolve_output_folder(spark, "hdfs:///out/") == "hdfs:///out"


def test_cluster_never_falls_back_to_local_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_cached_unpersists_on_error(spark):
    df = spark.range(10)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)], at_once=2
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_cached_on_disk_unpersists_on_outermost_exit_and_preserves_config(spark):
    df = spark.range(11)
    batch_size_key = "spark.sql.inMemoryColumnarStorage.batchSize"
    original_batch_size = spark.conf.get(batch_size_key)
    with pytest.raises(ZeroDivisionError), cached_on_disk(df):
        with cached_on_disk(spark.range(11)) as inner_df:
            assert inner_df.count() == 11
        assert (
            df.storageLevel == StorageLevel.DISK_ONLY
            and spark.conf.get(batch_size_key) == original_batch_size
        )
        raise ZeroDivisionError
    assert df.storageLevel == StorageLevel.NONE
