from pathlib import Path
from unittest.mock import Mock

import pytest

from trophylake.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3, numPartitions=1))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]


def test_run_concurrently_skips_pending_jobs_after_failure(spark):
    started = []

    def job(item):
        started.append(item)
        return 1 / item

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [1, 0, 2], workers=1)
    assert started == [1, 0]
