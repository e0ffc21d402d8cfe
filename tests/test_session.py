"""Tests for job-level Spark session settings and the shared scratch directory."""

from unittest.mock import Mock

import pytest

from vigilake.session import JOB_SETTINGS, tuned
from vigilake.sources.folders import Folder
from vigilake.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    """Return a mock cluster session with no checkpoint directory set."""
    return Mock(
        conf=settings,
        sparkContext=Mock(master="yarn", **{"getCheckpointDir.return_value": None}),
    )


def test_job_settings_respect_caller_overrides_and_reset_on_exit(spark, configure):
    overridden_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.parquet.outputTimestampType"
    configure({overridden_key: "1m"})
    with tuned(spark), tuned(spark):
        assert (spark.conf.get(overridden_key), spark.conf.get(unset_key)) == (
            "1m",
            JOB_SETTINGS[unset_key],
        )
    assert (spark.conf.get(overridden_key), spark.conf.get(unset_key, None)) == (
        "1m",
        None,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_cluster_session({}))


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    existing_dir = create_scratch_folder(spark, "before")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "within")
    assert (
        Folder(spark, existing_dir).exists() and not Folder(spark, scoped_dir).exists()
    )
