"""Test that intermediate results are written to the cluster's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tillhouse.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    scratch_tables,
    get_checkpoint_dir,
)


def test_scratch_tables_use_checkpoint_dir_and_clean_up_only_their_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    with scratch_tables(spark) as save_outer:
        outer_df = save_outer(spark.range(3))
        with scratch_tables(spark) as save_inner:
            inner_file = Path(urlparse(save_inner(spark.range(3)).inputFiles()[0]).path)
            assert inner_file.exists() and inner_file.is_relative_to(checkpoint_dir)
        assert not inner_file.exists()
        assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_spark)
