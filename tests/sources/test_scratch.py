from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.rows import ids
from tillmark.errors import TillmarkError
from tillmark.sources.scratch import Scratch, new_scratch_path


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_job_df = Scratch(spark, "other").save(spark.range(2))

    with Scratch(spark, "mine") as scratch:
        assert ids(scratch.save(spark.range(3))) == [0, 1, 2]
        assert list(checkpoint_dir.glob("*-mine-*"))

    assert not list(checkpoint_dir.glob("*-mine-*"))
    assert ids(other_job_df) == [0, 1]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(TillmarkError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "job")
