from pathlib import Path
from unittest.mock import Mock

import pytest

from kerbline.session import create_scratch_dir, get_shared_dir


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///checkpoints"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, {}))


def test_local_session_falls_back_to_temp_dir():
    session = make_mock_session("local[4]", {})
    get_shared_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    scratch_dirs = {create_scratch_dir(spark, "trial") for _ in range(2)}
    assert len(scratch_dirs) == 2 and all(
        path.startswith(get_shared_dir(spark)) for path in scratch_dirs
    )
