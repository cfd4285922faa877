"""Where jobs keep their intermediate results."""

from unittest.mock import Mock

import pytest

from feedhouse.session import CHECKPOINT_SETTING, scratch_folder


def _session(master, settings):
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(conf=settings, sparkContext=context)


def test_scratch_space_is_in_the_folder_that_the_cluster_names():
    session = _session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    folders = {scratch_folder(session, "stage") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith("hdfs:///shared/stage-") for folder in folders
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_never_falls_back_on_a_local_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(_session(master, {}), "stage")


def test_a_local_session_gets_a_folder_of_its_own():
    session = _session("local[2]", {})
    folder = scratch_folder(session, "stage")
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        folder.rpartition("/")[0]
    )
