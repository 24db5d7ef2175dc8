"""Where scratch data goes: the session's shared folder, a temporary folder
only for local sessions, and an error on a cluster without one."""

import pytest

from roomledger.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/run"


class _Session:
    def __init__(self, master, folder=None, conf=None):
        self.sparkContext = _Context(master, folder)
        self.conf = _Conf(conf or {})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))


def test_setting_is_read_from_the_session():
    session = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert shared_dir(session) == "hdfs:///shared/ck"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/ck/run"


def test_local_session_gets_a_private_folder():
    session = _Session("local[4]")
    folder = shared_dir(session)
    assert folder.endswith("/run") and "roomledger-" in folder
