"""Where jobs put checkpoints and output."""

import pytest

from review_analytics.session import checkpoint_root, scratch_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master = master
        self.applicationId = f"app-{master}-{len(values)}"
        self._conf = _Conf(values)
        self.checkpoint_dir = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, values):
        self.sparkContext = _Context(master, values)


def test_setting_is_used_as_is():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert checkpoint_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.checkpoint_dir == "hdfs:///shared/ck"
    assert scratch_folder(s, "x").startswith("hdfs:///shared/ck/runs/x-")


def test_local_session_without_setting_gets_one_folder():
    s = _Session("local[2]", {})
    first = checkpoint_root(s)
    assert checkpoint_root(s) == first and s.sparkContext.checkpoint_dir == first


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn", {}))


def test_real_session_reads_its_setting(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir")
