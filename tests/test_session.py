"""Where checkpoints and scratch files go."""

from __future__ import annotations

import pytest

from footfall.session import checkpoint_root, scratch_path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = path


class _Session:
    """A stand-in with only what the helpers read, made up for the test."""

    def __init__(self, master, conf=None, current=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, current)


def test_the_configured_folder_is_used():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/checkpoints"})
    assert checkpoint_root(session) == "hdfs://nn/shared/checkpoints"
    assert session.sparkContext.current == "hdfs://nn/shared/checkpoints"
    assert scratch_path(session, "run").startswith("hdfs://nn/shared/checkpoints/run-")


def test_a_cluster_without_the_setting_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))


def test_a_local_master_without_the_setting_gets_a_temporary_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.current == root
    assert checkpoint_root(session) == root


def test_scratch_paths_are_fresh():
    session = _Session("local[2]", {"spark.checkpoint.dir": "/shared/cp"})
    assert scratch_path(session, "x") != scratch_path(session, "x")
