import pytest

from probestats.session import DEFAULT_CONF, checkpoint_root, ensure_checkpoint_dir, unique_subdir


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"


def test_checkpoint_folders(spark):
    root = checkpoint_root(spark)
    assert root and not root.endswith("/")
    assert ensure_checkpoint_dir(spark) == root
    assert spark.sparkContext.getCheckpointDir()
    a, b = unique_subdir(spark, "job"), unique_subdir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


class _Stub:
    """Just enough of a session to ask where intermediate tables go."""

    def __init__(self, master, conf):
        self.conf, self.sparkContext, self.master = conf, self, master

    def getCheckpointDir(self):
        return None


def test_unset_folder_falls_back_to_the_warehouse_only_where_it_is_shared():
    local, shared = {"spark.sql.warehouse.dir": "file:/tmp/w"}, {"spark.sql.warehouse.dir": "hdfs://n/w"}
    assert checkpoint_root(_Stub("local[4]", local)) == "file:/tmp/w/_intermediate"
    assert checkpoint_root(_Stub("yarn", shared)) == "hdfs://n/w/_intermediate"
    with pytest.raises(RuntimeError):
        checkpoint_root(_Stub("yarn", local))
    assert checkpoint_root(_Stub("yarn", local | {"spark.checkpoint.dir": "hdfs://n/c/"})) == "hdfs://n/c"
