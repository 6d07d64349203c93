"""Session tests: shared storage for intermediate results, config defaults and concurrency."""

from unittest.mock import Mock

import pytest

from tests.building import setting
from tillhouse.plans.workspace import Workspace
from tillhouse.session import (
    SHARED_FOLDER_SETTING,
    build_session,
    run_concurrently,
    get_shared_folder,
)
from tillhouse.sources.reporting import ParquetReportingStore


def fake_cluster_session(master, conf):
    """Return a mock SparkSession for a cluster. The addresses are test placeholders."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(fake_cluster_session(master, {}))


def test_workspace_uses_shared_storage_on_cluster():
    workspace = Workspace(
        fake_cluster_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
    )
    assert workspace.root.startswith("hdfs:///shared/")
    assert isinstance(workspace.reporting, ParquetReportingStore)


def test_explicit_config_overrides_default(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert spark.conf.get(conf_key) == "4"
    with setting(spark, conf_key, "0"):
        assert build_session("tests", {conf_key: "2"}).conf.get(conf_key) == "2"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
