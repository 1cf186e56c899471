import os
from pathlib import Path

import pytest

from ledgerflow import build_session
from ledgerflow.storage.folders import Folder

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    # The JVM's optimizing JIT compiler costs more time than it saves on tables this small.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths by disabling broadcasts and using more shuffle partitions."""
    configure(
        {
            "spark.ledgerflow.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next commit to the named table fail after its rows are written."""
    original_publish = Folder.publish

    def inject_failure(table_name):
        def fail_once(folder, name, text):
            if folder.location.endswith(f"/{table_name}/commits"):
                monkeypatch.setattr(Folder, "publish", original_publish)
                raise InterruptedError("stopped by the test")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish", fail_once)
        return pytest.raises(Exception, match="stopped by the test")

    return inject_failure
