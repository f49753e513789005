"""Shared fixtures, including a small Spark session reused by all tests."""

import pytest

from tallyhouse.session import build_session
from tallyhouse.storage.tables import TableStore

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            # The tests are short, so tune the JVM for startup time over peak performance.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that plans small tables like large ones.

    Automatic broadcast joins and AQE partition coalescing are disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))
