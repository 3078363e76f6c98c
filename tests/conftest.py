import os
from pathlib import Path

import pytest

from spokewise.session import BROADCAST_ROWS, LOCAL_FILES, SLICE_ROWS, build_session
from tests import tables

# Force small tables through the large-data code paths and spread them across many tasks.
LARGE_DATA_CONF = {
    SLICE_ROWS.name: 7,
    BROADCAST_ROWS.name: 1,
    LOCAL_FILES.name: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # The JVM's optimizing JIT compiler costs more than it saves on these tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=384m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "2g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_huge(spark):
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture
def set_limit(spark):
    """Yield a function that overrides a size limit for the duration of the test."""
    overridden_keys = []

    def override_limit(limit, value):
        overridden_keys.append(limit.name)
        spark.conf.set(limit.name, value)

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset of about 24,000 trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with many nulls, ties, duplicates and boundary values."""
    return tables.write(
        tmp_path_factory.mktemp("awkward"),
        files=3,
        **tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(tables.TABLES, ())
    )
