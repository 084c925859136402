import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from jobtide.operators import joins, matching
from jobtide.runtime import build_session
from jobtide.sources import tables
from jobtide.sources.tables import SnapshotTable
from jobtide.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        # Many short queries run fastest when the JVM touches little newly allocated memory.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-Xms1g -Xmn384m -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:TieredStopAtLevel=1"
            " -XX:ReservedCodeCacheSize=256m"
        ),
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """A realistic dataset of 1,500 listings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """A small edge-case dataset with nulls, duplicates, ties, hot keys and malformed text."""
    return made_up.write_dataset(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_inputs(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """A dataset in which every input table is empty."""
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths on small inputs: salting, bucketing and no broadcast joins."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 0)
    monkeypatch.setattr(tables, "bucket_count", lambda rows: 4)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test with the default settings and again with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["inline", "joined"])
def either_matcher(request, monkeypatch) -> None:
    """Run a test with the dictionary inlined in the plan and again with join-based matching."""
    if request.param == "joined":
        monkeypatch.setattr(matching, "MAX_INLINE_ROWS", -1)


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def stop_at_write(monkeypatch) -> Callable[..., None]:
    """Return a function that makes the named table fail mid-write after `skip` successful writes."""
    original_commit = SnapshotTable._commit
    writes_until_failure = {}

    def commit_or_fail(table: SnapshotTable, *args) -> None:
        name = Path(table.path).name
        if writes_until_failure.get(name) == 0:
            del writes_until_failure[name]
            version_dir = Path(table.path, f"{table.version + 1:010d}-changed")
            version_dir.mkdir(parents=True, exist_ok=True)
            # Simulate the corrupt file that a killed task leaves behind.
            (version_dir / "part-0.parquet").write_text("cut off")
            raise Stopped
        if name in writes_until_failure:
            writes_until_failure[name] -= 1
        original_commit(table, *args)

    monkeypatch.setattr(SnapshotTable, "_commit", commit_or_fail)
    return lambda name, skip=0: writes_until_failure.update({name: skip})
