"""Spark session setup and helpers to persist intermediate results that survive executor loss."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.settings import SettingError
from jobtide.sources import files

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# Minimum amount of compressed text that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 256 * 1024
# Spark rejects a second file with the same name, so only one thread may ship the package.
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the `spark-submit` setting."""
    builder = (
        SparkSession.builder.appName("jobtide")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(options or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach: `spark.checkpoint.dir`.

    Only a session without separate executors may leave it unset. It then uses the application's own
    folder, which Spark removes when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise SettingError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = Path(SparkFiles.getRootDirectory(), "checkpoints").as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to Python workers unless already added, e.g. `--py-files jobtide.zip`."""
    archive_name = f"{__package__}.zip"
    with _SHIP_PACKAGE_LOCK:
        if not any(
            name.endswith(f"/{archive_name}") for name in spark.sparkContext.listFiles
        ):
            path = f"{new_shared_path(spark, 'code')}/{archive_name}"
            files.write_new_file(spark, path, _zip_sources())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [(__package__, resources.files(__package__))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpoint_eagerly`, but via Parquet for accurate size statistics.

    A checkpoint keeps its plan's size estimate, which for a join is the product of both sides. In
    a loop the estimate compounds on every iteration and soon becomes useless to the planner.
    """
    return ScratchTables().write(rows)


class ScratchTables:
    """Temporary Parquet tables for iterative jobs. Deletes only the directories it created."""

    def __init__(self) -> None:
        self._made: dict[DataFrame, str] = {}

    def write(self, rows: DataFrame, replacing: Sequence[DataFrame] = ()) -> DataFrame:
        """Write `rows` as in `materialize_to_parquet`, then delete the tables in `replacing`."""
        path = new_shared_path(rows.sparkSession, "pass")
        rows.write.parquet(path)
        table = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._made[table] = path
        self.free(*replacing)
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables created by `write`. They must not be read afterwards."""
        for table in tables:
            fs, hadoop_path = files.get_fs_and_path(
                table.sparkSession, self._made.pop(table)
            )
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows` (file size for a scan) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use all cores, before heavy text processing.

    Large inputs are returned unchanged to avoid shuffling their text.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(num_partitions)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
