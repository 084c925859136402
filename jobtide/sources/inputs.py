"""Batch and streaming readers for input files, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.schemas import INPUT_SCHEMAS
from jobtide.settings import SettingError


def read_input(
    spark: SparkSession, dataset: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the file or directory at `path` with the schema for `dataset` in `INPUT_SCHEMAS`."""
    return spark.read.schema(INPUT_SCHEMAS[dataset]).format(file_format).load(path)


def check_columns(
    spark: SparkSession, dataset: str, path: str, file_format: str = "parquet"
) -> None:
    """Reject files missing a declared column, which Spark would silently read as null."""
    actual_columns = spark.read.format(file_format).load(path).columns
    if missing := [
        name for name in INPUT_SCHEMAS[dataset].names if name not in actual_columns
    ]:
        raise SettingError(
            f"{path} does not hold {dataset}: it lacks {', '.join(missing)}"
        )


def stream_input(
    spark: SparkSession, dataset: str, path: str, files_per_increment: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, using the schema for `dataset`."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[dataset]).option(
        "maxFileAge", "36500d"
    )
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(path, recursiveFileLookup=True)


def read_saved_pages(
    spark: SparkSession, path: str, pattern: str = "*.html"
) -> DataFrame:
    """Read each matching UTF-8 file under `path` as a row of `file` (path) and `html` (content)."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # Coalesce because Spark packs only 32 small files per task, so task startup overhead dominates.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, files_df.rdd.getNumPartitions() // 32
    )
    files_df = files_df.coalesce(num_tasks)
    return files_df.select(
        col("path").alias("file"), col("content").cast("string").alias("html")
    )
