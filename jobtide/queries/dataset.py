"""Shared input readers, helpers and parameter defaults for the predefined queries."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobtide.operators.marts import stage_listings
from jobtide.operators.matching import build_skill_matcher, tag_listings
from jobtide.runtime import new_shared_path
from jobtide.settings import CrawlSettings, DateRange
from jobtide.sources.inputs import read_input
from jobtide.sources.warehouse import Warehouse

WEEKLY_CRAWL = CrawlSettings(base_url="https://board.example", max_pages=1)
DEEP_CRAWL = CrawlSettings(base_url=WEEKLY_CRAWL.base_url, max_pages=5)
REPORT_DAY = date(2025, 6, 30)
REPORT_RANGE = DateRange.ending(REPORT_DAY)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from the dataset."""
    return read_input(spark, name, f"{data_dir}/{name}.parquet")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the dataset's raw listings."""
    return stage_listings(table(spark, data_dir, "raw_listings"))


def tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the staged listings using the dataset's skill dictionary."""
    return tag_listings(
        staged(spark, data_dir), build_skill_matcher(table(spark, data_dir, "skills"))
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, new_shared_path(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose listings table is seeded with the dataset's raw listings."""
    warehouse = create_empty_warehouse(spark)
    warehouse.listings.create(table(spark, data_dir, "raw_listings"))
    return warehouse


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_column: str, columns: Sequence[str]
) -> DataFrame:
    """Union `dfs` by column name, storing each key in `label_column`. Missing columns are null."""
    labeled = [df.withColumn(label_column, lit(label)) for label, df in dfs.items()]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, labeled).select(label_column, *columns)


def union_with_labels_sql(
    queries: Mapping[str, str], label_column: str, columns: Sequence[str]
) -> str:
    """Build the SQL equivalent of `union_with_labels`."""
    labeled = [
        f"SELECT '{label}' AS {label_column}, * FROM ({sql})"
        for label, sql in queries.items()
    ]
    return f"SELECT {label_column}, {', '.join(columns)} FROM ({' UNION ALL BY NAME '.join(labeled)})"
