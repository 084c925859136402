"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from jobtide.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "found",
        "row",
        "id",
        "hash",
        "bucket",
        "prefix",
        "part",
        "size",
        "term",
        "count",
    ),
    *(
        "draw",
        "toxic",
        "version",
        "document",
        "spans",
        "matches",
        "token_ids",
        "set_id",
        "item",
    ),
)


def words(
    count: int, seed: int, syllables: str = "ka lo mi ne ru sa ti vo pe du"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(count: int, seed: int, **kwargs) -> str:
    return " ".join(words(count, seed, **kwargs))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_df(spark, rows, DataType.fromDDL(schema)).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return make_df(spark, padded_rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
