"""All tables of a single deployment, stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from jobtide import schemas
from jobtide.settings import SettingError
from jobtide.sources.tables import KeyedTable, SnapshotTable


class Warehouse:
    """Tables shared by all jobs. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root:
            raise SettingError("the warehouse folder is not set")
        self.spark = spark
        self.root = root.rstrip("/")

        self.listings = KeyedTable(
            spark, self.path("listings"), schemas.LISTINGS, ["id"]
        )
        self.archive = KeyedTable(spark, self.path("archive"), schemas.LISTINGS, ["id"])
        self.dictionary = SnapshotTable(
            spark, self.path("dictionary"), schemas.DICTIONARY
        )
        self.rejected_batches = KeyedTable(
            spark, self.path("quarantine/batches"), schemas.BATCHES, ["batch_id", "seq"]
        )
        self.rejected_lines = SnapshotTable(
            spark, self.path("quarantine/dictionary"), schemas.CSV_LINES
        )
        self.refused_listings = SnapshotTable(
            spark, self.path("quarantine/imports"), schemas.REJECTED_LISTINGS
        )

        self.marts = {
            name: SnapshotTable(spark, self.path(f"marts/{name}"), schema)
            for name, schema in schemas.MART_SCHEMAS.items()
        }
        # This mart is also updated incrementally by key.
        self.trends = self.marts["weekly_trends"] = KeyedTable(
            spark,
            self.path("marts/weekly_trends"),
            schemas.MART_SCHEMAS["weekly_trends"],
            ["week_start", "skill", "skill_category"],
            null_keys=True,
        )

    def path(self, name: str) -> str:
        """Return the path of a table, model or export in this warehouse."""
        return f"{self.root}/{name}"

    def read_marts(self) -> dict[str, DataFrame]:
        """Read the five data marts, keyed by name."""
        return {name: require_table(table).read() for name, table in self.marts.items()}


def require_table(table: SnapshotTable) -> SnapshotTable:
    """Fail fast if an input table does not exist, instead of producing empty output."""
    if not table.exists():
        raise SettingError(f"there is no table at {table.path}")
    return table
