"""Readers that validate input tables against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import schemas
from txnrisk.sources.schemas import Table


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the table's declared columns. Validate the schema first, since Spark reads missing columns as null."""
    df = spark.read.parquet(path)
    table.check(df.schema)
    return df.to(table.schema)


def _table_property(table: Table) -> property:
    return property(
        lambda warehouse: warehouse.read(table), doc=f"The {table.name} table."
    )


class Warehouse:
    """A directory of input tables, each stored as a `<name>.parquet` file or directory.

    Tables are loaded lazily and are not deduplicated: each operator filters and projects its input first to reduce
    the cost of deduplication.
    """

    transactions = _table_property(schemas.TRANSACTIONS)
    accounts = _table_property(schemas.ACCOUNTS)
    account_countries = _table_property(schemas.ACCOUNT_COUNTRIES)
    session_links = _table_property(schemas.SESSION_LINKS)
    sessions = _table_property(schemas.SESSIONS)
    devices = _table_property(schemas.DEVICES)
    risk_scores = _table_property(schemas.RISK_SCORES)
    model_scores = _table_property(schemas.MODEL_SCORES)
    labels = _table_property(schemas.LABELS)
    modelling_frame = _table_property(schemas.MODELLING_FRAME)
    csv_lines = _table_property(schemas.CSV_LINES)
    predictions = _table_property(schemas.PREDICTIONS)

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def reopened(self) -> "Warehouse":
        """Return a new `Warehouse` that sees the current files; tables already loaded keep their old file listing."""
        return Warehouse(self.spark, self.folder)

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = read_parquet(
                self.spark, f"{self.folder}/{table.name}.parquet", table
            )
        return self._opened[table.name]
