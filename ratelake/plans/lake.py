"""Data lake layout: the storage path and catalog name of each table."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ratelake.schemas import (
    RAW_COINS_INGESTED,
    RAW_QUOTES,
    RAW_RATES,
    REFINED_RATES,
    Endpoint,
)
from ratelake.session import on_scope_exit, create_scratch_folder
from ratelake.sources.landing import LandingZone
from ratelake.sources.service import FETCHED
from ratelake.sources.tables import DayPartitionedTable, Table, register_external_table


class Lake:
    """A data lake with one subdirectory and one catalog database per layer.

    For example, `raw.coins` is stored at `<root>/raw/coins`. A `prefix` for the database names lets
    several lakes share a catalog. Nothing is created until a job needs it.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.raw_rates = self.day_table("raw", "exchange_rates", RAW_RATES, "name")
        self.raw_quotes = self.day_table("raw", "quotes", RAW_QUOTES, "name")
        self.raw_coins = self.day_table("raw", "coins", RAW_COINS_INGESTED, "name")
        self.refined_rates = self.day_table(
            "refined", "exchange_rates", REFINED_RATES, "coin_name"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory, with a unique database prefix."""
        folder = create_scratch_folder(spark)
        prefix = f"lake_{folder.name[:12]}_"

        def drop_databases() -> None:
            for (database,) in spark.sql(f"SHOW DATABASES LIKE '{prefix}*'").collect():
                spark.sql(f"DROP DATABASE {database} CASCADE")

        on_scope_exit(drop_databases)
        return cls(spark, folder.path, prefix)

    def table(self, layer: str, name: str, schema: StructType) -> Table:
        return Table(
            self.spark, self._name(layer, name), self.path(layer, name), schema
        )

    def day_table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        *sort_by: str,
        by: str = "dt_partition",
    ) -> DayPartitionedTable:
        path = self.path(layer, name)
        return DayPartitionedTable(
            self.spark, self._name(layer, name), path, schema, by, sort_by
        )

    def fetched(self, endpoint: Endpoint) -> DayPartitionedTable:
        """Return the table of all fetch results for an endpoint, partitioned by request date."""
        return self.day_table("fetched", endpoint.name, FETCHED, by="request_date")

    def landing(self, endpoint: Endpoint) -> LandingZone:
        name = self._name("landing", endpoint.name)
        path = self.path("landing", endpoint.name)
        return LandingZone(self.spark, name, path, endpoint)

    def attach(self, name: str, path: str) -> str:
        """Register existing Parquet data as a table in the `external` layer without copying it."""
        return register_external_table(
            self.spark, self._name("external", name), path, self.path("external")
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def _name(self, layer: str, name: str) -> str:
        return f"{self.prefix}{layer}.{name}"
