"""The eight tables of the freight star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from freightmart.concurrency import run_concurrently
from freightmart.functions.text import quote_identifier, to_sql_literals
from freightmart.schemas import STAR_TABLES
from freightmart.sources.dataset import read_table
from freightmart.sources.filesystem import FileSystem
from freightmart.sources.scratch import new_scratch_path
from freightmart.sources.stored_table import Partitioning, StoredTable

# Facts are partitioned by month and sorted by ID, so lookups of recent IDs skip nearly all row groups.
BY_MONTH = Partitioning(
    "ship_month", DateType(), "trunc(date_key, 'month')", ("shipment_id",)
)


class StarSchema:
    """Provides access by name to the tables under ``location``: ``star["fact_shipment"].read()``.

    With a ``namespace``, which is created if missing, they are catalog tables that SQL can read and insert into.
    The namespace is persisted in the directory, so later writers keep the catalog in sync without specifying it.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualify(location)
        stored_namespace = self.files.read_text(f"{self.location}/_namespace") or None
        self.namespace = namespace or stored_namespace
        if self.namespace:
            location_literal = to_sql_literals([self.location])
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.namespace)} LOCATION {location_literal}"
            )
        if self.namespace != stored_namespace:
            self.files.write_text(f"{self.location}/_namespace", namespace)

    def __getitem__(self, name: str) -> StoredTable:
        partitioning = BY_MONTH if name == "fact_shipment" else None
        return StoredTable(
            self.spark,
            f"{self.location}/{name}",
            STAR_TABLES[name],
            partitioning,
            self.sql_name(name),
        )

    def sql_name(self, name: str) -> str | None:
        return f"{quote_identifier(self.namespace)}.{name}" if self.namespace else None

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Return the warehouse and carrier dimensions, including historical versions."""
        return self["dim_warehouse"].read(), self["dim_carrier"].read()


def create_star_schema(
    spark: SparkSession, location: str, namespace: str | None = None
) -> StarSchema:
    """Create the namespace and the eight tables if they do not already exist."""
    star = StarSchema(spark, location, namespace)
    for name in STAR_TABLES:
        star[name].create()
    return star


def create_working_copy(
    spark: SparkSession, data_dir: str, *table_names: str
) -> StarSchema:
    """Create a star schema in scratch space, so a job can run without modifying the dataset.

    Tables in ``table_names`` are seeded from the dataset; the others start empty.
    """
    star = create_star_schema(spark, new_scratch_path(spark, "star"))
    if table_names:
        run_concurrently(
            spark,
            *(
                partial(star[name].append, read_table(spark, data_dir, name))
                for name in table_names
            ),
        )
    return star
