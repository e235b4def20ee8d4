"""Read a dataset: a directory that stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.schemas import INCOMING_TABLES, STAR_TABLES
from freightmart.sources.filesystem import escape_glob

_SCHEMAS = INCOMING_TABLES | STAR_TABLES


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from the dataset using its declared schema."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        escape_glob(table_path(data_dir, table_name))
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from the dataset, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
