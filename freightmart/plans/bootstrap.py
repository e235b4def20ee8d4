"""Initialize a new star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from freightmart.concurrency import run_concurrently
from freightmart.dimensions import jobs
from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.schemas import STAR_TABLES
from freightmart.settings import DEFAULT_CALENDAR, Calendar
from freightmart.sources.star_schema import BY_MONTH, StarSchema, create_star_schema


def bootstrap(
    spark: SparkSession,
    namespace: str | None,
    location: str,
    master_dir: str,
    quotes: DataFrame | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StarSchema:
    """Create missing tables and seed the four dimensions. Existing rows are preserved, so the job is idempotent.

    ``master_dir`` holds the full carrier and warehouse lists as CSV; ``quotes`` supplies the currencies.
    """
    star = create_star_schema(spark, location, namespace)
    run_concurrently(
        spark,
        lambda: jobs.load_dimension(star, master_dir, CARRIER),
        lambda: jobs.load_dimension(star, master_dir, WAREHOUSE),
        lambda: jobs.load_dim_currency(star, quotes),
        lambda: jobs.load_dim_date(star, calendar),
    )
    return star


def describe_tables(star: StarSchema) -> DataFrame:
    """Return each table's columns (excluding the partition column) and row count, using the catalog if registered."""
    tables = {
        name: (
            star.spark.table(star.sql_name(name)).drop(BY_MONTH.column)
            if star.namespace
            else star[name].read()
        )
        for name in STAR_TABLES
    }
    descriptions = [
        rows.agg(
            lit(name).alias("table_name"),
            lit(",".join(rows.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, descriptions)
