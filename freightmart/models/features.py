"""Shipment features shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log1p, signum

from freightmart.dimensions.kinds import CARRIER, WAREHOUSE
from freightmart.dimensions.lookups import star_join


def with_business_ids(
    facts: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Left join the warehouse and carrier dimensions to the facts. Attributes are null for unmatched keys."""
    return star_join(
        star_join(facts, warehouses, WAREHOUSE, "left"), carriers, CARRIER, "left"
    )


def signed_log(column: str) -> Column:
    """Apply a sign-preserving log1p transform, which handles zero and negative values such as credits."""
    return signum(column) * log1p(F.abs(column))


def size_band(column: str) -> Column:
    """Bucket values into log-scale bands, each spanning a factor of about 1.65."""
    return floor(signed_log(column) * 2)
