"""Estimate each carrier's tariff from its billed shipments using linear regression."""

from collections.abc import Callable
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, pandas_udf

from freightmart.billing.pricing import is_default_currency
from freightmart.feed import get_latest_shipments
from freightmart.functions.cells import parse_decimal
from freightmart.operators.codegen import filter_without_pushdown

# Values above these limits are treated as data entry errors.
_MAX_VALID_VALUES = {
    "weight_kg": 10_000,
    "distance_km": 10_000,
    "shipping_cost": 1_000_000,
}


def fit_tariffs(feed: DataFrame, min_shipments: int = 30) -> DataFrame:
    """Fit ``cost = base_fee + per_kg * weight + per_km * distance`` for each carrier by least squares.

    Spark computes the sums of cross products in one aggregation, and only these sums are sent to Python. They are
    exact decimals, so a singular system is detected reliably and yields nulls instead of numerical noise.
    """
    parsed_columns = {
        name: parse_decimal(name).try_cast("decimal(13,6)")
        for name in _MAX_VALID_VALUES
    }
    rows = (
        get_latest_shipments(feed)
        .where(col("carrier").isNotNull() & is_default_currency())
        .withColumns(parsed_columns)
    )
    in_valid_range = " AND ".join(
        f"{name} > 0 AND {name} <= {limit}" for name, limit in _MAX_VALID_VALUES.items()
    )
    rows = filter_without_pushdown(rows, expr(in_valid_range))

    terms = ["1", *_MAX_VALID_VALUES]
    sums = [
        expr(f"CAST(sum({' * '.join(sorted(pair))}) AS DECIMAL(38,12))")
        for pair in product(terms, terms)
    ]
    return (
        rows.groupBy("carrier")
        .agg(count("*").alias("shipments"), array(*sums).alias("sums"))
        .where(col("shipments") >= min_shipments)
        .withColumn("fit", _make_least_squares_udf()("sums"))
        .select("carrier", "shipments", "fit.*")
    )


def _make_least_squares_udf() -> Callable[[str], Column]:
    def solve_normal_equations(sums: np.ndarray) -> list[float | None]:
        matrix = np.array([Fraction(total) for total in sums]).reshape(4, 4)
        shipment_count = matrix[0, 0]
        # After Gauss-Jordan elimination, the last column holds the coefficients and the residual sum of squares.
        for index in range(3):
            if matrix[index, index] == 0:
                return [None] * 4
            pivot_row = matrix[index] / matrix[index, index]
            matrix -= np.outer(matrix[:, index], pivot_row)
            matrix[index] = pivot_row
        return [*map(float, matrix[:3, 3]), float(matrix[3, 3] / shipment_count) ** 0.5]

    @pandas_udf("base_fee double, per_kg double, per_km double, rmse double")
    def least_squares(sums: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [solve_normal_equations(row) for row in sums],
            columns=["base_fee", "per_kg", "per_km", "rmse"],
            dtype=float,
        )

    return least_squares
