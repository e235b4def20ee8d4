"""Predicting shipment delivery exceptions."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, weekday

from freightmart.models.features import size_band, with_business_ids
from freightmart.sources.scratch import stage_and_aggregate

_HASHED_FEATURES = 2**14

# Prior standard deviation of each category's log-odds coefficient. Keeps coefficients of rare categories near zero.
_PRIOR_STDDEV = 0.25


def predict_exceptions(
    facts: DataFrame, warehouses: DataFrame, carriers: DataFrame, first_scored_day: date
) -> DataFrame:
    """Train on facts before ``first_scored_day`` and predict ``exception_probability`` for facts on or after it.

    The model is a logistic regression on hashed categorical features, so null and unseen values need no special
    handling. It is fitted on distinct category combinations weighted by count, rather than on individual facts.
    """
    features = {
        "carrier": col("carrier_id"),
        "warehouse": col("warehouse_id"),
        "vehicle": col("service_level"),
        "weekday": weekday("date_key"),
        "cost_band": size_band("freight_cost_usd"),
    }
    features_df = with_business_ids(facts, warehouses, carriers).withColumns(
        {
            name: coalesce(feature.cast("string"), lit(""))
            for name, feature in features.items()
        }
    )
    is_scored = col("date_key") >= first_scored_day
    train_df = (
        features_df.filter(~is_scored)
        .groupBy(*features, col("exception_flag").cast("double").alias("label"))
        .count()
    )
    train_df, (shipment_count, exception_count) = stage_and_aggregate(
        train_df, expr("array(sum(count), sum(count * label))")
    )

    scoring_df = features_df.filter(is_scored)
    if shipment_count and 0 < exception_count < shipment_count:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
        )
        l2_penalty = 1 / (_PRIOR_STDDEV**2 * shipment_count)
        regression = LogisticRegression(
            weightCol="count", regParam=l2_penalty, standardization=False, maxIter=25
        )
        scoring_df = regression.fit(hasher.transform(train_df)).transform(
            hasher.transform(scoring_df)
        )
        probability = F.round(vector_to_array("probability")[1], 6)
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit(((exception_count or 0) + 1) / ((shipment_count or 0) + 2))
    return scoring_df.select(
        "shipment_id", probability.alias("exception_probability"), "exception_flag"
    )
