"""Customer segmentation by shipping behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from freightmart.functions.ratios import ratio
from freightmart.sources.scratch import stage_and_aggregate


def segment_customers(
    facts: DataFrame, num_segments: int = 5, restarts: int = 2, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on volume, parcel weight and exception rate.

    Volume and weight are log-transformed, and all three features are standardised so that none dominates. Null and
    negative weights are treated as zero. The restart with the lowest training cost is kept.
    """
    shipment_count = count("*")
    customers = (
        facts.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            shipment_count.alias("shipments"),
            # Scaling by 100 makes both operands integers, so equal means produce identical doubles.
            ratio(
                F.sum(greatest("weight_kg", lit(0))) * 100, shipment_count * 100
            ).alias("mean_weight_kg"),
            ratio(count_if("exception_flag"), shipment_count).alias("exception_share"),
        )
    )
    features = {
        "volume": log("shipments"),
        "weight": log1p("mean_weight_kg"),
        "trouble": col("exception_share"),
    }
    feature_stats = array(
        *(array(avg(feature), stddev_pop(feature)) for feature in features.values())
    )
    customers, feature_stats = stage_and_aggregate(customers, feature_stats)
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("segment", lit(0))

    standardised = {
        name: (feature - mean) / stddev if stddev else lit(0.0)
        for (name, feature), (mean, stddev) in zip(features.items(), feature_stats)
    }
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(customers.withColumns(standardised))
    models = [
        KMeans(
            k=num_segments,
            seed=seed + restart,
            maxIter=100,
            tol=0.01,
            predictionCol="segment",
        ).fit(features_df)
        for restart in range(restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*customers.columns, "segment")
