"""Scoring documents for toxicity with gradient-boosted trees and isotonic calibration."""

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, row_number, struct

from freightmart.llm.corpus import text_or_empty
from freightmart.llm.examples import sample_labelled_examples
from freightmart.llm.lexicon import Lexicon, learn_lexicons
from freightmart.llm.toxicity_features import extract_tokens, toxicity_features
from freightmart.sources.scratch import stage, with_scratch_scope

_FOLDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If either class had no training examples, it has no trees and always predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


@with_scratch_scope
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5000,
    trees: int = 20,
) -> ToxicityModel:
    """Fit on at most ``max_examples`` full texts. ``labels`` has ``(doc_id, label)`` with 1 for a toxic document.

    Features are computed out of fold, using a lexicon learned from the other folds, so they reflect how the
    lexicon performs on unseen text. One fold is held out from tree training to calibrate the scores.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    label_counts = dict(examples.groupBy("label").count().collect())
    base_rate = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
    if len(label_counts) < 2:
        return ToxicityModel(base_rate)

    fold = row_number().over(Window.partitionBy("label").orderBy("order")) % _FOLDS
    fold_assignments = broadcast(stage(examples.select("order", fold.alias("fold"))))
    examples = examples.join(fold_assignments, "order").withColumn(
        "tokens", extract_tokens(col("text"))
    )
    *out_of_fold_lexicons, lexicon = learn_lexicons(examples, _FOLDS, max_terms)
    features = [
        examples.filter(col("fold") == fold_id).select(
            "order", "label", "fold", _features(col("tokens"), fold_lexicon)
        )
        for fold_id, fold_lexicon in enumerate(out_of_fold_lexicons)
    ]
    # Boosting runs many tiny jobs. The feature table is small, so one sorted partition is fastest and deterministic.
    features = stage(
        stage(reduce(DataFrame.union, features))
        .coalesce(1)
        .sortWithinPartitions("order")
    ).coalesce(1)

    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.2,
        minInstancesPerNode=2,
        maxBins=256,
        seed=0,
    )
    gbt_model = gbt.fit(features.filter("fold <> 0"))
    endpoints = docs.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "double(id) AS raw_score", "int(id) AS label"
    )
    calibration_df = (
        _with_raw_score(features.filter("fold = 0"), gbt_model)
        .select("raw_score", "label")
        .union(endpoints)
    )
    calibration = IsotonicRegression(
        featuresCol="raw_score", predictionCol="score"
    ).fit(calibration_df)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row of ``docs``, with the probability that its full text is toxic.

    The score depends only on the text, and a null text is treated as empty. Scoring requires no shuffle.
    """
    return _with_calibrated_score(docs, model).select("doc.doc_id", "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, preserving all columns."""
    return (
        _with_calibrated_score(docs, model)
        .filter(col("score") < threshold)
        .select("doc.*")
    )


def _with_calibrated_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    doc = struct("*").alias("doc")
    if model.trees is None:
        return docs.select(doc, lit(model.base_rate).alias("score"))
    features = docs.select(
        doc, _features(extract_tokens(text_or_empty()), model.lexicon)
    )
    return model.calibration.transform(_with_raw_score(features, model.trees))


def _features(tokens: Column, lexicon: Lexicon) -> Column:
    return array_to_vector(toxicity_features(tokens, lexicon)).alias("features")


def _with_raw_score(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(features).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )
