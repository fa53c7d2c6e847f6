"""Models trained across all symbols: the pooled baseline, its challenger and calibration."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.defaults import FEATURES, LABEL
from closecall.functions.numeric import sigmoid
from closecall.functions.signals import predicted_label
from closecall.models.dataset import fill_features, training_rows
from closecall.models.logistic import (
    coefficient,
    fit_large_models,
    log_odds,
    parameter_columns,
)
from closecall.models.per_symbol import with_score
from closecall.operators.metrics import classification_metrics
from closecall.session import materialize

POOLED_VERSION = "pooled-v1"
CHALLENGER_VERSION = "forest-v1"

_FOREST_ROWS_PER_TASK = 250_000
_FOREST_MIN_TASKS = 8


def fit_pooled_model(
    split_df: DataFrame, model_version: str = POOLED_VERSION
) -> DataFrame:
    """Fit a single logistic model on a pooled split. Return one row, or none if the split is empty."""
    return fit_large_models(
        training_rows(split_df).withColumn("model_version", F.lit(model_version)),
        "model_version",
    )


def score_with_pooled_model(df: DataFrame, model: DataFrame) -> DataFrame:
    """Impute missing features and score rows with a single-row model, regardless of symbol."""
    parameters = model.select(F.struct("model_version", *parameter_columns())).scalar()
    with_model = (
        fill_features(df)
        .withColumn("model", parameters)
        .where(F.col("model").isNotNull())
    )
    return with_score(with_model.select(*df.columns, "model.*")).drop(
        *parameter_columns()
    )


def evaluate_pooled_scores(scored: DataFrame) -> DataFrame:
    """Compute exact metrics per model version over the scored rows of all symbols."""
    return classification_metrics(scored, ["model_version"], LABEL, large_groups=True)


def fit_challenger(
    split_df: DataFrame,
    n_train: int,
    n_trees: int = 32,
    max_depth: int = 5,
    min_leaf_rows: int = 20,
    seed: int = 7,
) -> PipelineModel:
    """Fit a random forest on the training rows of a pooled split, with at least ``min_leaf_rows`` per leaf.

    Bootstrap sampling depends on row position, so rows are first repartitioned and sorted by key. The
    forest then depends only on the training rows, not on file layout, cluster size or test rows.
    """
    n_partitions = max(_FOREST_MIN_TASKS, math.ceil(n_train / _FOREST_ROWS_PER_TASK))
    train_df = (
        training_rows(split_df)
        .repartition(n_partitions, "symbol", "date")
        .sortWithinPartitions("symbol", "date")
    )
    forest = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy="0.67",
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(
        materialize(train_df.select(*FEATURES, LABEL, "weight"))
    )


def score_with_challenger(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Impute missing features and add the random forest's ``p_up`` and ``pred_label``."""
    scored = model.transform(fill_features(df)).select(
        *df.columns, vector_to_array("probability")[1].alias("p_up")
    )
    return scored.withColumn("pred_label", predicted_label())


def fit_calibration(resolved_predictions: DataFrame) -> DataFrame:
    """Fit a logistic calibrator per model version and report the Brier score before and after.

    Class-balanced training centres scores on 0.5 regardless of the true base rate; calibration corrects this.
    """
    counts = materialize(
        resolved_predictions.groupBy("model_version", "p_up", "outcome").agg(
            F.count("*").alias("weight")
        )
    )
    calibrators = fit_large_models(counts, "model_version", ["p_up"], "outcome")

    def brier_score(probability: Column) -> Column:
        return F.sum(
            F.col("weight") * F.pow(probability - F.col("outcome"), 2)
        ) / F.sum("weight")

    return (
        counts.join(calibrators, "model_version")
        .groupBy("model_version")
        .agg(
            F.sum("weight").alias("n_predictions"),
            F.max("intercept").alias("intercept"),
            F.max(coefficient("p_up")).alias("slope"),
            brier_score(F.col("p_up")).alias("brier_before"),
            brier_score(sigmoid(log_odds(["p_up"]))).alias("brier_after"),
        )
    )


def apply_calibration(predictions: DataFrame, calibrators: DataFrame) -> DataFrame:
    """Add ``p_calibrated``, which is null for model versions without a calibrator."""
    joined = predictions.join(
        calibrators.select("model_version", "intercept", "slope"),
        "model_version",
        "left",
    )
    return joined.select(
        *predictions.columns,
        sigmoid(F.col("intercept") + F.col("slope") * F.col("p_up")).alias(
            "p_calibrated"
        ),
    )
