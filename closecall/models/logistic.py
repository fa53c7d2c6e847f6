"""Per-key logistic regression on Spark, with two training strategies.

``fit_small_models`` is for many models of bounded size: each model's rows are shuffled to one task,
which fits thousands of models in vectorized batches. ``fit_large_models`` is for a few models of any
size: the rows are not shuffled, and each Newton step is one distributed aggregation.

Both return one row per model with its keys, ``intercept``, a ``coef_<feature>`` for each feature and
``converged``. Input rows need a ``weight`` column and finite features.
"""

import json
from collections.abc import Sequence
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from closecall.defaults import FEATURES, LABEL, MAX_ITERATIONS
from closecall.models.newton import fit_batch, minimize
from closecall.operators.selection import union_by_name
from closecall.session import cached
from closecall.sources.tables import create_empty_df

# Models per vectorized batch: large enough to amortize NumPy call overhead, small enough to fit in CPU cache.
_MODELS_PER_BATCH = 256

# Large models fitted in the same Spark jobs. Limits the data sent to and collected from the tasks.
_MODELS_PER_WAVE = 256


def coefficient(feature: str) -> str:
    """Return the name of a feature's coefficient column."""
    return f"coef_{feature}"


def parameter_columns(features: Sequence[str] = FEATURES) -> list[str]:
    """Return a model's intercept and coefficient column names, in order."""
    return ["intercept", *map(coefficient, features)]


def log_odds(features: Sequence[str] = FEATURES) -> Column:
    """Compute the log-odds for rows that contain both features and model parameters."""
    return sum(
        (F.col(name) * F.col(coefficient(name)) for name in features),
        F.col("intercept"),
    )


def _model_schema(features: Sequence[str]) -> StructType:
    parameter_fields = [
        StructField(name, DoubleType()) for name in parameter_columns(features)
    ]
    return StructType([*parameter_fields, StructField("converged", BooleanType())])


def fit_small_models(
    rows: DataFrame,
    keys: Sequence[str] = ("symbol",),
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit one model per key and add ``n_train``. Each group must be small, e.g. bounded by a training window."""
    model_schema = _model_schema(features)

    @F.arrow_udf(model_schema)
    def fit(histories: pa.Array) -> pa.Array:
        model_batches = []
        for start in range(0, len(histories), _MODELS_PER_BATCH):
            batch = histories.slice(start, _MODELS_PER_BATCH)
            labels, weights, *values = (
                column.to_numpy() for column in batch.flatten().flatten()
            )
            group_sizes = batch.value_lengths().to_numpy()
            theta, converged = fit_batch(
                np.array(values), labels, weights, group_sizes, max_iterations
            )
            model_batches.append(
                pa.StructArray.from_arrays([*theta.T, converged], model_schema.names)
            )
        return pa.concat_arrays(model_batches)

    observation = F.struct(
        *[
            F.col(name).cast("double").alias(name)
            for name in (label, "weight", *features)
        ]
    )
    histories = rows.groupBy(*keys).agg(
        F.count("*").alias("n_train"), F.collect_list(observation).alias("history")
    )
    return histories.withColumn("model", fit("history")).select(
        *keys, "n_train", "model.*"
    )


def fit_large_models(
    rows: DataFrame,
    key: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit one model per value of the string column ``key``, skipping groups that lack either class."""
    spark = rows.sparkSession
    schema = StructType([StructField(key, StringType()), *_model_schema(features)])
    models = [create_empty_df(spark, schema)]
    with cached(rows.select(key, label, "weight", *features)) as observations:
        scale = F.array(
            *[F.greatest(F.max(F.abs(name)), F.lit(1.0)) for name in features]
        )
        groups = observations.groupBy(key).agg(
            scale.alias("scale"), (F.min(label) < F.max(label)).alias("mixed")
        )
        for batch in batched(groups.where("mixed").toLocalIterator(), _MODELS_PER_WAVE):
            names, scales = [group[key] for group in batch], np.array(
                [group["scale"] for group in batch]
            )
            objective_fn = _DistributedObjective(
                observations, key, names, scales, features, label
            )
            theta, converged = minimize(
                objective_fn, scales, max_iterations, tolerance=1e-13
            )
            models.append(
                spark.createDataFrame(
                    pa.table([names, *theta.T, converged], schema.names), schema
                )
            )
    return union_by_name(models)


class _DistributedObjective:
    """Computes the loss, gradient and Hessian for a batch of models using map-side partial aggregation."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        names: list[str],
        scale: np.ndarray,
        features: Sequence[str],
        label: str,
    ):
        self._scale = scale
        self._rows = rows
        self._key = key
        self._names = names
        self._size = len(features) + 1
        self._pairs = list(combinations_with_replacement(range(self._size), 2))

        sign = f"(2.0D * `{label}` - 1)"
        signed_inputs = [
            sign,
            *[
                f"{sign} * `{name}` / model.scale[{i}]"
                for i, name in enumerate(features)
            ],
        ]
        self._inputs = [f"{expr} AS x{i}" for i, expr in enumerate(signed_inputs)]
        self._margin = F.expr(
            " + ".join(f"x{i} * theta[{i}]" for i in range(self._size))
        )
        terms = ["weight * (greatest(-margin, 0) + log1p(tail))"]
        terms += [f"-miss * x{i}" for i in range(self._size)]
        terms += [f"curvature * x{i} * x{j}" for i, j in self._pairs]
        self._sums = F.expr(
            "array(" + ", ".join(f"sum({term})" for term in terms) + ")"
        )

    def __call__(
        self, active: np.ndarray, theta: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        params_by_key = {
            self._names[i]: {
                "theta": candidate.tolist(),
                "scale": self._scale[i].tolist(),
            }
            for i, candidate in zip(active, theta)
        }
        # Pass the parameters as a single map literal so every iteration reuses the same generated code.
        lookup = F.from_json(
            F.lit(json.dumps(params_by_key)),
            "map<string, struct<theta array<double>, scale array<double>>>",
        )
        terms = (
            self._rows.withColumn("model", F.try_element_at(lookup, self._key))
            .where("model IS NOT NULL")
            .selectExpr(f"`{self._key}`", "weight", "model.theta", *self._inputs)
            .withColumn("margin", self._margin)
            .selectExpr("*", "exp(-abs(margin)) AS tail")
            .selectExpr(
                "*",
                "weight * IF(margin > 0, tail, 1) / (1 + tail) AS miss",
                "weight * tail / ((1 + tail) * (1 + tail)) AS curvature",
            )
        )
        sums_by_key = dict(terms.groupBy(self._key).agg(self._sums).collect())
        sums = np.array([sums_by_key[name] for name in params_by_key])
        hessian = np.empty((len(params_by_key), self._size, self._size))
        for offset, (i, j) in enumerate(self._pairs, start=1 + self._size):
            hessian[:, i, j] = hessian[:, j, i] = sums[:, offset]
        return sums[:, 0], sums[:, 1 : 1 + self._size], hessian
