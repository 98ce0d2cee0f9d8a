"""Shared components for predictive models: the predictor interface, a feature pipeline and a classifier."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from subtally.layers.warehouse import Warehouse

# Categories are hashed into this many buckets, so free text and values unseen in training need no vocabulary.
_CATEGORY_HASH_BUCKETS = 256


class Predictor(NamedTuple):
    """A model's example-building, training and scoring steps. Training and scoring each filter the examples."""

    examples: Callable[[Warehouse], DataFrame]
    train: Callable[[DataFrame], PipelineModel]
    score: Callable[[PipelineModel, DataFrame], DataFrame]


def fit(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    estimator: Estimator,
    derived_features: Mapping[str, str] | None = None,
) -> PipelineModel:
    """Fit a pipeline to predict ``label``. If ``examples`` is empty, the model predicts 0, or a probability of 0.

    ``derived_features`` maps feature names to SQL expressions, which are saved as part of the model. ``examples`` is
    scanned several times, so it should come from a materialized table.
    """
    examples = examples.withColumn("label", col("label").cast("double"))
    if examples.isEmpty():
        examples = examples.agg(
            *(F.max(name).alias(name) for name in examples.columns)
        ).fillna(0)
    stages = [
        SQLTransformer(statement=f"SELECT *, {expression} AS {name} FROM __THIS__")
        for name, expression in (derived_features or {}).items()
    ]
    stages += [
        FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="categories",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "categories"], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(examples)


def build_classifier() -> LogisticRegression:
    """Build a lightly regularised logistic regression, whose mean predicted probability matches the base rate."""
    return LogisticRegression(family="binomial", regParam=0.02, maxIter=50, tol=1e-4)


def probability() -> Column:
    """Return the positive-class probability from the output of a :func:`build_classifier` model."""
    return vector_to_array(col("probability"))[1]
