"""Linear models trained on pre-aggregated flights.

All features are categorical, so flights with the same feature values form a *cell*, and one
weighted row per cell gives the same fit as one row per flight. Flights are scanned once; the
optimiser iterates over the cells, whose count is bounded by the schedule rather than by the length
of the history.

Features are hashed, so no vocabulary is built, and missing or unseen categories need no special
handling.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import alias_columns
from tarmac.sources.scratch import materialized

Features = Mapping[str, Column]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoppingCriteria:
    """The optimiser's convergence ``tolerance`` and iteration limit, ``max_passes``."""

    tolerance: float = 1e-5
    max_passes: int = 1_000

    def report(self, n_iterations: int) -> None:
        """Log a warning if training reached the iteration limit."""
        if n_iterations >= self.max_passes:
            _log.warning(
                "A fit stopped at its limit of %d passes before it had settled",
                n_iterations,
            )


@dataclass(frozen=True)
class CellModel:
    """A fitted model and the expressions that derive its features from a flight.

    ``passes`` is the number of training iterations, or ``None`` for a loaded model.
    """

    features: Features
    fitted: PipelineModel
    passes: int | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: a number, or for a classifier an array of class probabilities."""
        scored = self.fitted.transform(df.withColumns(_feature_columns(self.features)))
        if isinstance(self.fitted.stages[-1], LogisticRegressionModel):
            scored = scored.withColumn(
                "prediction", vector_to_array(F.col("probability"))
            )
        return scored.select(*df.columns, "prediction")

    def save(self, path: str) -> None:
        """Save the fitted pipeline, overwriting any existing model."""
        self.fitted.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, features: Features) -> "CellModel":
        """Load a saved model. ``features`` must match those used in training."""
        return cls(features, PipelineModel.load(path))


def fit_classifier(
    training_data: DataFrame,
    features: Features,
    soft_labels: Sequence[Column],
    shrinkage: float,
    hash_bits: int = 14,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> CellModel:
    """Fit a logistic regression.

    Args:
        soft_labels: A row's fractional membership in each class; 0 or 1 for a hard label.
        shrinkage: The L2 penalty, which shrinks the coefficients of rare categories towards zero.
        hash_bits: The base-2 logarithm of the number of coefficients per class.
        stopping: The optimiser's stopping criteria.
    """
    weights = F.array(*[F.sum(label).cast("double") for label in soft_labels]).alias(
        "weights"
    )
    cells = training_data.groupBy(*alias_columns(_feature_columns(features))).agg(
        weights
    )
    # One pseudo-observation per class, with null features, keeps the fit defined for empty classes.
    prior = training_data.sparkSession.range(1, numPartitions=1).select(
        F.lit([1.0] * len(soft_labels)).alias("weights")
    )
    examples = (
        cells.unionByName(prior, allowMissingColumns=True)
        .select("*", F.posexplode("weights").alias("label", "weight"))
        .filter(F.col("weight") > 0)
        .drop("weights")
    )
    estimator = LogisticRegression(predictionCol="", rawPredictionCol="")
    return _fit(estimator, examples, features, shrinkage, hash_bits, stopping)


def fit_regression(
    training_data: DataFrame,
    features: Features,
    target: Column,
    shrinkage: float,
    hash_bits: int = 14,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> CellModel:
    """Fit a ridge regression of ``target``. See ``fit_classifier`` for the other arguments."""
    cells = training_data.groupBy(*alias_columns(_feature_columns(features))).agg(
        F.avg(target).alias("label"), F.count(target).alias("weight")
    )
    # One pseudo-observation with null features and target 0 keeps the fit defined on empty input.
    prior = training_data.sparkSession.range(1, numPartitions=1).select(
        F.lit(0.0).alias("label"), F.lit(1).alias("weight")
    )
    examples = cells.unionByName(prior, allowMissingColumns=True)
    estimator = LinearRegression(solver="l-bfgs")
    return _fit(estimator, examples, features, shrinkage, hash_bits, stopping)


def _feature_columns(features: Features) -> dict[str, Column]:
    return {f"feature_{name}": value for name, value in features.items()}


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Features,
    shrinkage: float,
    hash_bits: int,
    stopping: StoppingCriteria,
) -> CellModel:
    input_cols = list(_feature_columns(features))
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        outputCol="features",
        numFeatures=2**hash_bits,
    )
    # Each iteration runs one task per partition; materializing scales their number to the data size.
    with materialized(examples) as materialized_examples:
        # Spark regularises the mean loss, so the penalty must decrease as the training data grows.
        total_weight = materialized_examples.agg(F.sum("weight")).first()[0]
        model = estimator.setParams(
            weightCol="weight",
            regParam=shrinkage / total_weight,
            standardization=False,
            tol=stopping.tolerance,
            maxIter=stopping.max_passes,
        ).fit(hasher.transform(materialized_examples))
        n_iterations = model.summary.totalIterations
    stopping.report(n_iterations)
    return CellModel(features, PipelineModel([hasher, model]), n_iterations)
