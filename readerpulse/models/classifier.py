"""Logistic regression with clipped probabilities and a fallback for single-class or empty data."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import total

# Predictions are clipped so they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6
# Training stops when an iteration's relative improvement in loss falls below this.
TOLERANCE = 1e-6
# Only a safeguard against non-convergence; reaching it raises an error.
MAX_ITERATIONS = 10_000


def with_predicted_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    encoder: Transformer,
    penalty: float,
    standardize: bool = True,
) -> DataFrame:
    """Train on ``train_df`` and add each row's predicted probability to ``df`` as ``output_col``.

    ``train_df`` has a boolean ``label`` and a ``weight`` and is read more than once. ``encoder``
    builds ``features`` for both DataFrames. ``penalty`` is the strength of the ridge prior; it is
    fixed, so it matters less as the training set grows. Unless both classes are present, training
    is skipped and every row gets the smoothed base rate.
    """
    weight = F.col("weight")
    total_weight, positive_weight = train_df.agg(
        total(weight), total(F.when(F.col("label"), weight))
    ).first()
    if positive_weight in (0, total_weight):
        return df.withColumn(
            output_col, F.lit((positive_weight + 1) / (total_weight + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        standardization=standardize,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    labelled = train_df.withColumn("label", F.col("label").cast("double"))
    model = estimator.fit(encoder.transform(labelled))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the model of {output_col} did not converge in {MAX_ITERATIONS} passes"
        )
    probability = vector_to_array("probability")[1]
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return model.transform(encoder.transform(df)).select(
        *df.columns, clipped.alias(output_col)
    )
