"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, when, zeroifnull

from citeplate.workspace import materialize_and_measure

# Just enough regularization to keep the coefficients finite when a feature perfectly separates the classes.
REGULARIZATION = 1e-3
TOLERANCE = 1e-4


def fit_probability(
    training_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model and return the probability that the boolean ``label_col`` is true, as an expression over ``features``.

    Null features are treated as 0. Identical examples are aggregated into one weighted row, so low-cardinality
    features keep training cheap on any number of rows. Unless both classes are present, the probability is constant.
    """
    feature_cols = [zeroifnull(feature.cast("double")) for feature in features]
    weighted_df, metrics = materialize_and_measure(
        training_df.groupBy(
            array(*feature_cols).alias("features"),
            col(label_col).cast("double").alias("label"),
        ).count(),
        n_examples=zeroifnull(F.sum("count")),
        n_true=zeroifnull(F.sum(when(col("label") == 1, col("count")))),
    )
    if metrics["n_true"] in (0, metrics["n_examples"]):
        return lit((metrics["n_true"] + 1) / (metrics["n_examples"] + 2))

    estimator = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, tol=TOLERANCE
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    log_odds = sum(
        (
            feature * float(coef)
            for feature, coef in zip(feature_cols, model.coefficients)
        ),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))
