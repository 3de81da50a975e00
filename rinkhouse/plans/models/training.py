"""Shared helpers for fitting, saving and applying linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

_MIN_PROBABILITY = 1e-4


def fit_classifier(
    df: DataFrame, features: Sequence[str], label: str, model_location: str
) -> None:
    """Fit a logistic regression on a boolean label and save it to `model_location`, which must not exist yet."""
    train_df = _build_training_set(
        df, features, f"double({label})", "1D", prior=(0.0, 1.0)
    )
    LogisticRegression(regParam=0.002, tol=1e-5, weightCol="weight").fit(train_df).save(
        model_location
    )


def with_probability(
    df: DataFrame, features: Sequence[str], model_location: str, output_col: str
) -> DataFrame:
    """Add the saved classifier's positive-class probability as `output_col`, clipped away from 0 and 1."""
    predictions = LogisticRegressionModel.load(model_location).transform(
        _with_feature_vector(df, features)
    )
    probability = greatest(
        vector_to_array(col("probability"))[1], lit(_MIN_PROBABILITY)
    )
    return predictions.select(
        *df.columns, least(probability, lit(1 - _MIN_PROBABILITY)).alias(output_col)
    )


def fit_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    model_location: str,
    prior: float,
    weight: str = "1D",
) -> None:
    """Fit a ridge regression in one pass and save it to `model_location`, which must not exist yet."""
    train_df = _build_training_set(
        df, features, f"double({label})", f"double({weight})", prior=(prior,)
    )
    LinearRegression(solver="normal", regParam=0.01, weightCol="weight").fit(
        train_df
    ).save(model_location)


def with_prediction(
    df: DataFrame, features: Sequence[str], model_location: str, output_col: str
) -> DataFrame:
    """Add the saved regression model's prediction as `output_col`."""
    model = LinearRegressionModel.load(model_location).setPredictionCol(output_col)
    return model.transform(_with_feature_vector(df, features)).drop("features")


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble SQL expressions into a `features` vector. Features are assumed zero-centered, so nulls become 0."""
    feature_exprs = ", ".join(
        f"coalesce(double({feature}), 0D)" for feature in features
    )
    return df.withColumn("features", array_to_vector(expr(f"array({feature_exprs})")))


def _build_training_set(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    prior: Sequence[float],
) -> DataFrame:
    """Build the training set, adding one synthetic row with all-zero features for each `prior` label.

    The synthetic rows determine the prediction when there is no training data.
    """
    prior_labels = ", ".join(f"{value}D" for value in prior)
    prior_df = df.sparkSession.sql(
        f"SELECT explode(array({prior_labels})) AS label, 1D AS weight"
    )
    observed_df = _with_feature_vector(df, features).selectExpr(
        f"{label} AS label", f"{weight} AS weight", "features"
    )
    return observed_df.unionByName(
        _with_feature_vector(prior_df, ["0"] * len(features))
    )
