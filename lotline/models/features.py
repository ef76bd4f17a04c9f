"""Stateless feature encoding that accepts any input value, and the linear regression shared by several models."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log-scale bounds that clip predictions to between 1 and about a trillion.
_LOG_RANGE = (0.0, 28.0)


def with_features(
    df: DataFrame,
    categorical_exprs: Sequence[str],
    numeric_exprs: Sequence[str] = (),
    slots: int = 256,
) -> DataFrame:
    """Add a ``features`` vector column built from SQL expressions.

    Categorical features are hashed into ``slots`` buckets, so null and unseen values need no vocabulary. Each
    numeric feature also gets a missing-value indicator.
    """
    categorical = {
        f"_category_{index}": f"coalesce(upper(string({expr})), '')"
        for index, expr in enumerate(categorical_exprs)
    }
    numeric = {}
    for index, expr in enumerate(numeric_exprs):
        numeric[f"_number_{index}"] = f"coalesce(double({expr}), 0)"
        numeric[f"_missing_{index}"] = f"double(({expr}) IS NULL)"
    projected = df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in (categorical | numeric).items()]
    )
    hasher = FeatureHasher(
        inputCols=list(categorical), outputCol="_hashed", numFeatures=slots
    )
    assembler = VectorAssembler(inputCols=[*numeric, "_hashed"], outputCol="features")
    return assembler.transform(hasher.transform(projected)).drop(
        *categorical, *numeric, "_hashed"
    )


def fit_linear(
    train_df: DataFrame, label: Column, weight: str = "1D"
) -> LinearRegressionModel:
    """Fit a lightly regularised least squares model in a single pass using the normal equations.

    A dummy row with negligible weight is added so that fitting succeeds on an empty training set.
    """
    weighted = train_df.select(
        "features", label.alias("label"), F.expr(weight).alias("weight")
    )
    num_features = train_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    dummy_row = train_df.sparkSession.range(0, 1, 1, 1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)),
        F.lit(1.0),
        F.lit(1e-9),
    )
    return LinearRegression(solver="normal", regParam=1e-3, weightCol="weight").fit(
        weighted.union(dummy_row)
    )


def clipped_exp(log_value: Column) -> Column:
    """Exponentiate a log-scale prediction, clipping it first so the result is always finite and positive."""
    low, high = _LOG_RANGE
    return F.exp(F.least(F.greatest(log_value, F.lit(low)), F.lit(high)))


def holdout_split(label_column: str, unlabeled_split: str) -> Column:
    """Return ``unlabeled_split`` for null labels, ``test`` for every fifth row number, and ``train`` otherwise."""
    return (
        F.when(F.isnull(label_column), unlabeled_split)
        .when(F.pmod("row_no", 5) == 0, "test")
        .otherwise("train")
    )
