"""Weighted logistic regression, trained on users aggregated by identical features and label."""

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, explode, expr, lit

from lectern.session import materialize

# L2 regularization strength: coefficients shrink towards 0 under a prior worth this many average users.
PRIOR_USERS = 20
MAX_SOLVER_ITERATIONS = 2**31 - 1


def predict_probability(
    training_df: DataFrame,
    label: Column,
    scoring_df: DataFrame,
    categories: Mapping[str, Column],
    numbers: Mapping[str, Column],
) -> DataFrame:
    """Fit a model of `label` on `training_df` and add its predicted probability to `scoring_df` as `chance`.

    `categories` are one-hot encoded: every training value, including null, has its own coefficient, and
    unseen values are treated as average. The numeric features in `numbers` must not be null.
    `training_df` is scanned once and aggregated to one weighted sparse row per combination of features
    and label, so the cost of a solver iteration does not grow with the number of users.
    """
    tokens = [
        concat_ws("=", lit(name), column.cast("string"))
        for name, column in categories.items()
    ]
    features = {"_labels": array(*tokens)} | {
        f"_{name}": column for name, column in numbers.items()
    }
    grouped = training_df.withColumns(features).groupBy(
        *features, label.cast("int").alias("outcome")
    )
    weighted_df = materialize(
        grouped.agg(count("*").alias("users")).sortWithinPartitions(
            *features, "outcome"
        )
    )
    num_users, base_rate = weighted_df.agg(
        F.sum("users"), expr("sum(users * outcome) / sum(users)")
    ).first()
    if not num_users or not 0 < base_rate < 1:
        return scoring_df.withColumn("chance", lit(base_rate if num_users else 0.5))

    # Sort the training rows and the vocabulary so that the solver's summation order is deterministic.
    vocabulary = sorted(
        token
        for (token,) in weighted_df.select(explode("_labels")).distinct().collect()
    )
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_labels", outputCol="_flags"
        ),
        VectorAssembler(
            inputCols=["_flags", *(f"_{name}" for name in numbers)],
            outputCol="_features",
        ),
        LogisticRegression(
            featuresCol="_features",
            labelCol="outcome",
            weightCol="users",
            probabilityCol="_chances",
            regParam=PRIOR_USERS * base_rate * (1 - base_rate) / num_users,
            standardization=False,
            maxIter=MAX_SOLVER_ITERATIONS,
        ),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(weighted_df)
        .transform(scoring_df.withColumns(features))
    )
    return predictions.select(
        *scoring_df.columns, vector_to_array(col("_chances"))[1].alias("chance")
    )
