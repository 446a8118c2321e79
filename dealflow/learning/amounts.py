"""Estimate funding round amounts by regression, as a cross-check on median imputation."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.learning.holdout import TEST, is_test, uuid_held_out
from dealflow.operators.rows import conform
from dealflow.plans.revisions import current_rounds
from dealflow.sources.scratch import materialize

# Stages, countries and years are hashed into this many features, few enough for the normal solver to fit in one pass.
NUM_HASH_FEATURES = 1024
RIDGE_PENALTY = 0.01


def estimate_amounts(funding_rounds: DataFrame, investments: DataFrame) -> DataFrame:
    """Predict the USD amount of every undisclosed or held-out round from stage, country, year and investor count.

    The model is a ridge regression on the log amount. Predictions are clipped to the range of the
    training amounts, and are null only if the training set is empty.
    """
    investor_counts = investments.groupBy("round_uuid").agg(
        F.count("*").alias("investors")
    )
    num_investors = F.coalesce("investors", F.lit(0))
    features = {
        "stage": F.lower(F.trim("investment_type")),
        "country": F.col("country_code"),
        "year": F.year("announced_on").cast("string"),
        "has_investors": num_investors > 0,
        "log_investors": F.log1p(num_investors),
    }
    current = current_rounds(
        funding_rounds.drop("org_uuid", "org_name", "post_money_valuation_usd")
    )
    rounds = materialize(
        conform(
            current.join(investor_counts, "round_uuid", "left"),
            "round_uuid",
            actual_usd="raised_amount_usd",
            **features,
        )
    )
    amount = F.col("actual_usd")
    is_held_out = uuid_held_out("round_uuid")
    train_df = rounds.filter((amount > 0) & ~is_held_out).withColumn(
        "label", F.ln(amount)
    )
    inference_df = rounds.filter(amount.isNull() | ((amount > 0) & is_held_out))

    min_amount, max_amount = train_df.agg(F.min(amount), F.max(amount)).first()
    predicted = F.lit(min_amount).cast("double")
    if min_amount != max_amount:
        stages = [
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
            ),
            LinearRegression(regParam=RIDGE_PENALTY, solver="normal"),
        ]
        inference_df = Pipeline(stages=stages).fit(train_df).transform(inference_df)
        predicted = F.least(
            F.greatest(F.exp("prediction"), F.lit(min_amount)), F.lit(max_amount)
        )
    split_name = F.when(amount.isNull(), "undisclosed").otherwise(TEST)
    return conform(
        inference_df,
        "round_uuid",
        split_name=split_name,
        actual_usd=amount,
        predicted_usd=predicted,
    )


def evaluate_amount_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the held-out round count, mean absolute log error and mean signed log error."""
    log_error = F.ln(F.col("predicted_usd") / F.col("actual_usd"))
    return estimates.filter(is_test()).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(log_error)).alias("mean_log_error"),
        F.avg(log_error).alias("log_bias"),
    )
