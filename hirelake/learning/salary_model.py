"""Impute pay for negotiable-salary postings (the majority) from postings with a stated salary."""

from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from hirelake.functions.salary import (
    MIN_PLAUSIBLE_MONTHLY,
    MAX_PLAUSIBLE_MONTHLY,
    is_plausible,
)
from hirelake.functions.seniority import seniority_band
from hirelake.functions.sqltext import listed
from hirelake.functions.text import fold
from hirelake.learning import features
from hirelake.session import materialize, run_concurrently

# Default prediction when the other folds have no stated salaries to train on.
FALLBACK_MONTHLY = 50_000
# Divided by the training row count to get the ridge penalty, so more data means less shrinkage.
SHRINKAGE = 6.0

_FEATURES_EXPR = f"""concat({features.SKILLS}, {features.TITLE_TERMS}, array_compact(array(
    concat('role:', role), IF(ai_inflected, concat('ai:', role), NULL), concat('source:', source),
    concat('band:', {seniority_band("seniority_years")}), concat('years:', seniority_years),
    concat('place:', {fold("location")}))))"""


def impute_salaries(
    enriched: DataFrame, n_folds: int = 4, n_features: int = 2**15
) -> DataFrame:
    """Return each posting's ``predicted_monthly`` and its plausible ``stated_monthly``, if any.

    Fits ridge regression on log salary, with features hashed into ``n_features`` buckets. Postings
    are assigned to folds by id and predictions are out-of-fold, so a posting's salary never leaks
    into its own prediction.
    """
    salary_column = "salary.monthly_point"
    postings = enriched.selectExpr(
        "posting_id",
        "role",
        f"IF({is_plausible(salary_column)}, {salary_column}, NULL) AS stated_monthly",
        f"pmod(xxhash64(posting_id), {n_folds:d}) AS fold",
        f"{_FEATURES_EXPR} AS traits",
    )
    encoder = HashingTF(
        numFeatures=n_features, binary=True, inputCol="traits", outputCol="features"
    )
    encoded = encoder.transform(materialize(postings))

    labelled = encoded.filter("stated_monthly IS NOT NULL")
    examples = materialize(
        labelled.selectExpr("fold", "features", "ln(stated_monthly) AS label")
    )
    fit_tasks = (
        partial(_fit_excluding_fold, fold, examples) for fold in range(n_folds)
    )
    prediction_exprs = []
    for model in run_concurrently(postings.sparkSession, *fit_tasks):
        encoded = model.transform(encoded) if model else encoded
        prediction_exprs.append(
            f"exp({model.getPredictionCol()})" if model else f"{FALLBACK_MONTHLY}D"
        )

    monthly_expr = f"round(array({listed(*prediction_exprs)})[fold], -2)"
    return encoded.selectExpr(
        "posting_id",
        "role",
        "stated_monthly",
        f"least(greatest({monthly_expr}, {MIN_PLAUSIBLE_MONTHLY}), {MAX_PLAUSIBLE_MONTHLY}) AS predicted_monthly",
    )


def _fit_excluding_fold(fold: int, examples: DataFrame) -> LinearRegressionModel | None:
    training = examples.filter(f"fold <> {fold}")
    n_examples = training.count()
    if not n_examples:
        return None
    ridge = LinearRegression(
        solver="l-bfgs",
        regParam=SHRINKAGE / n_examples,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    return ridge.setPredictionCol(f"log_pay_{fold}").fit(training)
