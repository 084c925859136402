"""Salary models trained on listings with stated pay. Both are ridge regressions on log pay."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    zeroifnull,
)

from jobtide.models import features
from jobtide.models.features import MAX_VALID_PAY, MIN_VALID_PAY, TEST, TRAIN
from jobtide.operators.matching import skill_set
from jobtide.operators.ordering import exact_quantiles
from jobtide.runtime import checkpoint_eagerly, create_small_df
from jobtide.schemas import DOUBLE, TEXT, struct

# Up to this many features Spark solves a regression exactly, in one pass over the rows.
_MAX_FEATURES_FOR_ONE_PASS = 4096


@dataclass(frozen=True)
class PayEstimates:
    """Estimates for all listings, with the test mean absolute error of the model and of a
    median-pay baseline. Both errors are None if the train or test split is empty."""

    listings: DataFrame
    model_error: float | None
    median_error: float | None


def estimate_salaries(
    tagged: DataFrame, model_path: str, test_from: date, l2_penalty: float = 3.0
) -> PayEstimates:
    """Regress pay on title, category, location and skills, save the model and score all listings.

    No word, category or skill is dropped from the vocabulary. Salary amounts are never features.
    """
    tokens = concat(
        features.word_tokens("title"),
        features.word_tokens("location_restriction"),
        features.value_token("category"),
        features.skill_tokens(),
    )
    split = features.split_by_time("stated_pay", test_from)
    listings = checkpoint_eagerly(
        features.with_stated_pay(tagged).select(
            "id", split, "stated_pay", tokens.alias("tokens")
        )
    )
    train = listings.filter(col("split") == TRAIN).withColumn(
        "label", log("stated_pay")
    )
    if train.isEmpty():
        unscored = listings.drop("tokens").withColumn(
            "estimated_pay", lit(None).cast("double")
        )
        return PayEstimates(unscored, None, None)

    vectorizer = features.fit_token_vectorizer(train)
    ridge = _build_ridge_regression(train, l2_penalty, len(vectorizer.vocabulary)).fit(
        vectorizer.transform(train)
    )
    PipelineModel([vectorizer, ridge]).save(model_path)

    estimate = least(
        greatest(exp("prediction"), lit(MIN_VALID_PAY)), lit(MAX_VALID_PAY)
    )
    predictions = (
        PipelineModel.load(model_path)
        .transform(listings)
        .select("id", "split", "stated_pay", estimate.alias("estimated_pay"))
    )
    median = exact_quantiles(train, ["split"], "stated_pay", {"median": 0.5}).first()[
        "median"
    ]
    errors = predictions.filter(col("split") == TEST).agg(
        avg(F.abs(col("estimated_pay") - col("stated_pay"))),
        avg(F.abs(col("stated_pay") - median)),
    )
    return PayEstimates(predictions, *errors.first())


def skill_salary_premiums(tagged: DataFrame, l2_penalty: float = 10.0) -> DataFrame:
    """Estimate each skill's pay multiplier (`pay_factor`), controlling for the other skills.

    The L2 penalty shrinks the multipliers of rare skills towards 1, and splits the effect equally
    between skills that always co-occur.
    """
    labelled = checkpoint_eagerly(
        features.with_stated_pay(tagged)
        .filter(isnotnull("stated_pay"))
        .select(skill_set().alias("skills"), log("stated_pay").alias("label"))
    )
    vectorizer = features.fit_token_vectorizer(labelled, "skills")
    skills, coefficients = vectorizer.vocabulary, []
    if skills:
        ridge = _build_ridge_regression(labelled, l2_penalty, len(skills))
        coefficients = ridge.fit(vectorizer.transform(labelled)).coefficients.toArray()
    pay_factors = create_small_df(
        tagged.sparkSession,
        zip(skills, map(math.exp, coefficients)),
        struct(skill=TEXT, pay_factor=DOUBLE),
    )
    return (
        labelled.select(explode("skills").alias("skill"))
        .groupBy("skill")
        .agg(count("*").alias("listing_count"))
        .join(pay_factors, "skill")
    )


def _build_ridge_regression(
    rows: DataFrame, l2_penalty: float, feature_count: int
) -> LinearRegression:
    """Build a regression minimising the squared errors plus `l2_penalty` times the squared weights.

    Spark averages the errors and scales the label by its standard deviation, which its two solvers
    define differently. `regParam` is rescaled to compensate for both.
    """
    use_normal_solver = feature_count <= _MAX_FEATURES_FOR_ONE_PASS
    label_stddev = stddev_pop("label") if use_normal_solver else stddev_samp("label")
    scale = rows.agg(zeroifnull(label_stddev) / count("*")).first()[0]
    return LinearRegression(
        regParam=l2_penalty * scale,
        standardization=False,
        solver="normal" if use_normal_solver else "l-bfgs",
        tol=1e-12,
        maxIter=500,
    )
