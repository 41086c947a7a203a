"""Estimate yearly pay for postings with no stated salary."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    exp,
    flatten,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    transform,
)

from hiremart.functions.keys import normalize_label
from hiremart.functions.text import distinct_words
from hiremart.learning.features import examples
from hiremart.plans.history import POSTING_KEY
from hiremart.plans.marts import LOCATION_COLUMNS
from hiremart.reports.salaries import yearly_pay

# Weight of a title or location token relative to a description token, so that the description doesn't dominate.
HEADLINE_WEIGHT = 6

# Log residual at which a posting's weight is halved: first relative to the median, then to the first fit.
ERROR_SCALES = (0.7, 0.35)

# Clip exponents to this magnitude to keep exp() within the range of a double.
_MAX_EXPONENT = 600.0


def predict_pay(
    latest: DataFrame,
    penalty: float = 10,
    iterations: int = 25,
    prior_pay: float | None = None,
) -> DataFrame:
    """Return each posting's `stated_pay`, if any, and a `predicted_pay` based on its title, location and description.

    Uses ridge regression on log pay, since seniority and location have multiplicative effects. The model is fitted
    on all postings in the training split with a positive stated pay. Iterative reweighting approximates Cauchy loss,
    which limits the influence of outliers such as amounts in cents or hourly rates. Without training data, the
    prediction falls back to `prior_pay` (null by default).
    """
    dataset = examples(latest, yearly_pay().alias("stated_pay"), _tokens())
    pay = col("stated_pay")
    labeled = dataset.filter(~col("is_test") & (pay > 0))
    count, median = labeled.select(F.count("*"), percentile_approx(pay, 0.5)).first()
    if median is None:
        return dataset.select(
            POSTING_KEY,
            pay,
            "is_test",
            lit(prior_pay).cast("double").alias("predicted_pay"),
        )
    estimator = LinearRegression(
        regParam=penalty / count,
        maxIter=iterations,
        standardization=False,
        solver="l-bfgs",
        weightCol="weight",
    )
    train_df = labeled.withColumns({"label": log(pay / median), "prediction": lit(0.0)})
    for scale in ERROR_SCALES:
        residual = (col("label") - col("prediction")) / scale
        weighted = train_df.withColumn("weight", 1 / (1 + residual * residual)).drop(
            "prediction"
        )
        model = estimator.fit(weighted)
        train_df = model.transform(weighted)
    exponent = greatest(lit(-_MAX_EXPONENT), least("prediction", lit(_MAX_EXPONENT)))
    return model.transform(dataset).select(
        POSTING_KEY, pay, "is_test", (median * exp(exponent)).alias("predicted_pay")
    )


def _tokens() -> Column:
    city, state, country = map(normalize_label, LOCATION_COLUMNS)
    location_tokens = [
        concat_ws("/", lit("in"), *[country, state, city][:depth])
        for depth in (1, 2, 3)
    ]
    title_tokens = transform(
        distinct_words("job_title"), lambda word: concat(lit("as/"), word)
    )
    boosted_tokens = array_repeat(
        concat(title_tokens, array(*location_tokens)), HEADLINE_WEIGHT
    )
    return concat(flatten(boosted_tokens), distinct_words("job_description"))
