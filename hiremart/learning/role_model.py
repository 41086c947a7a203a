"""Predict a posting's role from its description, for titles that match no role phrase."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    count,
    exp,
    explode,
    get,
    lit,
    log,
)

from hiremart.functions.columns import array_literal
from hiremart.functions.text import has_text, distinct_words
from hiremart.learning.features import examples
from hiremart.plans.history import POSTING_KEY
from hiremart.plans.roles import OTHER_ROLE, ROLE_PHRASES, classify_role

ROLES = [OTHER_ROLE, *ROLE_PHRASES]
TEMPERATURES = [1.25**step for step in range(20)]

# Most hashed features are zero, so add-one smoothing would dominate the counts of a rare role.
SMOOTHING = 0.02


def predict_roles(latest: DataFrame) -> DataFrame:
    """Return the title-based role, `predicted_role` and `confidence` for each posting with a description.

    Naive Bayes is fitted on the description words in a single pass over the training split. The model is heavily
    overconfident, so a second pass applies temperature scaling. `confidence` is the calibrated probability.
    """
    postings = latest.filter(has_text("job_description"))
    dataset = examples(
        postings, classify_role().alias("job_role"), distinct_words("job_description")
    )
    is_train = ~col("is_test")
    train_roles = dataset.filter(is_train).select(collect_set("job_role")).first()[0]
    roles = [role for role in ROLES if role in train_roles]
    if len(roles) < 2:
        # Too few classes to train on: a single role gets probability 1; with none, use a uniform prior.
        prediction = lit((roles or ROLES)[0])
        confidence = lit(1 / len(roles or ROLES))
    else:
        dataset = dataset.withColumn(
            "label", array_position(lit(roles), col("job_role")) - 1.0
        )
        model = _fit(dataset.filter(is_train))
        dataset = model.transform(dataset).withColumn(
            "scores", vector_to_array(col("rawPrediction"))
        )
        prediction = get(lit(roles), col("prediction").cast("int"))
        confidence = _confidence(lit(_fit_temperature(dataset.filter(is_train))))
    return dataset.select(
        POSTING_KEY,
        "job_role",
        "is_test",
        prediction.alias("predicted_role"),
        confidence.alias("confidence"),
    )


def _fit(train_df: DataFrame) -> NaiveBayesModel:
    """Fit Naive Bayes, weighting duplicate descriptions by 1 + log(count) so that one posting can't dominate a role."""
    weighted = train_df.groupBy("label", "features").agg(
        (1 + log(count("*"))).alias("weight")
    )
    return NaiveBayes(smoothing=SMOOTHING, weightCol="weight", probabilityCol="").fit(
        weighted
    )


def _confidence(temperature: Column) -> Column:
    """Return the maximum softmax probability of the log `scores` at the given temperature."""
    max_score = array_max("scores")
    return 1 / aggregate(
        "scores",
        lit(0.0),
        lambda acc, score: acc + exp((score - max_score) / temperature),
    )


def _fit_temperature(predictions: DataFrame) -> float:
    """Grid-search the temperature that minimizes the Brier score of the top prediction."""
    is_correct = (col("prediction") == col("label")).cast("double")
    grid = predictions.withColumn(
        "temperature", explode(array_literal(TEMPERATURES, "double"))
    )
    brier_score = avg((_confidence(col("temperature")) - is_correct) ** 2)
    errors = grid.groupBy("temperature").agg(brier_score.alias("error"))
    return errors.orderBy("error", "temperature").first().temperature
