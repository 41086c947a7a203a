"""Feature engineering shared by the models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring

from hiremart.operators.spreading import repartition_if_small
from hiremart.plans.history import POSTING_KEY
from hiremart.scratch import materialize

NUM_HASHED_FEATURES = 2**14


def examples(postings: DataFrame, target: Column, tokens: Column) -> DataFrame:
    """Return each posting's key, `target`, `is_test` and sparse `features`, materialized for training and scoring.

    The test set holds out 3/16 of the postings by hashed key, so the split is deterministic across runs.
    Features are hashed term frequencies, which need no vocabulary and handle unseen words.
    """
    is_test = substring(POSTING_KEY, 1, 1).isin("0", "1", "2")
    tokenized = repartition_if_small(postings).select(
        POSTING_KEY, target, is_test.alias("is_test"), tokens.alias("tokens")
    )
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return materialize(hasher.transform(tokenized).drop("tokens"))
