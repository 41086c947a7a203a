"""Jobs that run the corpus operators with production settings on full tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from hiremart.functions.arithmetic import or_zero
from hiremart.llm import (
    bpe,
    embeddings,
    language,
    licenses,
    merkle,
    mixing,
    pii,
    quality,
    simhash,
    toxicity,
)
from hiremart.llm.descent import DescentSettings
from hiremart.llm.inputs import in_fold, read_corpus
from hiremart.llm.license_catalog import load_builtin_licenses
from hiremart.operators.joins import join_null_safe
from hiremart.scratch import materialize
from hiremart.sources.inputs import read_input

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SIMHASH = simhash.SimHashSettings(shingle_words=3, max_distance=2)

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_RATE = 2.0

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.hiremart.pseudonym.secret"
PUBLIC_TRIAL_KEY = "a public key, only for trying the job out"

log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured key, falling back to a public trial key that lets anyone reverse the pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s isn't set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
        key = PUBLIC_TRIAL_KEY
    return key.encode()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third of the documents are `held_out` from training.

    Labels are deduplicated, and a document with conflicting labels contributes one training example per label.
    """
    held_out = in_fold(3, 1)
    features = materialize(
        quality.with_statistics(read_corpus(spark, data_dir)).select(
            "doc_id", "statistics"
        )
    )
    labels = (
        read_input(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    model = quality.fit_quality(features.join(labels, "doc_id"), label="quality")
    scored = quality.score_quality(features, model, threshold=0.5)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with their positions."""
    docs = read_corpus(spark, data_dir)
    return pii.pseudonymize(docs, get_pseudonym_key(spark)).select(
        "doc_id", "text", "n_pii", "pii"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with supporting evidence. A third are `held_out` from the training labels."""
    held_out = in_fold(3, 1)
    docs = read_corpus(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, read_input(spark, data_dir, "labels").filter(~held_out), label="toxic"
    )
    scored = toxicity.score_toxicity(docs, model, threshold=0.7)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "nearest",
        "telling_words",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document. Returns its token count and digests of the token IDs and decoded bytes."""
    tokenizer = bpe.Tokenizer.from_rank_file(RANK_FILE, tokenizer_dir)
    return bpe.encode_texts(
        read_corpus(spark, data_dir), tokenizer, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources to 150% of the corpus word count, reporting the words sampled per document as `taken`.

    Sources are sorted by code point, nulls last, and assigned the repeating weights 3, 1, 2. Each document is sampled
    at most twice.
    """
    docs = read_corpus(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    plan = mixing.plan_copies(
        doc_sizes,
        mixing.compute_sampling_rates(doc_sizes, MIX_WEIGHTS, MIX_BUDGET, MIX_MAX_RATE),
    )
    emitted_counts = (
        mixing.explode_copies(plan)
        .groupBy("doc_id", "source")
        .agg(F.max("copy").alias("emitted"))
    )
    return join_null_safe(plan, emitted_counts, ["doc_id", "source"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * or_zero("emitted")).alias("taken"),
        "source",
        "copies",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its paragraphs or lines."""
    return licenses.scan_licenses(
        read_corpus(spark, data_dir), load_builtin_licenses(spark)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity of at least 0.95, flagging each cluster's lowest ID as `kept`."""
    return embeddings.cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"), DescentSettings(threshold=0.95)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash, for later change detection without the original text."""
    return merkle.with_fingerprints(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint", "tree"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents are `held_out` from training."""
    held_out = in_fold(4, 2)
    docs = read_corpus(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "code_bits",
        "bits_per_byte",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash of three-word shingles, linking pairs within Hamming distance 2."""
    return simhash.simhash_groups(read_corpus(spark, data_dir), SIMHASH)


ALL_JOBS = (
    quality_scores,
    pseudonymized_texts,
    toxicity_scores,
    token_round_trip,
    source_mix,
    document_licenses,
    embedding_duplicates,
    document_fingerprints,
    document_languages,
    simhash_duplicates,
)
