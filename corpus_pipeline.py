"""Convert raw documents to token ids: identify languages, drop near-duplicates, pseudonymize, mix and tokenize.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the `documents` columns. Their results are materialized to shared storage, so losing an executor only recomputes part
of a stage. Every stage returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from hiremart.llm import bpe, jobs, language, mixing, pii, simhash
from hiremart.llm.inputs import prepare_job_input
from hiremart.llm.tasks import sanitize_text
from hiremart.scratch import materialize, scratch_scope
from hiremart.session import build_session
from hiremart.sources.inputs import read_input

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labeled documents and keep the documents it identifies confidently.

    Texts that are null, empty or contain no letters are dropped. A document does not need a label to be kept.
    """
    docs = _prepare_documents(docs)
    return language.filter_identified(docs, language.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the document with the lowest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(_prepare_documents(docs), jobs.SIMHASH)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars` for the affected rows. Other rows are unchanged."""
    pseudonymized_df = pii.pseudonymize(
        _prepare_documents(docs), jobs.get_pseudonym_key(spark)
    )
    n_chars = when(col("n_pii") > 0, length("text").cast("long")).otherwise(
        col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Upsampled copies keep their id."""
    word_count = mixing.word_count("text")
    return mixing.mix_sources(
        _prepare_documents(docs),
        jobs.MIX_WEIGHTS,
        word_count,
        jobs.MIX_BUDGET,
        jobs.MIX_MAX_RATE,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids`, treating null as empty. `round_trips` flags whether decoding restores it."""
    tokenizer = bpe.Tokenizer.from_rank_file(jobs.RANK_FILE)
    return bpe.encode_texts(
        _prepare_documents(docs), tokenizer, round_trip=True
    ).select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", pseudonymize),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_input(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return prepare_job_input(docs.select(*DOCUMENT_COLUMNS))


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into mixed, cleaned token ids."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
