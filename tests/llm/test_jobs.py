"""Test the corpus jobs and pipeline on sample, edge-case and empty tables. All personal data is synthetic."""

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hiremart.llm import bpe, jobs, pii
from hiremart.llm.__main__ import main
from hiremart.scratch import materialize
from hiremart.session import default_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.support import (
    as_tuples,
    assert_tables_equal,
    make_df,
    simulate_executor_loss,
)

ALL_JOBS = [*jobs.ALL_JOBS, corpus_pipeline.run]
ROW_PRESERVING_JOBS = [
    job
    for job in jobs.ALL_JOBS
    if job not in (jobs.document_licenses, jobs.embedding_duplicates)
]


def write_tables(spark, data_dir, docs_df, labels):
    tables = {
        "documents": docs_df,
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
        "embeddings": make_df(
            spark, [], "vec_id long, embedding array<float>, label int"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def count_output_rows(spark, selected_jobs, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return list(
            pool.map(lambda job: len(job(spark, data_dir).toArrow()), selected_jobs)
        )


def join_input_table(result_df, data_dir, table):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table}.parquet"),
        on="doc_id",
        suffixes=("", "_given"),
    )


def test_empty_tables_produce_no_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, make_df(spark, [], DOCUMENT_SCHEMA), [])
    assert count_output_rows(spark, ALL_JOBS, data_dir) == [0] * len(ALL_JOBS)


def test_row_count_is_preserved_for_edge_case_tables(spark, tmp_path):
    labels = [
        (1, 0, 0),
        (2, None, 1),
        (4, 1, None),
        (5, 1, 0),
        (5, 0, 1),
        (None, 1, 1),
        (77, 1, 1),
    ]
    data_dir = write_tables(spark, tmp_path, make_edge_case_documents_df(spark), labels)
    assert count_output_rows(spark, ROW_PRESERVING_JOBS, data_dir) == [
        len(EDGE_CASE_ROWS)
    ] * len(ROW_PRESERVING_JOBS)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, sample_data, tmp_path, job, label
):
    result_pdf = join_input_table(job(spark, sample_data), sample_data, "labels")
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.predicted == result_pdf[label])[
        result_pdf.held_out
    ].mean() >= 0.95
    result_pdf.assign(**{label: result_pdf[label] ^ result_pdf.held_out})[
        ["doc_id", label]
    ].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    flipped_pdf = result_pdf.merge(job(spark, str(tmp_path)).toPandas(), on="doc_id")
    assert np.allclose(flipped_pdf.score_x, flipped_pdf.score_y)


def test_duplicate_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs_df = make_df(
        spark,
        [(i, generate_text(i, 5 + 9 * i), "aa", "s1", 0) for i in range(30)],
        DOCUMENT_SCHEMA,
    )
    labels = [(i, int(i % 7 + i // 4 > 6), 0) for i in range(30)]
    baseline_df, duplicated_df = (
        jobs.quality_scores(
            spark,
            write_tables(
                spark, tmp_path_factory.mktemp("labelled"), docs_df, label_rows
            ),
        )
        for label_rows in (labels, labels + labels[10:20] * 3)
    )
    assert_tables_equal(duplicated_df, baseline_df)


def test_held_out_languages_are_predicted(spark, sample_data):
    result_pdf = join_input_table(
        jobs.document_languages(spark, sample_data), sample_data, "documents"
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.99


def test_digests_match_tiktoken_ids_and_original_text(spark, sample_data):
    encoding = make_tiktoken_encoding(
        bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / jobs.RANK_FILE)
    )
    for row in join_input_table(
        jobs.token_round_trip(spark, sample_data), sample_data, "documents"
    ).itertuples():
        ids = np.array(encoding.encode_ordinary(row.text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), row.text.encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_source_mix_is_within_tolerance_of_targets(spark, sample_data):
    result_pdf = jobs.source_mix(spark, sample_data).toPandas()
    sources_pdf = result_pdf.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * sources_pdf["size"].sum())
    assert sources_pdf.taken.sum() == pytest.approx(sources_pdf.target.sum(), rel=0.05)
    assert (
        result_pdf.taken == result_pdf["size"] * result_pdf.copies
    ).all() and result_pdf.copies.max() == 2


def test_cli_writes_job_output(spark, sample_data, tmp_path):
    main(["document_fingerprints", sample_data, str(tmp_path / "out")])
    result_pdf = join_input_table(
        spark.read.parquet(str(tmp_path / "out")).drop("tree"), sample_data, "documents"
    )
    assert (
        result_pdf.fingerprint.nunique() == result_pdf.text.nunique() < len(result_pdf)
    )


def test_each_stage_transforms_previous_stage_output(spark):
    pii_text = f"{generate_text(20)} ann.lee@example.org, born May 5, 1987"
    extra_rows = [
        (20, pii_text, "aa", "s1", len(pii_text)),
        (21, pii_text.replace(" ", "  "), "aa", "s2", 0),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS + extra_rows, DOCUMENT_SCHEMA)
    )
    stage_outputs = {}
    secret = "a key made up for the test"
    with default_settings(spark, {jobs.PSEUDONYM_KEY_SETTING: secret}):
        for name, stage in corpus_pipeline.STAGES:
            result_df = stage(spark, docs_df, "")
            simulate_executor_loss(spark)
            stage_outputs[name] = docs_df = materialize(result_df)
    ids = {
        name: sorted(str(doc_id) for (doc_id,) in as_tuples(df.select("doc_id")))
        for name, df in stage_outputs.items()
    }
    assert all(
        df.schema == make_df(spark, [], DOCUMENT_SCHEMA).schema
        for df in list(stage_outputs.values())[:-1]
    )
    assert ids["language_id"] == ["-6", "20", "21", "4", "5", "5", "None"]
    assert ids["simhash_near_dedup"] == ids["pii"] == ["-6", "20", "4", "None"]
    assert ids["mix_sources"] == ids["byte_bpe"] and ids["mix_sources"].count("-6") == 2
    pseudonymized_df = stage_outputs["pii"].where(
        "doc_id = 20 AND n_chars = length(text) AND text NOT RLIKE 'ann.lee|May 5, 1987'"
    )
    assert (
        pii.depseudonymize(pseudonymized_df, secret.encode()).first().text == pii_text
    )
    assert docs_df.where("NOT round_trips OR n_tokens = 0").isEmpty()
