"""Test model accuracy on held-out data, and suggestions on synthetic input with known expected results."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, lit, when

from hiremart.jobs import discover_jobs, learning
from hiremart.jobs.sql import build_statement
from hiremart.learning.employer_names import resolve_names
from hiremart.learning.phrase_suggestions import suggest_phrases
from hiremart.learning.role_model import ROLES, predict_roles
from hiremart.learning.salary_model import predict_pay
from hiremart.learning.skill_clusters import cluster_postings
from hiremart.plans.postings import read_postings
from hiremart.sources.inputs import SCHEMAS, read_input
from tests.support import (
    as_tuples,
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    run_sql,
)

LEARNING_JOBS = [
    name for name, job in discover_jobs().items() if job.__module__ == learning.__name__
]
LATEST_POSTINGS_SCHEMA = """
    job_posting_sk string, job_title string, job_description string, job_city string, job_state string,
    job_country string, min_salary int, max_salary int, salary_period string
"""
EMPLOYER_POSTINGS_SCHEMA = (
    "employer_name string, job_uid string, job_description string"
)


def test_role_model_beats_majority_baseline_and_is_calibrated(spark, sample_data):
    predictions = learning.predict_role_from_description(spark, sample_data).toPandas()
    held_out = predictions[predictions.is_test]
    majority_role = predictions[~predictions.is_test].job_role.mode()[0]
    accuracy = (held_out.predicted_role == held_out.job_role).mean()
    assert len(held_out) >= 100
    assert accuracy >= (held_out.job_role == majority_role).mean() + 0.1
    assert held_out.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_role_model_is_robust_to_duplicate_postings(spark, sample_data):
    latest = (
        read_postings(spark, sample_data)
        .latest()
        .select("job_posting_sk", "job_title", "job_description")
    )
    description = " ".join(f"word{i}" for i in range(60))
    duplicates = spark.range(2000).select(
        format_string("f%d", "id"), lit("Data Engineer"), lit(description)
    )

    def compute_accuracy(df):
        held_out = predict_roles(df).where("is_test").toPandas()
        return (held_out.predicted_role == held_out.job_role).mean()

    assert compute_accuracy(latest.union(duplicates)) >= compute_accuracy(latest) - 0.05


def test_pay_model_beats_median_baseline(spark, sample_data):
    predictions = (
        learning.predict_missing_salary(spark, sample_data).toPandas().dropna()
    )
    held_out = predictions[predictions.is_test]
    baseline = predictions[~predictions.is_test].stated_pay.median()
    assert len(held_out) >= 40
    median_abs_error = (held_out.stated_pay - held_out.predicted_pay).abs().median()
    assert median_abs_error <= 0.75 * (held_out.stated_pay - baseline).abs().median()


@pytest.mark.parametrize(
    ("model", "column", "value", "outputs"),
    [
        (predict_roles, "job_title", "BI Engineer", ["predicted_role", "confidence"]),
        (predict_pay, "max_salary", 300_000, ["predicted_pay"]),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, sample_data, model, column, value, outputs
):
    latest = read_postings(spark, sample_data).latest()
    altered = latest.withColumn(
        column, when(col("job_posting_sk") < "3", value).otherwise(col(column))
    )
    assert_tables_equal(
        model(altered).select("job_posting_sk", *outputs),
        model(latest).select("job_posting_sk", *outputs),
    )


def test_models_return_valid_predictions_for_edge_case_postings(spark, awkward_data):
    latest = run_sql(build_statement("latest_posting_state"), awkward_data).to_pandas()
    roles = (
        learning.predict_role_from_description(spark, awkward_data)
        .toPandas()
        .merge(latest)
    )
    with_description = latest[latest.job_description.fillna("").str.strip(" ") != ""]
    assert sorted(roles.job_posting_sk) == sorted(with_description.job_posting_sk)
    assert (
        roles.predicted_role.isin(ROLES).all()
        and roles.confidence.between(0.25, 1).all()
    )
    assert (roles.groupby("job_description").confidence.nunique() == 1).all()
    pay = learning.predict_missing_salary(spark, awkward_data).toPandas()
    assert sorted(pay.job_posting_sk) == sorted(latest.job_posting_sk)
    assert (np.isfinite(pay.predicted_pay) & (pay.predicted_pay > 0)).all()


@pytest.mark.parametrize(
    ("key", "role", "pay"),
    [("f", ("BI Engineer", 1.0), 50.0), ("0", ("Other", 0.25), None)],
)
def test_models_handle_one_or_zero_training_examples(spark, key, role, pay):
    latest = make_df(
        spark,
        [(key, "BI Engineer", "?", None, None, None, 40, 60, "YEAR")],
        LATEST_POSTINGS_SCHEMA,
    )
    assert_rows_equal(
        predict_roles(latest).select("predicted_role", "confidence"), [role]
    )
    assert_rows_equal(predict_pay(latest).select("predicted_pay"), [(pay,)])


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, sample_data):
    posting_skills = run_sql(build_statement("posting_skills"), sample_data).to_pandas()
    profiles = pd.crosstab(posting_skills.job_posting_sk, posting_skills.skill_name)
    result = (
        learning.cluster_postings_by_skills(spark, sample_data)
        .toPandas()
        .set_index("job_posting_sk")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert list(result.skill_count) == list(profiles.sum(axis=1))
    assert set(result.cluster) == set(range(6))
    assert len(profiles.assign(cluster=result.cluster).drop_duplicates()) == len(
        profiles.drop_duplicates()
    )
    centroids = profiles.groupby(result.cluster).transform("mean")
    assert np.allclose(
        result.squared_distance, ((profiles - centroids) ** 2).sum(axis=1)
    )
    assert (
        result.squared_distance.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    skill_sets = make_df(
        spark,
        [("p", ["A"]), ("q", ["A"])],
        "job_posting_sk string, skills array<string>",
    )
    assert_rows_equal(
        cluster_postings(skill_sets, ["A", "B"]), [("p", 1, 0, 0.0), ("q", 1, 0, 0.0)]
    )


def test_suggestions_distinguish_tools_from_boilerplate(spark):
    descriptions = [
        "Nice to have: Pyrrel, Dagwren and Plain\N{NO-BREAK SPACE}Writing, or similar.\nPyPyrrel helps.",
        "Tools (Dagwren/BV/RV, Pyrrel, or similar) matter. Lunch, tea and cake are free.",
        "- Dagwren, Plain\N{NO-BREAK SPACE}Writing, Pyrrel.\r\nWe like PyPyrrel. Lunch, tea, Rarely",
        "",
        None,
    ]
    taxonomy = [
        ("c", name, name.lower(), "standard")
        for name in ("Pyrrel", "Plain Writing", "BV/RV")
    ] + [(None,) * 4]
    suggestions = suggest_phrases(
        make_df(
            spark, [(text,) for text in descriptions * 2], "job_description string"
        ),
        make_df(spark, taxonomy, SCHEMAS["skill_lookup"]),
        min_descriptions=2,
    )
    assert as_tuples(suggestions.drop("related_skill")) == [
        ("dagwren", "new_tool", 3, 2 / 3),
        ("plain\N{NO-BREAK SPACE}writing", "spelling", 2, 1.0),
        ("pypyrrel", "look_alike", 2, 0.75),
    ]


def test_suggestions_recover_skills_removed_from_taxonomy(spark, sample_data):
    removed_skills = [
        "Rubidrift",
        "Skelda",
        "Dicewatch",
        "Tuskarn",
        "Cellmark",
        "Landrafter",
    ]
    is_removed = col("skill_name").isin(removed_skills).eqNullSafe(True)
    taxonomy = read_input(spark, sample_data, "skill_lookup").where(~is_removed)
    suggestions = suggest_phrases(
        read_input(spark, sample_data, "job_sightings"), taxonomy
    )
    assert {name.lower() for name in removed_skills} <= {
        row[0] for row in as_tuples(suggestions)[:15]
    }


def test_suggestions_match_new_tools_in_next_taxonomy(spark, sample_data):
    sql = f"SELECT match_text FROM ({build_statement('next_taxonomy')}) WHERE skill_category = 'Tools, new'"
    suggestions = learning.suggest_taxonomy_phrases(spark, sample_data).where(
        "kind = 'new_tool'"
    )
    assert_rows_equal(
        suggestions.select("phrase"), as_tuples(run_sql(sql, sample_data))
    )


def test_employer_names_merge_only_when_a_match_rule_applies(spark):
    expected = {
        "Müller & Vey": ("Müller & Vey", "none"),
        " THE MULLER AND VEY\t": ("Müller & Vey", "spelling"),
        "Müller & Vey, L.L.C.": ("Müller & Vey", "legal_form"),
        "Müller & Vey Robotics Inc": ("Müller & Vey", "division"),
        "Tandrix": ("Tandrix", "none"),
        "Tandrix.com Services LLC": ("Tandrix", "division"),
        "Tandrix Foods": ("Tandrix Foods", "none"),
        "Tandrex": ("Tandrex", "none"),
        "Global": ("Global", "none"),
        "Port Ames": ("Port Ames", "none"),
        "Port Ames Times": ("Port Ames Times", "none"),
        "Port Ames Life": ("Port Ames Life", "none"),
        "Confidential": ("Confidential", "placeholder"),
        "CONFIDENTIAL": ("CONFIDENTIAL", "placeholder"),
        " ": (" ", "placeholder"),
    }
    shared_job = [
        (name, "shared", None)
        for name in ("Müller & Vey", "Müller & Vey Robotics Inc", "Tandrex", None)
    ]
    sightings = make_df(
        spark,
        [*((name, name, "See our website") for name in expected), *shared_job],
        EMPLOYER_POSTINGS_SCHEMA,
    )
    resolved = resolve_names(sightings).select(
        "employer_name", "resolved_name", "difference"
    )
    assert_rows_equal(
        resolved, [(name, *outcome) for name, outcome in expected.items()]
    )


def test_precision_and_recall_of_merged_employer_names(spark):
    rows, ground_truth = [], {}
    employers = product(
        ["Port Ames", "New Vesk", "Old Harn"], ["", "Times", "Life", "Mills"]
    )
    for employer_id, (town, suffix) in enumerate(employers):
        base_name, description = (
            f"{town} {suffix}".strip(),
            f"Advert {employer_id}. " * 30,
        )
        employer_rows = [
            (base_name, f"job {employer_id}", description),
            (f"{base_name} Robotics", f"job {employer_id}", ""),
            (f"{base_name} Labs", "", description),
        ]
        employer_rows += [
            (template.format(base_name), None, None)
            for template in ("The {}, Inc.", "{} Holdings", "{} Global Services LLC")
        ]
        employer_rows += [
            (f"{base_name} Aviation", f"unrelated {employer_id}", None)
        ] * (employer_id % 4 == 1)
        rows, ground_truth = rows + employer_rows, ground_truth | {
            name: employer_id for name, _, _ in employer_rows
        }
    resolved_keys = dict(
        as_tuples(
            resolve_names(make_df(spark, rows, EMPLOYER_POSTINGS_SCHEMA)).select(
                "employer_name", "resolved_sk"
            )
        )
    )
    true_pairs, merged_pairs = (
        {(a, b) for a, b in combinations(ground_truth, 2) if groups[a] == groups[b]}
        for groups in (ground_truth, resolved_keys)
    )
    assert merged_pairs <= true_pairs
    assert len(merged_pairs) >= 0.9 * len(true_pairs)


def test_suggests_long_spelling_variants_and_look_alikes_with_relaxed_limits(spark):
    text = "Pyrrel, slow-changing wide fact tables, counterrevolutionpyrrel"
    descriptions = make_df(spark, [(text,)], "job_description string")
    skill_names = ("pyrrel", "slow changing wide fact tables")
    taxonomy = make_df(
        spark,
        [("c", name, name, "standard") for name in skill_names],
        SCHEMAS["skill_lookup"],
    )
    suggestions = suggest_phrases(
        descriptions, taxonomy, min_descriptions=1, max_affix=None
    ).select("phrase", "kind")
    assert_rows_equal(
        suggestions,
        [
            ("slow-changing wide fact tables", "spelling"),
            ("counterrevolutionpyrrel", "look_alike"),
        ],
    )


def test_pay_model_fits_high_salaries_but_ignores_outliers(spark):
    jobs = (
        [("Clerk", 50_000)] * 300
        + [("Clerk", 5_000_000)] * 15
        + [("Chief", 600_000)] * 100
    )
    rows = [
        (f"f{i}", title, None, None, None, None, pay, pay, "YEAR")
        for i, (title, pay) in enumerate(jobs)
    ]
    predictions = dict(
        as_tuples(
            predict_pay(make_df(spark, rows, LATEST_POSTINGS_SCHEMA)).select(
                "job_posting_sk", "predicted_pay"
            )
        )
    )
    assert [predictions["f0"], predictions["f400"]] == pytest.approx(
        [50_000, 600_000], rel=0.05
    )


@pytest.mark.parametrize("name", LEARNING_JOBS)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert discover_jobs()[name](spark, empty_data).collect() == []
