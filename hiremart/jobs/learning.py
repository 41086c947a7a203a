"""Machine learning and text mining jobs on the postings."""

from pyspark.sql import DataFrame, SparkSession

from hiremart.learning.employer_names import resolve_names
from hiremart.learning.phrase_suggestions import suggest_phrases
from hiremart.learning.role_model import predict_roles
from hiremart.learning.salary_model import predict_pay
from hiremart.learning.skill_clusters import cluster_postings
from hiremart.plans.marts import LOCATION_COLUMNS
from hiremart.plans.postings import read_postings
from hiremart.reports.salaries import PAY_COLUMNS
from hiremart.sources.inputs import read_input


def predict_role_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's role from its description alone."""
    return predict_roles(
        read_postings(spark, data_dir).latest("job_title", "job_description")
    )


def predict_missing_salary(
    spark: SparkSession, data_dir: str, prior_pay: float = 100_000.0
) -> DataFrame:
    """Predict annual salary for all postings, stated or not. Falls back to `prior_pay` if no posting has a salary."""
    latest = read_postings(spark, data_dir).latest(
        "job_title", "job_description", *LOCATION_COLUMNS, *PAY_COLUMNS
    )
    return predict_pay(latest, prior_pay=prior_pay)


def cluster_postings_by_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the postings into six skill profiles."""
    postings = read_postings(spark, data_dir)
    return cluster_postings(postings.skill_sets(), postings.skill_names())


def suggest_taxonomy_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tools and spelling variants that appear in descriptions but are missing from the taxonomy."""
    return suggest_phrases(
        read_input(spark, data_dir, "job_sightings"),
        read_input(spark, data_dir, "skill_lookup"),
    )


def resolve_employer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw employer name to its canonical name."""
    return resolve_names(read_input(spark, data_dir, "job_sightings"))
