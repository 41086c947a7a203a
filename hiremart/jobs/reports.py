"""Reports on roles, skills, salaries, employers and posting activity.

Reports that use `read_postings` also accept a built warehouse as `data_dir`, in which case they read its stored
history and bridge tables.
"""

from pyspark.sql import DataFrame, SparkSession

from hiremart.plans.marts import LOCATION_COLUMNS
from hiremart.plans.postings import read_postings, read_rules
from hiremart.reports import activity, employers, feed, roles, salaries, skills
from hiremart.reports.salaries import PAY_COLUMNS
from hiremart.sources.inputs import read_input


def classify_title_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role and posting count for each job title."""
    return roles.title_roles(read_postings(spark, data_dir).history("job_title"))


def postings_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per tracked role across the full history."""
    return roles.postings_by_role(read_postings(spark, data_dir).history("job_title"))


def remote_postings_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of remote postings for each tracked role."""
    return roles.remote_postings(
        read_postings(spark, data_dir).history("job_title", "is_remote")
    )


def remote_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of remote postings for each tracked role."""
    return roles.remote_share_trend(
        read_postings(spark, data_dir).history("job_title", "is_remote")
    )


def location_role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tracked role's postings by city, state and country."""
    return roles.location_role_summary(
        read_postings(spark, data_dir).history("job_title", *LOCATION_COLUMNS)
    )


def approx_rolling_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings per role and day over a rolling four-week window."""
    return roles.rolling_postings(read_input(spark, data_dir, "job_sightings"))


def skill_demand_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: the percentage of each tracked role's postings that mention each skill."""
    return skills.skill_demand_by_role(skill_share_by_role(spark, data_dir))


def skill_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts underlying `skill_demand_by_role`, one row per skill and role."""
    return skills.skill_share(read_postings(spark, data_dir).traits())


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of new postings."""
    postings = read_postings(spark, data_dir)
    return skills.skill_demand_trend(
        postings.scrapes(), postings.skill_sets(), postings.skill_names()
    )


def top_skills_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested skills for each employer."""
    postings = read_postings(spark, data_dir)
    return skills.top_skills_by_employer(postings.scrapes(), postings.skill_sets())


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which skill pairs co-occur more often than expected by chance."""
    postings = read_postings(spark, data_dir)
    return skills.skill_cooccurrence(
        postings.scrapes(), postings.skill_sets(), postings.skill_names()
    )


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent skill itemsets of any size, with a minimum support of 2% of postings."""
    postings = read_postings(spark, data_dir)
    return skills.frequent_skill_sets(postings.scrapes(), postings.skill_sets())


def skill_veto_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches per match type and those removed by exclusions, to help tune the rules."""
    return skills.exclusion_audit(
        read_postings(spark, data_dir).history("job_description"),
        read_rules(spark, data_dir),
    )


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each role's postings in annual salary buckets of 10,000."""
    return salaries.salary_histogram(
        read_postings(spark, data_dir).latest("job_title", *PAY_COLUMNS)
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate annual salary quantiles per role and state."""
    return salaries.salary_quantiles(
        read_postings(spark, data_dir).latest("job_title", "job_state", *PAY_COLUMNS)
    )


def salary_by_role_and_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary premium or discount associated with each skill within a role."""
    postings = read_postings(spark, data_dir)
    return salaries.salary_by_role_and_skill(
        postings.latest("job_title", *PAY_COLUMNS), postings.skill_sets()
    )


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, new and last-seen postings per day, including days with no scrape."""
    return activity.open_postings_by_day(read_postings(spark, data_dir).scrapes())


def posting_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting retention by number of days listed."""
    return activity.retention_curve(read_postings(spark, data_dir).scrapes())


def role_active_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long postings stay listed for each tracked role."""
    return activity.role_active_duration(
        read_postings(spark, data_dir).history("job_title")
    )


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a posting's title, salary and remote flag with its validity period (SCD Type 2)."""
    return activity.change_history(
        read_postings(spark, data_dir).history(*activity.VERSIONED_COLUMNS)
    )


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that were reposted under a new job id."""
    postings = read_postings(spark, data_dir)
    return activity.reposts(
        postings.scrapes(),
        postings.latest(*activity.JOB_OPENING_KEY, "job_description"),
    )


def employer_hiring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's hiring activity."""
    return employers.hiring_summary(
        read_postings(spark, data_dir).history(
            "job_title", "is_remote", *LOCATION_COLUMNS
        )
    )


def approx_heavy_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: employers that account for at least 0.5% of all sightings."""
    return employers.heavy_hitter_employers(
        read_input(spark, data_dir, "job_sightings")
    )


def employer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employer names into connected components linked by shared job ids."""
    return employers.alias_groups(read_input(spark, data_dir, "job_sightings"))


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the postings unique to each search term, to help allocate the request quota."""
    return feed.search_yield(read_postings(spark, data_dir).history("search_term"))
