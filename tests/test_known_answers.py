"""Test reports on small synthetic inputs against results calculated by hand from each report's requirements."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from hiremart.jobs import discover_jobs
from tests.datasets import to_naive_utc, rows_to_dicts, write_tables
from tests.support import assert_rows_equal

TAXONOMY = [
    {"skill_name": "Go", "match_text": "golang", "match_type": "standard"},
    {"skill_name": "Go", "match_text": "Go", "match_type": "contextual"},
]


def day(day_number):
    """Return noon UTC on the given day, where day 1 is Thursday, 1 January 2026."""
    return datetime(2026, 1, 1, 12, tzinfo=UTC) + timedelta(days=day_number - 1)


def make_sighting(uid, day_number, **overrides):
    return {
        "job_uid": uid,
        "employer_name": "Acme",
        "source_ingest_timestamp": day_number and day(day_number),
        **overrides,
    }


def raw(filename, day_number, *postings):
    return {
        "filename": filename,
        "source_ingest_timestamp": day(day_number),
        "raw_data": json.dumps({"data": postings}),
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_jobs()[name](
        spark, write_tables(tmp_path, tables)
    )


def test_conversion_losses(run):
    invalid = {"job_min_salary": "plenty"}
    valid = {"job_min_salary": "12.5", "job_is_remote": None}
    documents = [
        raw("f", 1, invalid, invalid, valid),
        raw("g", 1, invalid | {"job_is_remote": 1}),
    ]
    expected = [("min_salary", "plenty", 3, 2), ("is_remote", "1", 1, 1)]
    assert_rows_equal(run("staging_conversion_losses", raw_jobs=documents), expected)


def test_publisher_deduplication_losses(run):
    sightings = [
        make_sighting("a", 1, job_publisher="Z", min_salary=1),
        make_sighting("a", 1, job_publisher="A", job_city="Harn", min_salary=2),
        make_sighting("b", 1, job_publisher="Z"),
        make_sighting("c", 1, job_publisher=None),
        make_sighting("c", 1, job_publisher="Z", is_remote=False),
    ]
    assert_rows_equal(
        run("publisher_choice_losses", job_sightings=sightings),
        [("Z", 2, 1, 1, 0, 0), (None, 1, 1, 0, 0, 1)],
    )


def test_reposts(run):
    posting = {
        "job_title": "Clerk",
        "job_city": "Harn",
        "job_description": "Count things.",
    }
    sightings = [
        make_sighting("first", 1, **posting),
        make_sighting("first", 20, **posting),
        make_sighting("again", 9, **posting | {"employer_name": "ACME "}),
        make_sighting("elsewhere", 9, **posting | {"job_city": "Vesk"}),
        make_sighting("rival", 9, **posting | {"employer_name": "Globex"}),
    ]
    reposts_df = run("reposted_jobs", job_sightings=sightings)
    assert_rows_equal(
        reposts_df.select("job_uid", "first_seen_at", "original_first_seen_at"),
        [("again", day(9), day(1))],
    )


def test_posting_identity(run):
    title_changes = [
        make_sighting("a", day_number, job_title=title)
        for day_number, title in enumerate(["Clerk", "Baker", "Clerk", None], 1)
    ]
    others = [
        make_sighting("a", 1, job_title="Smith", employer_name="Globex"),
        make_sighting("b", 1, job_city="Harn"),
        make_sighting("b", 2),
    ]
    expected = [("a", "Acme", "job_title", 2, "Baker", "Clerk")]
    assert_rows_equal(
        run("check_posting_identity", job_sightings=title_changes + others), expected
    )


def test_load_confirmation(run):
    files_per_run = [["prompt", "prompt"], ["prompt", "slow"], ["z", "slow", "a"], []]
    replies = [
        *(
            json.dumps({"body": json.dumps({"objects": names})})
            for names in files_per_run
        ),
        '{"error": 1}',
    ]
    deadline = to_naive_utc(day(1) + timedelta(seconds=600))
    loads = [
        ("prompt", deadline),
        ("prompt", to_naive_utc(day(2))),
        ("slow", deadline + timedelta(seconds=1)),
    ]
    assert_rows_equal(
        run(
            "confirm_run_loads",
            run_manifests=[
                {"run_id": i, "finished_at": day(1), "reply": reply}
                for i, reply in enumerate(replies)
            ],
            raw_jobs=[
                {"filename": name, "load_timestamp": loaded_at}
                for name, loaded_at in loads
            ],
        ),
        [
            (0, "complete", 1, 1, ()),
            (1, "timed_out", 2, 2, ()),
            (2, "incomplete", 3, 1, ("a", "z")),
            (3, "complete", 0, 0, ()),
            (4, "failed", None, None, None),
        ],
    )


def test_repair_response_text(run):
    body = r'{"data": [{"job_title": "😀 \ud83d? \\ud83d �", "more": ["\ude00"]}, {"job_title": 1}]}'
    responses = [
        {"request_id": 1, "http_status": 500, "body": body},
        {"request_id": 2, "body": f"{body},0],[{body}"},
    ]
    expected = [(1, 0, "😀 �? \\ud83d �", None, 2), (1, 1, None, None, 0)]
    assert_rows_equal(run("repair_response_text", api_responses=responses), expected)


def test_run_outcomes(run):
    attempts = [
        (1, "a", 1, 503, "{}"),
        (1, "a", 2, 200, "{}"),
        (2, "a", 1, 200, "{}"),
        (2, "A", 1, 200, "[]"),
    ]
    attempts.append((2, "A", 4, 200, "{}"))
    rows = [
        (i, *attempt[:3], day(i), *attempt[3:]) for i, attempt in enumerate(attempts, 1)
    ]
    expected = [
        (1, 2, 1, 1, 1, True, day(1), day(2)),
        (2, 3, 1, 2, 1, False, day(3), day(5)),
    ]
    assert_rows_equal(
        run("ingest_run_outcomes", api_responses=rows_to_dicts("api_responses", rows)),
        expected,
    )


def test_schema_drift(run):
    documents = [
        raw("f", 1, {"job_id": "1"}, None),
        raw("g", 3, {"job_id": "2", "Job_ID": None}, {"job_id": 3}),
    ]
    assert_rows_equal(
        run("payload_schema_drift", raw_jobs=documents),
        [
            ("job_id", "string", 2, day(1), day(3), True),
            ("job_id", "number", 1, day(3), day(3), True),
            ("Job_ID", "null", 1, day(3), day(3), False),
        ],
    )


def test_high_water_mark_losses(run):
    loads = [
        (10, 10, "f"),
        (11, 11, "g"),
        (11, 10, "h"),
        (11, 7, "h"),
        (11, None, "i"),
        (11, 8, "j"),
    ]
    sightings = [
        make_sighting(
            "a", scrape_day, load_timestamp=to_naive_utc(day(load_day)), file_name=name
        )
        for load_day, scrape_day, name in loads
    ]
    expected = [
        (date(2026, 1, 10), None, 1, 0, 0, 0),
        (date(2026, 1, 11), day(10), 5, 4, 3, 2),
    ]
    assert_rows_equal(run("high_water_mark_losses", job_sightings=sightings), expected)


def test_search_term_yield(run):
    hits = [
        ("a", 1, "wide"),
        ("a", 2, "narrow"),
        ("b", 1, "wide"),
        ("c", None, "narrow"),
        ("c", 3, "wide"),
    ]
    sightings = [
        make_sighting(uid, day_number, search_query=query)
        for uid, day_number, query in [*hits, ("b", 4, None)]
    ]
    assert_rows_equal(
        run("search_term_yield", job_sightings=sightings),
        [("wide", 2, 3, 1, 3), ("narrow", 1, 2, 0, 0)],
    )


def test_change_history(run):
    titles = ["Clerk", "Clerk", None, "Clerk"]
    sightings = [
        make_sighting("a", day_number, job_title=title)
        for day_number, title in enumerate(titles, 1)
    ]
    versions_df = run(
        "posting_change_history",
        job_sightings=[*sightings, make_sighting("a", None, job_title="Baker")],
    )
    assert_rows_equal(
        versions_df.select("version", "job_title", "valid_from", "valid_to", "scrapes"),
        [
            (1, "Clerk", day(1), day(3), 2),
            (2, None, day(3), day(4), 1),
            (3, "Clerk", day(4), None, 1),
        ],
    )


def test_skill_exclusion_audit(run):
    texts = ["GOLANG", "Go to market", "We Go to market with golang", "go home", "Go"]
    sightings = [make_sighting(text, 1, job_description=text) for text in texts]
    exclusions = rows_to_dicts("skill_exclusions", [("Go", "Go to market")])
    audit_df = run(
        "skill_veto_audit",
        job_sightings=sightings,
        skill_lookup=TAXONOMY,
        skill_exclusions=exclusions,
    )
    assert_rows_equal(audit_df, [("Go", 2, 3, 4, 3, 2)])


def test_open_postings_and_retention(run):
    sightings = [
        make_sighting("long", 1),
        make_sighting("long", 3),
        make_sighting("brief", 3),
        make_sighting("last", 5),
        make_sighting("undated", None),
    ]
    daily_counts = [(1, 1, 0), (1, 0, 0), (2, 1, 2), (0, 0, 0), (1, 1, 1)]
    expected = [
        (date(2026, 1, day_number), *counts)
        for day_number, counts in enumerate(daily_counts, 1)
    ]
    assert_rows_equal(run("open_postings_by_day", job_sightings=sightings), expected)
    expected_retention = [(1, 2, 3, 1.0), (2, 0, 1, 1 / 3), (3, 1, 1, 1 / 3)]
    assert_rows_equal(
        run("posting_retention_curve", job_sightings=sightings), expected_retention
    )


def test_remote_share_trend(run):
    flags = [
        ("a", 3, True),
        ("a", 4, False),
        ("b", 4, None),
        ("c", 4, False),
        ("a", 5, True),
        ("b", 19, False),
    ]
    sightings = [
        make_sighting(uid, day_number, is_remote=flag, job_title="BI Engineer")
        for uid, day_number, flag in flags
    ]
    assert_rows_equal(
        run(
            "remote_share_trend",
            job_sightings=[*sightings, make_sighting("untracked", 5)],
        ).drop("job_role"),
        [
            (date(2025, 12, 29), 3, 1, 33.33, None),
            (date(2026, 1, 5), 1, 1, 100.0, 66.67),
            (date(2026, 1, 19), 1, 0, 0.0, None),
        ],
    )


def test_skill_demand_trend(run):
    sightings = [
        make_sighting("a", 1),
        make_sighting("a", 40, job_description="golang"),
        make_sighting("b", 31),
        make_sighting("c", 32),
        make_sighting("d", 100),
    ]
    assert_rows_equal(
        run("skill_demand_trend", job_sightings=sightings, skill_lookup=TAXONOMY),
        [
            ("Go", date(2026, 1, 1), 1, 2, 50.0, None),
            ("Go", date(2026, 2, 1), 0, 1, 0.0, -50.0),
            ("Go", date(2026, 4, 1), 0, 1, 0.0, None),
        ],
    )
