"""Tests for landing, loading and staging. All responses, including the malformed ones, are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, format_string, length

from hiremart.jobs import ingest as jobs
from hiremart.plans import ingest, staging
from hiremart.plans.raw import describe_files
from hiremart.quality.report import QualityError
from hiremart.session import REPEATED_NAMES_SETTING, allow_duplicate_json_keys
from hiremart.sources.landing import ObjectFolder
from tests.datasets import make_input_df
from tests.support import (
    as_tuples,
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    make_df,
)

FETCHED = datetime(2026, 4, 19, 23, 59, 58, 250000, tzinfo=UTC)
KEY = "raw/jobs/ingest_date=2026-04-19/bi/ops_in_é_20260419_235958.json"


def make_responses_df(spark, *rows):
    defaults = {
        "run_id": 1,
        "search_query": "BI/Ops in É",
        "attempt": 1,
        "fetched_at": FETCHED,
        "http_status": 200,
    }
    return make_input_df(
        spark,
        "api_responses",
        [defaults | {"request_id": i} | row for i, row in enumerate(rows)],
    )


def test_landing_repairs_body_and_adds_metadata(spark, warehouse):
    values = {
        "title": "café",
        "none": None,
        "numbers": [0.1, 10**30, -1e-7],
        "empty": {},
    }
    body = json.dumps(
        {
            "twice": 1,
            "metadata": {"theirs": 1},
            "data": [{"half": "x\ud83d"}],
            **values,
        },
        indent=1,
    )
    ingest.land_responses(
        warehouse, make_responses_df(spark, {"body": body[:-1] + ', "twice": 2}'})
    )
    (landed_file,) = list_data_files(warehouse.landing.path)
    source_fields = {"source": "listing-feed", "api_name": "job-search"}
    metadata = {
        "source_ingest_timestamp": "2026-04-19T23:59:58.25+00:00",
        **source_fields,
    }
    document = {
        "twice": 2,
        "metadata": metadata,
        "data": [{"half": "x\N{REPLACEMENT CHARACTER}"}],
        **values,
    }
    assert landed_file.parent.name == "ingest_date=2026-04-19"
    record = json.loads(landed_file.read_text("utf-8"))
    assert record | {"content": json.loads(record["content"])} == {
        "object_key": KEY,
        "run_id": 1,
        "content": document,
    }
    ingest.load_files(warehouse, warehouse.landing.read())
    assert json.loads(warehouse.raw.read().first().raw_data) == document


def test_landing_rewrites_only_top_level_metadata(spark, warehouse):
    fields = [
        '"a": [1e400, 1.2345678901234567890123e5]',
        f'"b":{"7" * 43}',
        r'"c": {"metadata": "},\"metadata\":["}',
    ]
    body = ' {"metadata": {"x": [1, 2]},\n' + ", ".join(fields) + "} "
    ingest.land_responses(warehouse, make_responses_df(spark, {"body": body}))
    assert (
        warehouse.landing.read()
        .first()
        .content.startswith("{" + ",".join(fields) + ',"metadata":{"source_ingest')
    )


def test_json_array_elements_are_loaded_verbatim(spark, warehouse):
    timestamped = f'{{"n": [1e400, {"7" * 43}], "metadata": {{"source_ingest_timestamp": "{FETCHED.isoformat()}"}}}}'
    others = [r'{"b": "],\"[", "a": "\ud83d"}', "[1.50, {}]", '""', "null"]
    files = [
        ("many", "\n[ " + " ,\r\n".join([*others, timestamped]) + "\t] "),
        ("none", "[ ]"),
    ]
    ingest.load_files(
        warehouse, make_df(spark, files, "object_key string, content string")
    )
    loaded_df = warehouse.raw.read().select("raw_data", "source_ingest_timestamp")
    assert_rows_equal(
        loaded_df, [(timestamped, FETCHED), *((text, None) for text in others)]
    )
    assert warehouse.unreadable_files.read().isEmpty()


def test_document_with_large_string_is_landed_loaded_and_staged(spark, warehouse):
    body = format_string(
        '{"data": [{"job_description": "%s"}, {}]}', expr("repeat('x', int(run_id))")
    )
    ingest.land_responses(
        warehouse,
        make_responses_df(spark, {"run_id": 21_000_000})
        .repartition(1)
        .withColumn("body", body),
    )
    ingest.load_folder(warehouse, warehouse.landing)
    staged_df = staging.stage_jobs(warehouse.raw.read(), strict=True)
    assert_rows_equal(
        staged_df.select(length("job_description")), [(21_000_000,), (None,)]
    )


def test_malformed_json_is_quarantined_at_every_step(spark, warehouse):
    doc = '{"data": [{}]}'
    texts = [
        f"{doc}],[{doc}",
        f"{doc},0],[{doc}",
        f"{doc},0]] junk",
        f"{doc},{doc}",
        f'{doc},"end"]',
        f"{doc} {doc}",
    ]
    texts += [
        "{'data': []}",
        "{data: []}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "{} // note",
    ]
    ingest.land_responses(
        warehouse, make_responses_df(spark, *({"body": text} for text in texts))
    )
    assert_rows_equal(
        warehouse.set_aside("responses").read().select("body"),
        [(text,) for text in texts],
    )
    ingest.load_files(
        warehouse,
        make_df(spark, zip(texts, texts), "object_key string, content string"),
    )
    assert warehouse.unreadable_files.read().count() == len(texts)
    assert warehouse.landing.read().isEmpty() and warehouse.raw.read().isEmpty()
    raw_df = make_input_df(
        spark,
        "raw_jobs",
        [{"filename": text, "raw_data": text} for text in [*texts, "{}", "[1]"]],
    )
    assert_rows_equal(
        staging.find_conversion_failures(raw_df),
        [(text, None, staging.WHOLE_DOCUMENT, None) for text in texts],
    )
    with pytest.raises(QualityError, match="can't be read"):
        staging.stage_jobs(raw_df, strict=True)


def test_staging_parses_timestamp_without_minutes(spark):
    raw_df = make_input_df(
        spark,
        "raw_jobs",
        [{"raw_data": '{"data": [{"job_posted_at_datetime_utc": "2026-03-08T02Z"}]}'}],
    )
    assert_rows_equal(
        staging.stage_jobs(raw_df).select("job_posted_at"), [(datetime(2026, 3, 8, 2),)]
    )


def test_json_parsing_does_not_modify_session_config(spark):
    spark.conf.unset(REPEATED_NAMES_SETTING)
    raw_df = make_input_df(
        spark, "raw_jobs", [{"raw_data": '{"data": [], "data": [{}]}'}]
    )
    with pytest.raises(RuntimeError, match="allowDuplicateKeys"):
        staging.stage_jobs(raw_df)
    allow_duplicate_json_keys(spark)
    assert staging.stage_jobs(raw_df).count() == 1


def test_landing_rerun_adds_only_new_responses(spark, warehouse):
    first_batch = [
        {"body": "{}"},
        {"body": "{}", "run_id": 2},
        {"http_status": None},
        {"http_status": 503, "body": "{}"},
        {"attempt": 4, "body": "{}"},
        {"body": '{"cut'},
    ]
    ingest.land_responses(warehouse, make_responses_df(spark, *first_batch))
    new_response = {
        "body": "{}",
        "run_id": 3,
        "search_query": "x",
        "fetched_at": FETCHED + timedelta(seconds=2),
    }
    ingest.land_responses(
        warehouse, make_responses_df(spark, *first_batch, new_response)
    )
    expected = [(2, KEY), (3, "raw/jobs/ingest_date=2026-04-20/x_20260420_000000.json")]
    assert_rows_equal(warehouse.landing.read().select("run_id", "object_key"), expected)
    assert_rows_equal(warehouse.landed_keys.read(), expected)
    assert_rows_equal(
        warehouse.set_aside("responses").read().select("request_id", "rejection"),
        [
            (2, "no_connection"),
            (3, "http_error"),
            (4, "too_many_attempts"),
            (5, "unreadable"),
        ],
    )


def test_load_folder_is_idempotent(spark, warehouse, tmp_path):
    document = {
        "data": [1, 2],
        "metadata": {"source_ingest_timestamp": "2026-04-19T18:59:58.25-05:00"},
    }
    files = {
        "one": json.dumps(document, indent=2),
        "many": json.dumps([document, {}]),
        "none": "[]",
        "cut": '{"da',
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / f"{name}.json").write_text(content)
    for _ in range(2):
        ingest.load_folder(warehouse, ObjectFolder(spark, str(tmp_path / "in")))
    assert_rows_equal(
        describe_files(warehouse.raw.read()),
        [("one.json", 1, 2, FETCHED), ("many.json", 2, 2, FETCHED)],
    )
    assert_rows_equal(warehouse.unreadable_files.read(), [("cut.json", '{"da')])


def test_confirm_loaded_raises_on_unloaded_file(spark, warehouse):
    ingest.land_responses(warehouse, make_responses_df(spark, {"body": "{}"}))
    with pytest.raises(QualityError, match="bi/ops"):
        ingest.confirm_loaded(warehouse)
    ingest.load_files(warehouse, warehouse.landing.read())
    ingest.confirm_loaded(warehouse)


def test_staging_reports_conversion_failures_and_raises_in_strict_mode(spark):
    def make_raw_df(*postings):
        return make_input_df(
            spark,
            "raw_jobs",
            [{"filename": "f", "raw_data": json.dumps({"data": postings})}],
        )

    valid = {
        "job_id": "a",
        "job_min_salary": "52.5",
        "job_max_salary": None,
        "job_is_remote": "true",
    }
    invalid = {
        "job_id": "b",
        "job_max_salary": 1e40,
        "job_is_remote": "hybrid",
        "job_posted_at_datetime_utc": [3],
    }
    assert_rows_equal(
        staging.find_conversion_failures(make_raw_df(valid, invalid)).drop("file_name"),
        [
            ("b", "max_salary", "1.0E40"),
            ("b", "is_remote", "hybrid"),
            ("b", "job_posted_at", "[3]"),
        ],
    )
    assert_rows_equal(
        staging.stage_jobs(make_raw_df(valid), strict=True).select(
            "min_salary", "is_remote"
        ),
        [(53, True)],
    )
    with pytest.raises(QualityError, match="can't be converted"):
        staging.stage_jobs(make_raw_df(valid, invalid), strict=True)


def test_staging_job_creates_view_and_quarantines_invalid_values(
    spark, warehouse, sample_data
):
    staged_df = jobs.stage_raw_jobs(spark, sample_data, warehouse.root)
    assert_tables_equal(spark.table(staging.STAGING_VIEW), staged_df)
    assert ("is_remote", "hybrid") in as_tuples(
        warehouse.set_aside("values").read().select("column_name", "value")
    )


def test_load_rules_overwrites_tables_and_quarantines_invalid_records(spark, warehouse):
    schema = "file_name string, content string"
    ingest.load_rules(
        warehouse, make_df(spark, [("skill_exclusions.csv", "head\nOld,old")], schema)
    )
    rules = ingest.load_rules(
        warehouse, make_df(spark, [("skill_lookup.csv", "head\nA,B,b,\nA,B")], schema)
    )
    assert_rows_equal(rules.taxonomy, [("A", "B", "b", None)])
    assert_rows_equal(rules.exclusions, [])
    assert_rows_equal(
        warehouse.set_aside("rule_records").read(), [("skill_lookup.csv", "A,B")]
    )
