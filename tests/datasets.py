"""Builders for test input tables. All names, text and malformed documents are synthetic."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiremart.sources.inputs import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "restated_sightings": SCHEMAS["job_sightings"]
    .replace("salary_range string,", "")
    .replace("(38,0)", "(12,2)")
    + ", job_latitude double, job_longitude double, job_benefits array<string>, batch_no int"
}

TICK = timedelta(microseconds=1)

# Interpreted as local time, this falls in the DST gap of the session time zone.
START = datetime(2026, 3, 8, 2, 30, tzinfo=UTC)
TIMES = [
    None,
    datetime(2026, 1, 31, 23, 59, 59, 999999, tzinfo=UTC),
    START,
    START + TICK,
    START + timedelta(hours=5),
    START + timedelta(days=1),
    START + timedelta(days=15),
    START + timedelta(days=29) + TICK,
    START + timedelta(days=30) + TICK,
]
LOAD_DELAYS = [
    timedelta(minutes=1),
    timedelta(hours=24),
    timedelta(hours=24) + TICK,
    timedelta(days=20),
]

VALUES = {
    "search_query": [
        "Data Engineer",
        "data engineer",
        "BI/ops & 100% R+D",
        "Ingénieur",
        "",
        None,
    ],
    "job_id": ["j1", "j1", "j1", "j2", "", None],
    "job_uid": ["a", "a-b", "A", "", None, *(f"u{number}" for number in range(12))],
    "job_title": [
        *["Data Engineer"] * 4,
        "ANALYTICS ENGINEER / data engineer",
        "Data & AI Engineer",
        "Kombi Engineer",
        "Business Intelligence Engineer",
        "Data  Engineer",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        " ",
        None,
    ],
    "job_publisher": ["Zeta", "Zeta", "Zeta", "Émploi", "alpha", "", None],
    "employer_name": [
        "b-c",
        "c",
        "C ",
        "Straße & Co",
        "unknown",
        "Confidential",
        "",
        None,
    ],
    "job_description": [
        "Pyrrel, TQL Harbor and V++.",
        "pyrrel_tools, NoTQL, v++x\r\nRun it",
        "Run ahead",
        "Run ahead with runlang",
        "We\ncannot sponsor. Q&A on PÂTELLE, on-call",
        "éQé, lumo.rt, lumoxrt, sponsor, a roof garden",
        "tql  harbor ++ 数据 Dagwren",
        "  ",
        "",
        None,
    ],
    "job_city": ["Vospos", "Vospos", " vospos", "X-Y", "X", "Anywhere", "\t", "", None],
    "job_state": ["Z", "Y-Z", "Unknown", None],
    "job_country": ["US", "us ", None],
    "salary_range": ["a lot", "", None],
    "salary_period": ["YEAR", "YEAR", "YEAR", "year", "HOUR", "", None],
    "employment_type": [
        "Full-time",
        "Full-time",
        "FULLTIME",
        "Contractor",
        "Full-time and Part-time",
        "",
        None,
    ],
    "is_remote": [True, False, None],
    "job_apply_link": [
        "https://a.example:8080/x/y/#top?uid=7&utm_source=&id=8",
        "android-app://b.example/?utm_source=feedutm_source=x",
        "c.example?next=http://d.example/z",
        "htthttp://ps://e.example?id=",
        "f.example",
        "",
        None,
    ],
}
SALARIES = [None, 0, -5, 1, 39_999, 40_000, 40_001, 100_000, 240_000, 1_000_001]

TAXONOMY = [
    ("Coding", "Pyrrel", "pyrrel", "standard"),
    ("Coding", "Pyrrel", "pyrrel", "standard"),
    ("Scripting", "Pyrrel", "PYRREL", "standard"),
    ("Coding", "TQL", "tql", "standard"),
    ("Stores", "TQL Harbor", "tql harbor", "standard"),
    ("Coding", "V++", "v++", "standard"),
    ("Coding", "Plus", "++", "standard"),
    ("Coding", "Lumo.rt", "lumo.rt", "standard"),
    ("Coding", "Run", "Run", "contextual"),
    ("Coding", "Run", "runlang", "standard"),
    ("Coding", "Q", "Q", "contextual"),
    (None, "Pâtelle", "pâtelle", "standard"),
    ("Stores", "数据", "数据", "standard"),
    ("Soft", "Sponsor Care", "sponsor", "standard"),
    ("Soft", None, "on-call", "standard"),
    ("Soft", " ", "roof garden", "standard"),
    ("Soft", "Vague", "ahead", "fuzzy"),
    ("Soft", "Untyped", "with", None),
    ("Soft", "Nothing", "", "standard"),
    ("Soft", "Nothing", None, "standard"),
]
EXCLUSIONS = [
    ("Run", "Run (ahead|errands)"),
    ("Run", "Run (ahead|errands)"),
    ("Run", " "),
    ("Q", "Q&A"),
    ("Q", "unclosed("),
    ("TQL", ".*)(.*"),
    ("Sponsor Care", ".*cannot sponsor.*"),
    ("Pyrrel", None),
    (None, ".*"),
]
RULE_FILES = {
    "skill_lookup.csv": (
        "a,b ,c\nCoding,Pyrrel,pyrrel,standard\n\n"
        '"Tools, ""new""",Dagwren,dagwren,standard\r\n"",Query Language,tql,standard\nCoding,Run,Run,contextual\n'
        '#1, Q ,Q,contextual\n"two\nlines",Back\\slash,,\nshort,row\na,very,long,row,indeed\n \n,,,'
    ),
    "skill_exclusions.csv": 'skill_name,exclusion_regex \r\nRun,".*Run[ ]{1,2}it"\r\nPyrrel,.*V\\+\\+\\.\r\nQ,\r\n',
    "notes.csv": "a,b\n1,2\n",
}
HUBS = [
    (7, 40.0, -100.0),
    (3, 40.0, -100.0),
    (4, -90.0, 0.0),
    (5, 10.0, 179.9),
    (1, None, 3.0),
    (2, 91.0, 0.0),
]
INVALID_DOCUMENTS = [
    "",
    "<html>",
    '{"data": [{"job_id": "cut',
    '{"data": [{}]} trailing',
    "{},{}",
    "5",
    "null",
    '"text"',
]


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
    )


def make_input_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(ALL_SCHEMAS[name])
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def rows_to_dicts(table_name: str, rows: Sequence[tuple]) -> list[dict]:
    """Convert tuples to dicts keyed by the table's column names."""
    return [
        dict(zip(StructType.fromDDL(ALL_SCHEMAS[table_name]).names, row, strict=True))
        for row in rows
    ]


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a UTC datetime to a naive datetime."""
    return timestamp.replace(tzinfo=None)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, sampling from few enough values that nearly every tie and collision occurs."""
    rng = random.Random(seed)
    keys = [
        f"raw/jobs/ingest_date=2026-03-0{n % 3 + 1}/é&+%/{n}.json" for n in range(40)
    ] + ["_odd: key", ""]
    landed_files = [
        {"object_key": key, "arrived_at": START, "content": _random_file_text(rng)}
        for key in keys[10:]
    ]
    sightings = [_random_sighting(rng, keys) for _ in range(300)]
    sightings += [
        _random_near_duplicate(rng, row) for row in rng.choices(sightings[:100], k=300)
    ]
    return {
        "job_sightings": sightings,
        "restated_sightings": _random_restatements(rng, sightings),
        "raw_jobs": [_random_raw_row(rng, rng.choice(keys[:20])) for _ in range(40)],
        "landed_files": landed_files + landed_files[:5],
        "api_responses": [
            _random_response(rng, request_id)
            for request_id in [-4, *rng.sample(range(150), 120), 2**62]
        ],
        "run_manifests": [
            _random_manifest(rng, run_id, keys[:24]) for run_id in range(40)
        ],
        "skill_lookup": rows_to_dicts("skill_lookup", TAXONOMY),
        "skill_exclusions": rows_to_dicts("skill_exclusions", EXCLUSIONS),
        "rule_files": rows_to_dicts("rule_files", list(RULE_FILES.items())),
        "metro_hubs": rows_to_dicts(
            "metro_hubs",
            [(hub_id, "Hub", *coordinates) for hub_id, *coordinates in HUBS],
        ),
    }


def _random_sighting(rng: random.Random, keys: Sequence[str]) -> dict:
    scraped_at = rng.choice(TIMES)
    return {name: rng.choice(values) for name, values in VALUES.items()} | {
        "file_name": rng.choice(keys),
        "source_ingest_timestamp": scraped_at,
        "load_timestamp": to_naive_utc((scraped_at or START) + rng.choice(LOAD_DELAYS)),
        "min_salary": rng.choice(SALARIES),
        "max_salary": rng.choice(SALARIES),
        "job_posted_at": rng.choice(
            [None, to_naive_utc(START), to_naive_utc(START + TICK)]
        ),
    }


def _random_near_duplicate(rng: random.Random, row: dict) -> dict:
    name = rng.choice(list(VALUES))
    override = rng.choice(
        [{name: rng.choice(VALUES[name])}] * 2
        + [{"source_ingest_timestamp": rng.choice(TIMES)}]
    )
    return row | override


def _random_restatements(rng: random.Random, sightings: Sequence[dict]) -> list[dict]:
    amounts = [None, Decimal("2.50"), Decimal("-2.50"), Decimal("3.49")]
    corrections = [
        _random_near_duplicate(rng, row)
        | {"min_salary": rng.choice(amounts), "batch_no": rng.choice([-1, 2, 10])}
        for row in [
            *rng.choices(sightings[:40], k=80),
            sightings[0] | {"job_uid": "unseen"},
        ]
    ]
    return [
        row
        | {
            "job_latitude": rng.choice([None, math.nan, 90.0, 90.5, -40.0, 12.0]),
            "job_longitude": rng.choice([None, -180.0, 80.0, -99.0]),
            "job_benefits": rng.choice([None, [], ["dental", None]]),
        }
        for row in corrections * 2
    ]


def _random_job(rng: random.Random, damaged: bool) -> object:
    suffixes = (
        [
            "",
            "\ud83d",
            "\ude80\ud83d",
            "\\\udc00?",
            "\\ud83d",
            "\N{REPLACEMENT CHARACTER}",
        ]
        if damaged
        else [""]
    )
    job = {
        name: rng.choice(VALUES[name])
        for name in VALUES
        if name.startswith("job_") or name == "employer_name"
    }
    job |= {
        "job_id": rng.choice(["j1", 17, True, ["a", 1], {"k": None}]),
        "job_title": rng.choice(
            [7, None, *(f"Data Engineer{suffix}" for suffix in suffixes)]
        ),
        "job_min_salary": rng.choice(
            [52.5, -52.5, "17.50", 1e21, "1e3", " 5", "5\n", "high", True, [], None]
        ),
        "job_is_remote": rng.choice([True, "false", "TRUE", "hybrid", 1, None]),
        "job_posted_at_datetime_utc": rng.choice(
            [
                "2026-03-08T02:30:00.120Z",
                "2026-03-08T23:00:00-05:00",
                "2026-02-30T00:00:00Z",
                "3 days ago",
                2026,
                None,
            ]
        ),
        "Job_City": {f"note{rng.choice(suffixes)}": [f'":{rng.choice(suffixes)}']},
    }
    return rng.choice(
        [*[dict(rng.sample(sorted(job.items()), len(job) - 1))] * 8, None, "text", []]
    )


def _random_document(rng: random.Random, damaged: bool = False) -> dict:
    jobs = [_random_job(rng, damaged) for _ in range(rng.randrange(6))]
    timestamps = [
        "2026-03-08T02:30:00Z",
        "2026-03-07T18:30:00-08:00",
        "2026-03-09T02:30:00.5+00:00",
        "2026-03-08T02:30:00",
    ]
    fields = {
        "parameters": rng.choice(
            [{"query": "data engineer"}, {"query": 5}, {"Query": "x"}, "none"]
        ),
        "data": rng.choice([*[jobs] * 6, {"job_id": "j9"}, "[]", None]),
        "metadata": {"source_ingest_timestamp": rng.choice([*timestamps, "pending"])},
        "Zone": None,
        "état": {},
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _serialize_json(rng: random.Random, value: object) -> str:
    if rng.random() < 0.2:
        return rng.choice(INVALID_DOCUMENTS)
    return "\n " + json.dumps(value, indent=rng.choice([None, 1]))


def _random_file_text(rng: random.Random) -> str:
    return _serialize_json(
        rng,
        rng.choice(
            [
                *[_random_document(rng)] * 3,
                [_random_document(rng), _random_document(rng), None, 5],
                [],
            ]
        ),
    )


def _random_raw_row(rng: random.Random, key: str) -> dict:
    latest_time = TIMES[-1]
    return {
        "filename": key,
        "source_ingest_timestamp": rng.choice(
            [
                None,
                START,
                latest_time,
                latest_time + TICK,
                latest_time + timedelta(days=2),
            ]
        ),
        "load_timestamp": to_naive_utc(
            START + timedelta(seconds=600) + rng.choice([0, 1, 1]) * TICK
        ),
        "raw_data": _serialize_json(rng, _random_document(rng)),
    }


def _random_response(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "run_id": rng.randrange(40),
        "search_query": rng.choice(VALUES["search_query"][:-1]),
        "attempt": rng.choice([1, 1, 3, 4]),
        "fetched_at": rng.choice(TIMES[1:]),
        "http_status": rng.choice([200, 200, 200, 200, 500, None]),
        "body": rng.choice(
            [
                *[_serialize_json(rng, _random_document(rng, damaged=True))] * 8,
                "[{}]",
                None,
            ]
        ),
    }


def _random_manifest(rng: random.Random, run_id: int, keys: Sequence[str]) -> dict:
    objects = rng.choices([*keys, 5, None], k=rng.randrange(4))
    body = rng.choice(
        [
            *[json.dumps({"objects": objects})] * 8,
            {"objects": objects},
            '{"objects": "none"}',
            "oops",
        ]
    )
    return {
        "run_id": run_id,
        "finished_at": START,
        "reply": rng.choice([*[json.dumps({"body": body})] * 9, None]),
    }
