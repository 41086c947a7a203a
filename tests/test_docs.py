"""Check that the job catalogue stays in sync with the code."""

import inspect
import re
from pathlib import Path

from hiremart.jobs import discover_jobs


def test_catalogue_matches_job_docstrings():
    catalogue = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text("utf-8")
    descriptions = dict(
        re.findall(r"### `(\w+)`\n\n(.*?)\n\n- Reads", catalogue, flags=re.DOTALL)
    )
    assert descriptions == {
        name: inspect.getdoc(job) for name, job in discover_jobs().items()
    }
