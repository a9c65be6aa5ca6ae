"""Test every job that can be expressed in SQL against its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableferry.jobs import (
    answers,
    answers_sql,
    catalogs,
    catalogs_sql,
    checks,
    checks_sql,
    cleaning,
    cleaning_sql,
    drills,
    drills_sql,
    loads,
    loads_sql,
    migrations,
    migrations_sql,
    profiles,
    profiles_sql,
    workloads,
    workloads_sql,
)
from tests.helpers import assert_matches_sql

MODULES = [
    (answers, answers_sql),
    (catalogs, catalogs_sql),
    (checks, checks_sql),
    (cleaning, cleaning_sql),
    (drills, drills_sql),
    (loads, loads_sql),
    (migrations, migrations_sql),
    (profiles, profiles_sql),
    (workloads, workloads_sql),
]

EXACT_MATCH_CASES = [
    pytest.param(getattr(job_module, name.lower()), sql, (), id=name.lower())
    for job_module, sql_module in MODULES
    for name, sql in vars(sql_module).items()
    if name.isupper() and not name.startswith("_") and hasattr(job_module, name.lower())
]

FREE_TEXT_CASES = [
    pytest.param(job, sql, free_text, id=job.__name__)
    for job, sql, free_text in [
        (
            checks.diff_cells_by_key,
            checks_sql.DIFFERENCES_BY_KEY,
            ["source_value", "target_value"],
        ),
        (checks.compare_results, checks_sql.VERDICT_PER_TOLERANCE, ["reason"]),
        (cleaning.apply_transform, cleaning_sql.TRANSFORM_COUNTS, ["error_text"]),
        (loads.load_with_refusals, loads_sql.CLAIMS_AS_ACCEPTED, ["error_text"]),
        (workloads.judge_recorded_runs, workloads_sql.VERDICT_PER_QUESTION, ["reason"]),
    ]
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, str(data_dir)).toArrow())
            for job in jobs
        }


@pytest.mark.parametrize(
    ("job", "sql", "free_text"), EXACT_MATCH_CASES + FREE_TEXT_CASES
)
def test_job_matches_reference_sql(results, data_dir, job, sql, free_text):
    assert_matches_sql(results[job].result(), sql, data_dir, free_text)
