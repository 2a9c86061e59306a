"""Every job that has reference SQL returns exactly what the SQL returns, on the small
tables and on the dirty copy (nulls, repeated rows, repeated keys)."""

import importlib

import pytest

from tests.oracle import assert_matches

AREAS = ("usage", "audits", "analytics", "archive", "tiers", "jobs")


def _cases():
    out = []
    for area in AREAS:
        jobs = importlib.import_module(f"qtally.plans.{area}")
        sql = importlib.import_module(f"qtally.plans.{area}_sql")
        for attr in dir(sql):
            if attr.endswith("_SQL") and hasattr(jobs, attr[:-4].lower()):
                out.append((area, attr[:-4].lower()))
    return out


CASES = _cases()


def test_every_area_has_cases():
    assert len(CASES) >= 45


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("area,name", CASES)
def test_job_matches_sql(spark, request, dataset, area, name):
    root = request.getfixturevalue(dataset)
    job = getattr(importlib.import_module(f"qtally.plans.{area}"), name)
    sql = getattr(importlib.import_module(f"qtally.plans.{area}_sql"), name.upper() + "_SQL")
    assert_matches(job(spark, root), root, sql)
