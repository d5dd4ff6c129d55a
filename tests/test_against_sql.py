import pytest

from compare import diff, duck
from fleetlens.plans import jobs
from fleetlens.plans.expected_sql import BY_JOB


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder).execute(BY_JOB[name]).fetchall()
    extra, missing = diff(got, want, 6)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


def test_approx_counts_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r["window_start"]: r["alive_vehicles"] for r in jobs.alive_vehicles(spark, d).collect()}
    approx = {r["window_start"]: r["alive_vehicles"] for r in jobs.alive_vehicles_approx(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for w, n in exact.items():
        assert abs(approx[w] - n) <= max(1, 0.15 * n)
