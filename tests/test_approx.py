"""Sketch-based reports stay within their stated error of the exact figures."""

from spokewise.plans import queries
from tests.conftest import data_dir


def within(estimate, exact):
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_unique_riders_by_channel(spark):
    folder = data_dir("sf0.01")
    exact = {r["channel"]: r["unique_riders"]
             for r in queries.kpi_revenue_by_channel(spark, folder).collect()}
    approx = {r["channel"]: r for r in queries.approx_unique_riders_by_channel(spark, folder).collect()}
    assert set(approx) == set(exact)
    for channel, n in exact.items():
        assert within(approx[channel]["approx_unique_riders"], n)


def test_active_riders_by_region(spark):
    folder = data_dir("sf0.01")
    exact = {r["region"]: (r["region_total"], r["region_active"])
             for r in queries.kpi_rider_engagement(spark, folder).collect()}
    approx = {r["region"]: r for r in queries.approx_active_riders_30d(spark, folder).collect()}
    assert set(approx) == set(exact)
    for region, (total, active) in exact.items():
        assert approx[region]["region_total"] == total
        assert within(approx[region]["approx_active_riders"], active)
