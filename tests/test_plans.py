"""Plan shape: no Python UDFs, and no nested-loop joins in the anomaly rules."""

from spokewise.plans import queries
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_plan_without_python_or_nested_loops(spark):
    folder = data_dir("sf0.001")
    for report in (queries.anomaly_score, queries.flag_outside_geofence, queries.flag_device_reuse):
        text = plan_text(report(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    for report in (queries.validate_rentals, queries.kpi_revenue_by_channel, queries.rentals_full):
        text = plan_text(report(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fact_scan_prunes_columns(spark):
    fact = queries.build_fact_rentals(spark, data_dir("sf0.001"))
    text = fact.select("rental_id", "price").where("price > 10")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<rental_id:string,price:decimal(10,2)>" in text
    assert "PushedFilters" in text
