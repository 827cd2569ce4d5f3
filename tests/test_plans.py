"""Plan checks: every report stays in the JVM, and store queries push their filters to the scan."""

import inspect

import pytest

from salestally.plans import reports


def _report_names():
    names = []
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != reports.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", "DataFrame | None"):
            names.append(name)
    return sorted(names)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", _report_names())
def test_reports_run_no_python_per_row(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_root}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_trailing_window_pushes_measurement_and_time_to_the_scan(spark, data_root):
    plan = _plan(reports.quantity_last_n_days(spark, f"{data_root}/sf0.001"))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(measurement,sales_api)" in pushed
    assert "GreaterThanOrEqual(time" in pushed
    assert "ReadSchema: struct<measurement:string,item:string,time:timestamp,quantity:bigint>" in plan


@pytest.mark.parametrize("report", [reports.daily_quantity_series, reports.load_vs_store_diff])
def test_day_ranges_reach_the_scan_as_time_bounds(spark, data_root, report):
    # The plan's text cuts the list of filters short after the lower bound.
    assert "GreaterThanOrEqual(time" in _plan(report(spark, f"{data_root}/sf0.001"))


def test_item_list_reads_only_what_it_needs(spark, data_root):
    plan = _plan(reports.item_list(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<measurement:string,item:string>" in plan
    assert "Exchange" not in plan


def test_incomplete_answers_read_the_lines_once(spark, sf001):
    assert not [f for f in reports.incomplete_answers(spark, sf001).inputFiles() if "basket_lines" in f]


def test_customer_scores_parse_the_lines_once(spark, sf001, monkeypatch):
    read = []
    values = reports.customers.customer_values
    monkeypatch.setattr(reports.customers, "customer_values", lambda baskets, prices: read.extend(baskets.inputFiles()) or values(baskets, prices))
    reports.customer_rfm_scores(spark, sf001)
    assert read and not [f for f in read if "basket_lines" in f]
