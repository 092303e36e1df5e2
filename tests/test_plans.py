"""Physical plans: column pruning at the scan, no Python in the hot path."""

import pytest

from clickmart import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
READ_ONLY_JOBS = [
    name for name in dir(jobs)
    if name.endswith("_job") and not any(w in name for w in (
        "refresh", "snapshot_initial", "apply_feed", "ensure", "publish", "field_profile", "late_runs", "clustered", "recommendations"))
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name,column", [
    ("dim_product_job", "product_key"),
    ("dim_user_job", "user_key"),
    ("dim_date_job", "event_ts"),
    ("check_accepted_event_types_job", "event_type"),
])
def test_dimensions_read_one_column(spark, data_dir, name, column):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert f"ReadSchema: struct<{column}:" in text
    assert "," not in text.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]


def test_first_per_key_scans_the_topic_once(spark, data_dir):
    text = plan_text(jobs.first_per_key_job(spark, f"{data_dir}/sf0.001"))
    assert text.count("FileScan parquet") == 1
