"""Test physical plan properties that matter at scale but would go unnoticed on small inputs.

DataFrames that jobs write are checked in ``test_jobs_against_sql``, which already runs those jobs.
"""

import inspect
import re

import pytest

from lakeconform.jobs.catalog import JOBS

FITTING_JOBS = {
    "predict_plan_change",
    "segment_listeners",
    "recommend_content",
    "link_accounts_by_email",
}
WRITING_JOBS = {
    name for name, job in JOBS.items() if "out" in inspect.signature(job).parameters
}
LAZY_JOBS = [name for name in JOBS if name not in FITTING_JOBS | WRITING_JOBS]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_name: str) -> str:
        result_df = JOBS[job_name](spark, small_dir)
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    # Only the profile total is computed in a single partition, and its input is just one count per date.
    assert ("SinglePartition" in plan) == (name == "profile_layer")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("tag_first_failure", 0),
        ("dedup_events", 1),
        ("users_as_of", 2),
        ("user_change_log", 2),
        ("resent_drop_diff", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


def test_partial_deduplication_runs_before_shuffle(plan_of):
    _, before_shuffle = plan_of("dedup_events").split("Exchange ")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_values_are_parsed_once_and_provenance_columns_are_pruned(plan_of):
    plan = plan_of("daily_listening")
    assert len(re.findall(r"try_cast\(played_at", plan)) == 1
    assert "source_file" not in plan


@pytest.mark.parametrize(
    "name", ["double_logged_plays", "duplicate_play_conflicts", "listening_sessions"]
)
def test_plan_branches_reuse_one_file_scan(spark, odd_dir, crowded, capsys, name):
    result_df = JOBS[name](spark, odd_dir)
    result_df.collect()
    result_df.explain()
    executed_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert executed_plan.count("FileScan") == 1
