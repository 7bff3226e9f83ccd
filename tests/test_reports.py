"""Tests for postmortem drafts and root cause narratives."""

import json
import re
import sys
from types import SimpleNamespace

import pytest

from tests.support import collect_dicts, run_sql
from tollbell.operators import narratives
from tollbell.operators.reports import PLACEHOLDER_TEXT
from tollbell.plans import reporting
from tollbell.plans.catalog import load_reference_sql

HEADINGS = [
    "What happened",
    "Impact",
    "Root causes",
    "Mitigation",
    "Follow-up",
    "Owner and timeline",
]


def assert_report_matches_row(row):
    report = row["report"]
    assert re.findall(r"^## (.*)", report, re.MULTILINE) == HEADINGS
    assert "draft" in report
    assert (
        f"| Owner | {PLACEHOLDER_TEXT} |" in report
        and f"| Resolution time | {PLACEHOLDER_TEXT} |" in report
    )
    assert row["report_ts"] in report
    if row["window_start"]:
        assert f"{row['window_start']:%Y-%m-%d %H:%M:%S}" in report
        assert f"{row['window_end']:%Y-%m-%d %H:%M:%S}" in report
        cost = float(re.search(r"Estimated cost: (\S+)", report)[1])
        assert cost == pytest.approx(row["estimated_impact"], abs=0.0051)


def test_postmortem_draft_is_generated_without_flagged_buckets(spark, empty_dir):
    (row,) = collect_dicts(
        reporting.postmortem_draft(
            spark, empty_dir, drafted_at="2030-01-01T03:00+02:00"
        )
    )
    assert (row["window_start"], row["report_ts"]) == (None, "2030-01-01 01:00 UTC")
    assert "No bucket was flagged." in row["report"]
    assert_report_matches_row(row)


@pytest.fixture
def for_incidents(messy_dir):
    """Return a function that runs a reference query with the incidents as its review windows."""

    def run_query(name):
        windows_sql = f"SELECT window_start AS window_id, * FROM ({load_reference_sql('incident_windows')})"
        sql = (
            f"WITH review_windows AS ({windows_sql}) FROM ({load_reference_sql(name)})"
        )
        return collect_dicts(run_sql(sql, messy_dir))

    return run_query


def test_model_is_loaded_by_name_and_generates_explanations(
    spark, messy_dir, monkeypatch
):
    def echo_findings(prompts):
        return [
            json.dumps(re.findall(r"^\d\. .*", prompt, re.MULTILINE))
            for prompt in prompts
        ]

    monkeypatch.setitem(sys.modules, "parrot", SimpleNamespace(reply=echo_findings))
    rows = collect_dicts(
        reporting.root_cause_narratives(spark, messy_dir, model="parrot:reply")
    )
    assert {row["written_by"] for row in rows} == {"model"}
    assert all(row["explanation"].startswith(f"{row['rank']}. ") for row in rows)


def test_only_grounded_explanations_are_used(spark):
    # Synthetic model responses.
    responses = [
        '```json\n["EAST had 2.0 too many failures."]\n```',
        '["Sunspots did it."]',
        '["EAST lost 987 players."]',
        "I would rather not.",
        None,
    ]
    window_ids = range(len(responses))
    findings_df = spark.createDataFrame(
        [
            (n, 1, "region", "EAST", 2.0, "EAST failed.", "gold_kpi_5m", "Act", None)
            for n in window_ids
        ],
        "window_id long, rank int, family string, segment string, excess_failures double, "
        "text string, citation string, mitigation string, follow_up string",
    )
    prompts_df = spark.createDataFrame(
        [(n, f"case {n}: 2.0") for n in window_ids], ["window_id", "prompt"]
    )

    def stub_model(prompts):
        return [
            responses[int(re.search(r"case (\d)", prompt)[1])] for prompt in prompts
        ]

    rows = collect_dicts(
        narratives.generate_root_cause_narratives(findings_df, prompts_df, stub_model)
    )
    model_explanations = [
        (r["window_id"], r["explanation"]) for r in rows if r["written_by"] == "model"
    ]
    assert model_explanations == [(0, "EAST had 2.0 too many failures.")]
    assert len(rows) == len(responses) and all(
        "EAST" in row["explanation"] for row in rows
    )
