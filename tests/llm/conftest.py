"""Fixtures for the corpus tests."""

import pytest

from tillflow.llm import runtime


@pytest.fixture
def stage_plans(monkeypatch):
    """Capture the physical plan of every stage materialized during the test."""
    plans, materialize = [], runtime.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    return plans
