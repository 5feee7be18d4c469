"""Physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import pytest

from recordgate.plans import access


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visibility_filter_reaches_the_scan(spark, odd):
    plan = plan_of(access.visible_credits(spark, odd))
    assert "IsNotNull(security_label)" in plan
