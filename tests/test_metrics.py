"""Named-metric requests are validated; the calendar spine covers both ends."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from revgov.operators.dimensions import time_spine
from revgov.operators.metrics import METRICS, query_metrics
from revgov.plans import build
from revgov.sources.tables import RawTables


@pytest.fixture(scope="module")
def fact(spark):
    return build.fact(RawTables(spark, data_dir("odd")))


@pytest.mark.parametrize("request_args", [
    dict(metrics=["gross_margin"]),
    dict(metrics=[]),
    dict(metrics=["net_revenue"], group_by=["region"]),
    dict(metrics=["net_revenue"], grain="day"),
])
def test_bad_requests_raise(fact, request_args):
    with pytest.raises(ValueError):
        query_metrics(fact, **request_args)


def test_every_declared_metric_answers(fact):
    out = query_metrics(fact, list(METRICS), ["brand_id"], "year")
    assert out.columns == ["brand_id", "metric_time", *METRICS]
    assert out.count() > 0


def test_time_spine_covers_both_ends(spark):
    days = [r.date_day for r in time_spine(spark, dt.date(2024, 1, 1), dt.date(2025, 12, 31)).orderBy("date_day").collect()]
    assert len(days) == 731
    assert (days[0], days[-1]) == (dt.date(2024, 1, 1), dt.date(2025, 12, 31))
