"""Revision spans and missed fetches against SQL over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from tremorlake.plans import feeds, transforms


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (transforms.revision_history, transforms.REVISION_HISTORY_SQL),
    (feeds.missed_daily_fetches, feeds.MISSED_DAILY_FETCHES_SQL),
], ids=["revision_history", "missed_daily_fetches"])
def test_history_matches_sql(spark, request, scale, job, sql):
    data = request.getfixturevalue(scale)
    assert_same(job(spark, data), data, sql)
