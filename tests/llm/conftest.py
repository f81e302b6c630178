"""Fixtures for the corpus tests."""

import pytest

from tillbook.llm import frames, near_dedup


@pytest.fixture
def unbroadcast(spark, monkeypatch):
    """Return a session with broadcast joins and shuffle partition coalescing disabled."""
    for module in (frames, near_dedup):
        monkeypatch.setattr(module, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(params=["spark", "unbroadcast"])
def either_plan(request):
    """Run the test with and without broadcast joins; results must not depend on the query plan."""
    return request.getfixturevalue(request.param)
