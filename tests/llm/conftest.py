import pytest

from segscore.llm import frames


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so every lookup uses a shuffle join, as it would on a large corpus."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_skew_counts(spark):
    """Lower the AQE size thresholds so a few kilobytes under one key trigger skew join handling."""
    settings = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    for name in settings:
        spark.conf.set(f"spark.sql.adaptive.{name}", "8k")
    yield
    for name in settings:
        spark.conf.unset(f"spark.sql.adaptive.{name}")
