import pytest

from cytoweave import runtime


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join shuffles, as it would on a large corpus."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
