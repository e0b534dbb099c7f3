import pytest

from shelfmark.operators.lookups import BROADCAST_SETTING


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test once with broadcast joins and once with broadcasting disabled to force shuffle joins."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    if request.param == "shuffled":
        for key, value in settings.items():
            spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
