"""Results must not depend on the session time zone."""

from collections import Counter

import pytest

from pagetally.plans import features, registry, traffic


@pytest.mark.parametrize(
    "plan",
    [traffic.daily_page_pv_uv, traffic.render_report, traffic.window_throughput, features.feature_upsert,
     registry.registry_compact],
)
def test_same_result_in_any_session_zone(spark, tables, plan):
    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return Counter(tuple(str(v) for v in r) for r in plan(spark, tables).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert run("UTC") == run("America/Los_Angeles") == run("Asia/Kolkata")
