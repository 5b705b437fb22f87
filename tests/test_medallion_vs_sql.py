"""The layered orders job compared with reference SQL (sf0.01)."""

import pytest

from lakeshore.plans import medallion
from tests.oracle import assert_same

CASES = [
    (medallion.medallion_gold, medallion.MEDALLION_GOLD_SQL),
    (medallion.medallion_incremental, medallion.MEDALLION_INCREMENTAL_SQL),
    (medallion.silver_change_feed, medallion.SILVER_CHANGE_FEED_SQL),
    (medallion.medallion_restart, medallion.MEDALLION_RESTART_SQL),
    (medallion.silver_rejects, medallion.SILVER_REJECTS_SQL),
    (medallion.gold_sorted_read, medallion.GOLD_SORTED_READ_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


def test_bronze_loads_each_file_once(spark, sf001, duck001):
    got = medallion.bronze_orders_load(spark, sf001).drop("loaded_at")
    assert_same(got, duck001, medallion.BRONZE_ORDERS_LOAD_SQL)
