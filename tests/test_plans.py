"""Physical plans: filters reach the scan, scans read only needed columns, and
ordered windows never funnel rows into a single partition."""

from lakeshore.plans import order_reports, sales_reports, staff_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookup_pushes_the_filter(spark, sf001):
    p = plan(sales_reports.point_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(sales), EqualTo(sales,1170.0)]" in p


def test_aggregates_read_only_needed_columns(spark, sf001):
    assert "ReadSchema: struct<order_amount:string>" in plan(order_reports.min_max_amount(spark, sf001))
    assert "ReadSchema: struct<>" in plan(order_reports.count_rows(spark, sf001))


def test_department_join_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(staff_reports.join_inner(spark, sf001))


def test_per_key_latest_row_aggregates_before_the_shuffle(spark, sf001):
    p = plan(sales_reports.latest_per_key(spark, sf001))
    assert "partial_min" in p


def test_ordered_windows_do_not_use_a_single_partition(spark, sf001):
    for job in (sales_reports.row_number_global, sales_reports.lag_lead_global, sales_reports.running_rows,
                sales_reports.rank_sales, sales_reports.row_number_partitioned):
        p = plan(job(spark, sf001))
        assert "SinglePartition" not in p
        assert "Window [" not in p
