"""Merges, overlays, change data and SCD2 compared with reference SQL (sf0.01)."""

import datetime as dt

import pytest

from lakeshore.plans import address_jobs
from tests.oracle import assert_same


def test_merge_upsert_stamps_audit_times(spark, sf001, duck001):
    now = dt.datetime(2024, 5, 1, 12, 0, 0)
    got = address_jobs.merge_upsert(spark, sf001, now=now)
    sql = address_jobs._WINNERS_SQL.format(batch=1) + """
    SELECT coalesce(t.id, s.id) AS id,
           CASE WHEN s.id IS NOT NULL THEN s.name ELSE t.name END AS name,
           CASE WHEN s.id IS NOT NULL THEN s.address ELSE t.address END AS address,
           CASE WHEN t.id IS NOT NULL THEN t.effective_date ELSE s.effective_date END AS effective_date,
           CASE WHEN t.id IS NULL THEN TIMESTAMP '2024-05-01 12:00:00' END AS created_at,
           CASE WHEN s.id IS NOT NULL THEN TIMESTAMP '2024-05-01 12:00:00' END AS modified_at
    FROM addresses t FULL OUTER JOIN s ON t.id = s.id
    """
    assert_same(got, duck001, sql)


def test_change_capture_has_one_version_per_write(spark, sf001):
    got = address_jobs.change_capture(spark, sf001)
    versions = sorted(r[0] for r in got.select("_commit_version").distinct().collect())
    assert versions == [1, 2, 3, 4, 5, 6]
    assert got.where("_commit_version = 1 AND _change_type <> 'insert'").count() == 0
