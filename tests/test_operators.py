"""Operators on small inputs built here, with hand-worked expected rows."""

import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import count_fields, date_prefix, parse_amount, parse_id, sanitize_name
from lakeshore.operators.dml import delete_where, update_where
from lakeshore.operators.merge import merge, overlay, src
from lakeshore.operators.ordered_scan import ordered_scan, quartile_of
from lakeshore.plans.store_reports import clean_column_names, rename_columns
from lakeshore.sources.web import QuotedCsv, join_url, unsafe_name

T0 = dt.datetime(2024, 1, 1)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_parsing_of_raw_text(spark):
    df = spark.createDataFrame(
        [(" 12", "2021-03-04 00:00:00.0", "1,234.50"), ("#N/A", "2021-03-0400:00:00.0", ""),
         (None, None, None), ("-5", "bad", "x")],
        "i string, d string, a string",
    )
    got = df.select(parse_id("i").alias("i"), date_prefix("d").alias("d"), parse_amount("a").alias("a")).collect()
    assert [r["i"] for r in got] == [12, None, None, -5]
    assert [str(r["d"]) if r["d"] else None for r in got] == ["2021-03-04", "2021-03-04", None, None]
    assert [str(r["a"]) if r["a"] is not None else None for r in got] == ["1234.50", None, None, None]


def test_field_counts_respect_quotes(spark):
    df = spark.createDataFrame([('1,2,"a, b",x',), ('1,"say ""hi"", ok",3',), ("",), (None,), ("a\tb\tc",)], "l string")
    got = [r[0] for r in df.select(count_fields("l")).collect()]
    assert got[:3] == [4, 3, 1]
    assert got[3] is None
    assert df.select(count_fields("l", "\t")).collect()[4][0] == 3


def test_column_names_are_cleaned_and_collisions_fail(spark):
    assert sanitize_name("Margin (%)") == "Margin_pct"
    assert sanitize_name("In/Out Qty") == "InOut_Qty"
    df = spark.createDataFrame([(1, 2)], "`Margin (%)` int, `In/Out Qty` int")
    assert clean_column_names(df).columns == ["Margin_pct", "InOut_Qty"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        clean_column_names(clash)


def test_rename_is_case_insensitive_and_checks_names(spark):
    df = spark.createDataFrame([(1, "x")], "Store_Key long, name string")
    assert rename_columns(df, {"store_key": "store_id"}).columns == ["store_id", "name"]
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "x"})


def test_update_and_delete_leave_null_predicates_alone(spark):
    df = spark.createDataFrame([(1, "PENDING"), (2, None), (3, "CLOSED")], "id long, s string")
    upd = update_where(df, F.col("s") == "PENDING", {"s": F.lit("CLOSED"), "id": F.col("id") + 10})
    assert rows(upd, "id", "s") == [(2, None), (3, "CLOSED"), (11, "CLOSED")]
    kept = delete_where(df, F.col("s") == "CLOSED")
    assert rows(kept, "id") == [(1,), (2,)]


def test_upsert_updates_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    source = spark.createDataFrame([(2, "B"), (3, None), (4, "D")], "id long, v string")
    out = merge(target, source, ["id"])
    assert rows(out, "id", "v") == [(1, "a"), (2, "B"), (3, None), (4, "D")]
    kept = overlay(target, source, ["id"], ["v"])
    assert rows(kept, "id", "v") == [(1, "a"), (2, "B"), (3, "c"), (4, "D")]


def test_null_keys_never_match_and_duplicates_need_an_order(spark):
    target = spark.createDataFrame([(None, "t")], "id long, v string")
    source = spark.createDataFrame([(None, "s")], "id long, v string")
    assert len(merge(target, source, ["id"]).collect()) == 2
    dup = spark.createDataFrame([(1, "x", "2020"), (1, "y", "2021")], "id long, v string, d string")
    tgt = spark.createDataFrame([(1, "a", "2019")], "id long, v string, d string")
    with pytest.raises(ValueError):
        merge(tgt, dup, ["id"])
    out = merge(tgt, dup, ["id"], update={"v": src("v")}, order_by=["d"])
    assert rows(out, "id", "v", "d") == [(1, "y", "2019")]


def test_frames_range_versus_rows(spark):
    df = spark.createDataFrame([("p", 1, 10.0), ("p", 1, 20.0), ("p", 2, 30.0)], "g string, t long, v double")
    per_t = df.groupBy("g", "t").agg(F.sum("v").alias("s"))
    rng = ordered_scan(per_t, [F.col("t")], ["g"], running_sums=["s"])
    assert rows(rng, "t", "cum_s") == [(1, 30.0), (2, 60.0)]
    by_row = ordered_scan(df, [F.col("t"), F.col("v")], ["g"], running_sums=["v"], row_number="rn")
    assert rows(by_row, "rn", "cum_v") == [(1, 10.0), (2, 30.0), (3, 60.0)]


def test_scan_carries_across_partitions_and_null_segments(spark):
    data = [(k, i, float(i)) for k in (None, 1, 2) for i in range(1, 40)]
    df = spark.createDataFrame(data, "k long, i long, v double")
    out = ordered_scan(df, [F.col("i")], ["k"], row_number="rn", lag_of="v", prev_name="p", next_name="n",
                       running_sums=["v"], num_partitions=7)
    got = {(r["k"], r["i"]): r for r in out.collect()}
    for k in (None, 1, 2):
        assert got[(k, 1)]["rn"] == 1 and got[(k, 1)]["p"] is None
        assert got[(k, 39)]["n"] is None and got[(k, 39)]["rn"] == 39
        assert got[(k, 20)]["p"] == 19.0 and got[(k, 20)]["n"] == 21.0
        assert got[(k, 39)]["cum_v"] == sum(range(1, 40))


def test_quartiles_fill_the_first_tiles_first(spark):
    df = spark.range(1, 11).select(F.col("id").alias("rn"))
    got = [r[0] for r in df.select(quartile_of(F.col("rn"), F.lit(10))).orderBy("rn").collect()]
    assert got == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_web_helpers(spark):
    df = spark.createDataFrame([("https://h.test/", "/a/b.csv", "../x"), ("http://h.test/data", "a.tsv", None),
                                ("http://h", "c.csv", "ok.csv")], "b string, r string, f string")
    got = df.select(join_url("b", "r").alias("u"), unsafe_name("f").alias("bad")).collect()
    assert [r["u"] for r in got] == ["https://h.test/a/b.csv", "http://h.test/data/a.tsv", "http://h/c.csv"]
    assert [r["bad"] for r in got] == [True, True, False]
    text = 'a,b,c,d,e\n1,"a,b",,"",x""y\r\n"q ""z""","two\nlines",3,4,\u2028\n'
    lines = QuotedCsv(io.BytesIO(text.encode()), "orders.csv")
    copied = b"".join(lines).decode()
    assert lines.rows == 2
    assert copied.split("\n", 1)[1] == '"1","a,b","\\N","","x""""y"\n"q ""z""","two\nlines","3","4","\u2028"\n'
