"""Streamed files under a stored schema keep the values that don't fit it."""

import datetime as dt
import os

from lakeshore.streaming import file_ingest as FI

TYPES = "id bigint, at timestamp, amount decimal(5,2), note string"


def test_late_text_in_a_number_column_can_be_read_back(spark, tmp_path):
    source, table, schema_at = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "schema")
    source.mkdir()
    files = {
        "first.csv": "id,amount\n1,2\n2,3\n",
        "later.csv": "amount,id\nabout 5, x7 \n6,\n",
    }
    for k, (name, text) in enumerate(files.items()):
        (source / name).write_text(text)
        os.utime(source / name, (1_600_000_000 + k, 1_600_000_000 + k))
    schema = FI.stored_or_inferred(spark, schema_at, [str(source / "first.csv")])
    assert schema.simpleString() == "struct<id:bigint,amount:bigint>"
    for _ in range(2):
        FI.start_ingest(spark, str(source), str(source), table, str(tmp_path / "checkpoint"), schema=schema, max_files_per_trigger=1, rescue="raw_").awaitTermination()
    rows = FI.read_ingested(spark, table, ["id", "amount", *FI.rescued_columns(schema, "raw_")]).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 2, None, None), (2, 3, None, None), (None, 6, None, None), (None, None, " x7 ", "about 5")]


def test_only_texts_written_like_their_type_fit(spark, tmp_path):
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    schema = FI.T.StructType.fromDDL(TYPES)
    lines = [
        ('-5, 2021-03-04 05:06:07.8 ,-1.25,+5', (-5, dt.datetime(2021, 3, 4, 5, 6, 7, 800000), "-1.25", "+5", None, None, None)),
        ("+5,2021-02-30 00:00:00.0,1.255,", (None, None, None, None, "+5", "2021-02-30 00:00:00.0", "1.255")),
        ("99999999999999999999,2021-03-04,1000.00,x", (None, None, None, "x", "99999999999999999999", "2021-03-04", "1000.00")),
        ("5.0,,1e2,", (None, None, None, None, "5.0", None, "1e2")),
        (",,,", (None,) * 7),
    ]
    path = tmp_path / "f.csv"
    path.write_text("id,at,amount,note\n" + "".join(f"{text}\n" for text, _ in lines))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = FI.ingest_batch(spark, [str(path)], schema, str(tmp_path), lineage=None, rescue="raw_").selectExpr(
            "id", "timestampadd(MICROSECOND, unix_micros(at), timestamp_ntz'1970-01-01')", "cast(amount AS string)", "note", "raw_id", "raw_at", "raw_amount"
        )
        assert sorted(map(tuple, rows.collect()), key=str) == sorted((want for _, want in lines), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", session_zone)


def test_each_value_is_converted_once(spark, tmp_path):
    (tmp_path / "f.csv").write_text("amount\n1.25\n")
    schema = FI.T.StructType.fromDDL("amount decimal(5,2)")
    rows = FI.ingest_batch(spark, [str(tmp_path / "f.csv")], schema, str(tmp_path), lineage=None, rescue="raw_")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("as decimal(5,2)") == 1
