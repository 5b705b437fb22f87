"""Headed files with different headers, read back exactly."""

import gzip

import pytest

from lakeshore.functions import count_fields
from lakeshore.plans.landing_reports import parse_product_lines
from lakeshore.sources.delimited import group_by_header, read_headed


@pytest.fixture
def folder(tmp_path):
    def write(files):
        for name, text in files.items():
            path = tmp_path / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text, encoding="utf-8")
        return str(tmp_path)

    return write


def test_columns_are_bound_by_name(spark, folder):
    wide = [f"c{i}" for i in range(40)]
    root = folder({
        "a b/one (1).csv": "x,y\n1,2\n\"3\n4\",\n",
        "swapped+[x].csv": "y,x\n20,10\n",
        "wide.csv": ",".join([*wide, "x"]) + "\n" + ",".join(str(i) for i in range(41)) + "\n",
        "header only.csv": "x,y\n",
        "empty.csv": "",
    })
    rows = read_headed(spark, root, ["x", "y", "c39"], glob="*.csv", recursive=True, root=root)
    found = sorted((r.file_path, r.x, r.y, r.c39) for r in rows.collect() if r.file_path != "a b/one (1).csv")
    assert found == [("swapped+[x].csv", "10", "20", None), ("wide.csv", "40", None, "39")]
    assert rows.where("x = '1' AND y = '2'").count() == 1


def test_very_long_quoted_fields_are_counted(spark):
    line = '1,"' + 'a, "" b' * 20000 + '",3'
    assert spark.createDataFrame([(line,)], "line string").select(count_fields("line").alias("n")).first().n == 3


def test_empty_product_text_stays_empty(spark):
    lines = [('1,2,"Ball, red",,3.50', 1), ('1,2,"say ""hi""",long,,', 2), ("", 3)]
    rows = parse_product_lines(spark.createDataFrame([("f", n, t) for t, n in lines], "source_file string, line_no int, line string"))
    assert sorted((r.product_name, r.description, r.image_url) for r in rows.collect()) == [("Ball, red", "", None), ('say "hi"', "long", "")]


def test_headers_come_from_the_start_of_each_file(spark, folder, tmp_path):
    long_header = ",".join(f"column number {i}" for i in range(2000))
    root = folder({"a.csv": "﻿x,y\r\n1,2\r\n", "b.csv": "x,y", "c%20d.csv": "y,x\n", "long.csv": long_header + "\n" + "1," * 1999 + "2\n", "none.csv": ""})
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x,y\n3,4\n"))
    (tmp_path / "packed none.csv.gz").write_bytes(gzip.compress(b""))
    groups = {tuple(g.columns): sorted(p.rsplit("/", 1)[1] for p in g.paths) for g in group_by_header(spark, root)}
    assert groups == {("x", "y"): ["a.csv", "b.csv", "packed.csv.gz"], ("y", "x"): ["c%20d.csv"], tuple(long_header.split(",")): ["long.csv"]}
    assert sorted((r.x, r.y) for r in read_headed(spark, [f"{root}/a.csv", f"{root}/packed.csv.gz"], ["x", "y"]).collect()) == [("1", "2"), ("3", "4")]
