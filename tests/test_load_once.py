"""Loads of many files are planned in groups, each file once."""

import pytest

from lakeshore.operators import load_once
from lakeshore.operators.load_once import LoadOnceTable


def test_a_stopped_load_goes_on_where_it_was(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(load_once, "GROUP_FILES", 4)
    files = spark.createDataFrame([(f"f{k}",) for k in range(20)] * 2, "file_path string")
    table, reads = LoadOnceTable(spark, str(tmp_path / "table")), []

    def read(paths):
        reads.append(paths)
        if len(reads) == 3:
            raise ConnectionError("stopped")
        return spark.createDataFrame([(p,) for p in paths], "name string")

    with pytest.raises(ConnectionError):
        table.load(files, read)
    assert table.committed() == []
    assert table.load(files, read) is None  # finishes the recorded load; nothing else is new
    assert max(map(len, reads)) < 12 and len(reads) > 3
    assert sorted(p for k, paths in enumerate(reads) if k != 2 for p in paths) == sorted(f"f{k}" for k in range(20))
    more = files.union(spark.createDataFrame([("new",)], "file_path string"))
    assert table.load(more, read) == 2
    assert sorted(r.name for r in table.read().collect()) == sorted([*(f"f{k}" for k in range(20)), "new"])
