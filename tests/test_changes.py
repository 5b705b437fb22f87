"""Tables that keep what each version changed."""

import random
from pathlib import Path

import pytest

from lakeshore.operators.changes import ChangeTrackedTable, change_history, changes_since, snapshot_as_of

SCHEMA = "region string, id long, price double, note string"


@pytest.fixture
def table(spark, tmp_path):
    return ChangeTrackedTable(spark, str(tmp_path / "prices"), ["region", "id"], buckets=5)


def state(df):
    return {(r.region, r.id): (r.price, r.note) for r in df.collect()}


def steps(before, after):
    """The change rows between two states, without their version."""
    found = []
    for key in before.keys() | after.keys():
        if key not in before:
            found.append(("insert", *key, *after[key]))
        elif key not in after:
            found.append(("delete", *key, *before[key]))
        elif before[key] != after[key]:
            found += [("update_preimage", *key, *before[key]), ("update_postimage", *key, *after[key])]
    return sorted(found, key=str)


def test_versions_and_changes_follow_random_writes(spark, table):
    rng = random.Random(8)
    states = [{}]
    for turn in range(6):
        rows = [(rng.choice("NSE"), rng.randrange(12), rng.choice([None, 1.5, 2.0]), rng.choice([None, "a", "b"])) for _ in range(15)]
        if turn % 3 == 0:
            now = {r[:2]: r[2:] for r in rows}
            table.write(spark.createDataFrame([(*k, *v) for k, v in now.items()], SCHEMA))
        else:
            now = dict(states[-1])
            for key in {r[:2] for r in rows}:
                price, note = max((r[2:] for r in rows if r[:2] == key), key=lambda v: [(x is not None, x) for x in v])
                old = now.get(key, (None, None))
                now[key] = (old[0] if price is None else price, old[1] if note is None else note)
            table.overlay(spark.createDataFrame(rows, SCHEMA), ["price", "note"])
        states.append(now)
    changes = table.changes()
    for version in range(1, 7):
        assert state(table.read(version)) == states[version]
        assert state(snapshot_as_of(changes, ["region", "id"], version)) == states[version]
        own = changes.where(f"_commit_version = {version}").select("_change_type", "region", "id", "price", "note")
        assert sorted(map(tuple, own.collect()), key=str) == steps(states[version - 1], states[version])
    assert {r[0] for r in changes_since(changes, 4).select("_commit_version").distinct().collect()} <= {4, 5, 6}
    for r in change_history(changes, ["region", "id"]).collect():
        assert r.num_rows == len(states[r.version])


def test_only_touched_buckets_are_written(spark, table):
    table.write(spark.createDataFrame([("N", k, 1.0, "x") for k in range(50)], SCHEMA))
    assert table.overlay(spark.createDataFrame([("N", 7, 2.0, None)], SCHEMA), ["price"]) == 2
    folders = [sorted(p.name for p in Path(table.rows).glob(f"_commit_version={v}/_bucket=*")) for v in (1, 2)]
    assert (len(folders[0]), len(folders[1])) == (5, 1)
    assert state(table.read())["N", 7] == (2.0, "x") and table.read().count() == 50
    assert table.overlay(spark.createDataFrame([], SCHEMA), ["price"]) == 3
    assert table.read().count() == 50 and table.changes().where("_commit_version = 3").count() == 0


def test_a_write_that_stopped_does_not_count(spark, table):
    table.write(spark.createDataFrame([("N", 1, 1.0, "x")], SCHEMA))
    table.write(spark.createDataFrame([("N", 1, 5.0, "lost")], SCHEMA))
    (Path(table.rows) / "_commit_version=2/_SUCCESS").unlink()
    assert table.version == 1 and state(table.read()) == {("N", 1): (1.0, "x")}
    assert table.write(spark.createDataFrame([("S", 2, 3.0, "y")], SCHEMA)) == 2
    assert sorted(r._change_type for r in table.changes().where("_commit_version = 2").collect()) == ["delete", "insert"]
    assert state(table.read()) == {("S", 2): (3.0, "y")}
