"""Keyed writes: upsert updates only the listed columns, insert-if-absent keeps stored rows."""

from __future__ import annotations

import pytest

from eodspark.sources import sinks
from eodspark.sources.sinks import insert_if_absent, read_stored, replace_table, upsert

SCHEMA = "d string, k string, price int, note string"


def _rows(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr)


def test_upsert_updates_listed_columns_and_inserts_new_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("2024-01-02", "A", 1, "kept"), ("2024-01-02", None, 2, "n")],
                                  SCHEMA)
    upsert(spark, path, first, ["d", "k"], ["price"])
    # A NULL key part equals a NULL key part: the second row updates, not duplicates.
    later = spark.createDataFrame([("2024-01-02", "A", 10, "ignored"),
                                   ("2024-01-02", None, 20, "ignored"),
                                   ("2024-01-03", "B", 3, "new")], SCHEMA)
    upsert(spark, path, later, ["d", "k"], ["price"])
    assert _rows(spark, path) == sorted([("2024-01-02", "A", 10, "kept"),
                                         ("2024-01-02", None, 20, "n"),
                                         ("2024-01-03", "B", 3, "new")], key=repr)
    # The same call again leaves the table as it is.
    upsert(spark, path, later, ["d", "k"], ["price"])
    assert len(_rows(spark, path)) == 3


def test_upsert_without_update_list_replaces_every_other_column(spark, tmp_path):
    path = str(tmp_path / "t")
    upsert(spark, path, spark.createDataFrame([("x", "A", 1, "a")], SCHEMA), ["d", "k"])
    upsert(spark, path, spark.createDataFrame([("x", "A", 2, "b")], SCHEMA), ["d", "k"])
    assert _rows(spark, path) == [("x", "A", 2, "b")]


def test_insert_if_absent_never_changes_stored_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    insert_if_absent(spark, path, spark.createDataFrame([("x", "A", 1, "a")], SCHEMA), ["d", "k"])
    insert_if_absent(spark, path, spark.createDataFrame([("x", "A", 9, "z"), ("y", "B", 2, "b")],
                                                        SCHEMA), ["d", "k"])
    insert_if_absent(spark, path, spark.createDataFrame([("y", "B", 7, "q")], SCHEMA), ["d", "k"])
    assert _rows(spark, path) == [("x", "A", 1, "a"), ("y", "B", 2, "b")]
    # A NULL key part is a key like any other: the row is stored once.
    nulls = spark.createDataFrame([("z", None, 3, "c")], SCHEMA)
    insert_if_absent(spark, path, nulls, ["d", "k"])
    insert_if_absent(spark, path, nulls, ["d", "k"])
    assert len(_rows(spark, path)) == 3


def test_replace_table_may_read_the_table_it_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark, path, spark.createDataFrame([("x", "A", 1, "a")], SCHEMA))
    doubled = spark.read.parquet(path).selectExpr("d", "k", "price * 2 AS price", "note")
    replace_table(spark, path, doubled)
    assert _rows(spark, path) == [("x", "A", 2, "a")]


def test_rows_that_share_a_key_in_one_batch_are_stored_once(spark, tmp_path):
    twice = spark.createDataFrame([("x", "A", 1, "a"), ("x", "A", 2, "b")], SCHEMA)
    for write, name in ((insert_if_absent, "i"), (upsert, "u")):
        path = str(tmp_path / name)
        write(spark, path, twice, ["d", "k"])
        assert _rows(spark, path) == [("x", "A", 2, "b")]


def test_a_damaged_table_is_an_error_and_stays(spark, tmp_path):
    # The broken file is made up for the test.
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        upsert(spark, str(tmp_path / "t"), spark.createDataFrame([("x", "A", 1, "a")], SCHEMA), ["d", "k"])
    assert (tmp_path / "t" / "part-0.parquet").read_bytes() == b"not a table"


def test_a_partitioned_replace_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    for day in ("x", "y"):
        replace_table(spark, path, spark.createDataFrame([(day, "A", 1, "a")], SCHEMA), ["d"])
    assert [r.d for r in spark.read.parquet(path).collect()] == ["y"]


@pytest.mark.parametrize("parts", [None, ["d"]])
def test_a_write_stopped_half_way_is_finished_by_the_next_one(spark, tmp_path, monkeypatch, parts):
    path = str(tmp_path / "t")
    upsert(spark, path, spark.createDataFrame([("x", "A", 1, "a"), ("y", "B", 1, "b")], SCHEMA), ["d", "k"], partition_by=parts)
    whole = sinks._apply

    def stopped(spark, path, mode, partition_by):
        spark.createDataFrame([], "broken int").write.mode("overwrite").parquet(path) if not partition_by else None
        raise InterruptedError

    monkeypatch.setattr(sinks, "_apply", stopped)
    with pytest.raises(InterruptedError):
        upsert(spark, path, spark.createDataFrame([("x", "A", 2, "a")], SCHEMA), ["d", "k"], partition_by=parts)
    monkeypatch.setattr(sinks, "_apply", whole)
    rows = read_stored(spark, path, parts).select("d", "k", "price", "note")
    assert sorted(map(tuple, rows.collect())) == [("x", "A", 2, "a"), ("y", "B", 1, "b")]
    upsert(spark, path, spark.createDataFrame([("z", "C", 3, "c")], SCHEMA), ["d", "k"], partition_by=parts)
    assert spark.read.parquet(path).count() == 3


def test_only_touched_partitions_are_rewritten(spark, tmp_path):
    path = tmp_path / "t"
    for write in (insert_if_absent, upsert):
        for day, key in (("x", "A"), (None, "B"), ("y", "A"), (None, "C")):
            write(spark, str(path), spark.createDataFrame([(day, key, 1, "a")], SCHEMA), ["d", "k"], partition_by=["d"])
        before = {f: f.stat().st_mtime_ns for f in (path / "d=x").iterdir()}
        write(spark, str(path), spark.createDataFrame([("y", "D", 1, "a")], SCHEMA), ["d", "k"], partition_by=["d"])
        assert before == {f: f.stat().st_mtime_ns for f in (path / "d=x").iterdir()}
    assert spark.read.parquet(str(path)).count() == 5


def test_a_partition_gets_one_file_however_many_tasks_hold_its_rows(spark, tmp_path):
    path = tmp_path / "t"
    rows = spark.range(0, 3000, 1, 60).selectExpr("id % 3 AS d", "id AS k")
    replace_table(spark, str(path), rows, ["d"])
    assert [len(list(folder.glob("*.parquet"))) for folder in sorted(path.glob("d=*"))] == [1, 1, 1]
    assert spark.read.parquet(str(path)).distinct().count() == 3000
