"""The state store and its sinks on rows built here."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluice.sources.store import TableStore, append, delete_where, hashed_parts, replace, upsert


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_overwrites_every_supplied_column_with_nulls(spark, tmp_path):
    seed = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, s string, n int")
    store = TableStore(spark, str(tmp_path / "s"), {"t": seed})
    new = spark.createDataFrame([(2, None, 21), (3, "c", None)], "k long, s string, n int")
    assert rows(upsert(store, "t", new, ["k"])) == [(1, "a", 10), (2, None, 21), (3, "c", None)]


def test_upsert_with_empty_input_changes_nothing(spark, tmp_path):
    seed = spark.createDataFrame([(1, "a")], "k long, s string")
    store = TableStore(spark, str(tmp_path / "s"), {"t": seed})
    upsert(store, "t", spark.createDataFrame([], "k long, s string"), ["k"])
    assert store.version("t") == 0 and rows(store.read("t")) == [(1, "a")]


def test_upsert_refuses_repeated_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"), {"t": spark.createDataFrame([], "k long, s string")})
    new = spark.createDataFrame([(1, "a"), (1, "b")], "k long, s string")
    try:
        upsert(store, "t", new, ["k"])
    except ValueError as err:
        assert "repeated keys" in str(err)
    else:
        raise AssertionError("repeated keys were accepted")


def test_delete_keeps_rows_whose_test_is_null(spark, tmp_path):
    seed = spark.createDataFrame([(1, 0), (2, None), (3, 5)], "k long, n long")
    store = TableStore(spark, str(tmp_path / "s"), {"t": seed})
    before, after, table = delete_where(store, "t", F.col("n") == 0)
    assert (before, after) == (3, 2) and rows(table) == [(2, None), (3, 5)]
    again = delete_where(store, "t", F.col("n") == 0)
    assert again[:2] == (2, 2) and store.version("t") == 1


def test_append_skips_ids_already_present(spark, tmp_path):
    seed = spark.createDataFrame([("r1", 1)], "id string, n long")
    store = TableStore(spark, str(tmp_path / "s"), {"t": seed})
    more = spark.createDataFrame([("r1", 9), ("r2", 2)], "id string, n long")
    append(store, "t", more, id_column="id")
    append(store, "t", more, id_column="id")
    assert rows(store.read("t")) == [("r1", 1), ("r2", 2)]


def test_reopened_store_sees_committed_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    replace(store, "t", spark.createDataFrame([(1,)], "k long"))
    replace(store, "t", spark.createDataFrame([(2,)], "k long"))
    store.write_many({"a": spark.createDataFrame([(3,)], "k long"), "b": spark.createDataFrame([(4,)], "k long")})
    reopened = TableStore(spark, store.root)
    assert rows(reopened.read("t")) == [(2,)] and reopened.version("t") == 2
    assert rows(reopened.read("a")) == [(3,)] and rows(reopened.read("b")) == [(4,)]


def files(store: TableStore) -> dict[str, int]:
    """Data files of the store's tables, with the times of their last change."""
    return {str(f): f.stat().st_mtime_ns for f in Path(store.root).glob("t/**/*.parquet")}


@pytest.fixture()
def split(spark, tmp_path):
    """A table of 40 keys in 8 parts, and the expression that splits it."""
    part = hashed_parts("k", 8)
    store = TableStore(spark, str(tmp_path / "s"), {"t": spark.createDataFrame([(i, "old") for i in range(39)], "k long, s string")})
    upsert(store, "t", spark.createDataFrame([(39, "old")], "k long, s string"), ["k"], part=part)
    assert len({Path(f).parent for f in files(store)}) > 4
    return store, part


def test_an_upsert_of_one_record_leaves_other_parts_untouched(spark, split):
    store, part = split
    before = files(store)
    new = spark.createDataFrame([(7, None)], "k long, s string")
    for _ in range(2):  # a retry changes nothing
        table = upsert(store, "t", new, ["k"], part=part)
        assert rows(table) == sorted([(i, "old") for i in range(40) if i != 7] + [(7, None)], key=repr)
    replaced = {Path(f).parent.name for f in before.keys() ^ files(store).keys()}
    assert len(replaced) == 1
    assert all(files(store)[f] == t for f, t in before.items() if Path(f).parent.name not in replaced)
    assert rows(TableStore(spark, store.root).read("t")) == rows(table)


def test_parts_that_lose_all_rows_stay_empty(spark, split):
    store, part = split
    before, after, table = delete_where(store, "t", F.col("k") != 7, part=part)
    assert (before, after, rows(table)) == (40, 1, [(7, "old")])
    assert delete_where(store, "t", F.lit(True), part=part)[2].isEmpty()
    assert rows(upsert(store, "t", spark.createDataFrame([(1, "new")], "k long, s string"), ["k"], part=part)) == [(1, "new")]


def test_a_change_stopped_between_parts_is_completed_by_a_retry(spark, split):
    store, part = split
    new = [(i, "new") for i in range(40)]
    half = spark.createDataFrame([r for r in new if r[0] % 2], "k long, s string")
    upsert(store, "t", half, ["k"], part=part)  # what a stopped upsert of all may have left
    assert rows(upsert(TableStore(spark, store.root), "t", spark.createDataFrame(new, half.schema), ["k"], part=part)) == sorted(new, key=repr)


def test_append_to_parts_skips_stored_ids(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"), {"t": spark.createDataFrame([("r1", 1)], "id string, n long")})
    more = spark.createDataFrame([("r1", 9), ("r2", 2), ("r2", 3)], "id string, n long")
    for _ in range(2):
        assert rows(append(store, "t", more, id_column="id", part="id")) == [("r1", 1), ("r2", 2), ("r2", 3)]
    with pytest.raises(ValueError, match="id column"):
        append(store, "t", more, part="n")
