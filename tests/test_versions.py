"""Newest version per key against a brute-force pandas version, on rows built here."""

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from sluice.operators.enrich import latest_related
from sluice.operators.selection import select_incremental
from sluice.operators.versions import latest_per_key, sifted
from sluice.spec import Run


def _history(n_keys=40, seed=7):
    rnd = random.Random(seed)
    base = datetime(2026, 2, 20)
    rows = []
    for k in range(n_keys):
        versions = 1 if k % 5 else rnd.randint(2, 6)
        if k == 0:
            versions = 60  # one hot key holding most rows
        for v in range(versions):
            created = None if rnd.random() < 0.1 else base + timedelta(days=rnd.randint(0, 20))
            updated = None if rnd.random() < 0.4 else base + timedelta(days=rnd.randint(0, 40))
            rows.append((k, created, updated, f"v{v}", rnd.choice([None, 1, 2])))
    rows.append(rows[-1])  # an exact repeat
    rows.append((999, None, None, "only", None))  # a key whose rows lack both times
    return rows


SCHEMA = "k long, createddate timestamp_ntz, updateddate timestamp_ntz, label string, n int"


def brute_force_latest(rows):
    df = pd.DataFrame(rows, columns=["k", "createddate", "updateddate", "label", "n"])
    out = {}
    for k, g in df.groupby("k"):
        rec = g["updateddate"].fillna(g["createddate"])
        best = rec.max()
        tied = g[rec == best] if pd.notna(best) else g
        out[k] = (len(g), {tuple(x) for x in tied[["label"]].itertuples(index=False)})
    return out


def test_latest_per_key_matches_brute_force(spark):
    rows = _history()
    got = latest_per_key(spark.createDataFrame(rows, SCHEMA), ["k"], count_as="versions").collect()
    want = brute_force_latest(rows)
    assert {r.k for r in got} == set(want)
    for r in got:
        versions, labels = want[r.k]
        assert r.versions == versions
        assert (r.label,) in labels


def test_latest_per_key_ignores_partitioning(spark):
    rows = _history()
    df = spark.createDataFrame(rows, SCHEMA)
    one = sorted(latest_per_key(df.repartition(1), ["k"]).collect())
    many = sorted(latest_per_key(df.repartition(7), ["k"]).collect())
    assert one == many


def test_wide_rows_are_sifted_without_losing_any(spark):
    rows = spark.range(20000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("label"))
    wanted = spark.range(0, 20000, 100).select(F.when(F.col("id") > 0, F.col("id")).alias("w"))
    left = {r.k for r in sifted(rows, [F.col("k")], wanted, [F.col("w")]).collect()}
    assert left >= {None, *range(100, 20000, 100)}
    assert len(left) < 220
    df = spark.createDataFrame(_history(), SCHEMA)
    assert sorted(latest_per_key(df, ["k"], wide=True).collect()) == sorted(latest_per_key(df, ["k"]).collect())


def test_wanted_keys_get_their_newest_version_and_count(spark):
    rows = [*_history(), (None, datetime(2026, 3, 1), None, "old", 1), (None, datetime(2026, 3, 2), None, "new", 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    wanted = spark.createDataFrame([(0,), (5,), (5,), (7,), (None,), (12345,)], "k int")
    every = {r.k: r for r in latest_per_key(df, ["k"], count_as="versions").collect()}
    for wide in (False, True):
        got = latest_per_key(df, ["k"], count_as="versions", among=wanted, wide=wide).collect()
        assert len(got) == 4
        assert {r.k: r for r in got} == {k: every[k] for k in (0, 5, 7, None)}


def test_only_histories_of_wanted_keys_are_shuffled_and_full_rows_once(spark, capsys):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    df, wanted = spark.createDataFrame(_history(), SCHEMA), spark.createDataFrame([(5,)], "k long")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        latest_per_key(df, ["k"], among=wanted, wide=True).explain("formatted")
        rows = capsys.readouterr().out
        latest_related(df, "k", "t", ["k", "label"], restrict=wanted).explain("formatted")
        related = capsys.readouterr().out
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for plan in (rows, related):
        # Full rows leave the scan's tasks only after they were aggregated, one for each key.
        shuffled = [part.split("Input", 1)[1].splitlines()[0] for part in plan.split("\n\n") if ") Exchange" in part and "Input" in part]
        assert shuffled and not [columns for columns in shuffled if "label#" in columns]
        assert "BroadcastHashJoin LeftSemi" in plan  # passes over other keys; joins of two shuffled sides are merges here


def test_window_is_tested_on_the_newest_version_only(spark):
    # created 2025-01-01; versions updated 2026-03-10 and 2026-04-02: the newest is outside March
    rows = [
        (1, datetime(2025, 1, 1), datetime(2026, 3, 10), "old", 1),
        (1, datetime(2025, 1, 1), datetime(2026, 4, 2), "new", 1),
        (2, datetime(2026, 3, 5), None, "fresh", 1),
        (3, datetime(2026, 1, 10), None, "quarantined", 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    quarantined = spark.createDataFrame([(3,)], "k long")
    out = select_incremental(df, ["k"], Run(as_of=datetime(2026, 4, 5, 1)), quarantined).collect()
    status = {r.k: (r.recordstatus, r.duplicatedcount) for r in out}
    assert status == {2: ("DM", 0), 3: ("RE", 0)}
