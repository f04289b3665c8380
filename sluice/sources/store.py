"""The gate's state tables as versioned Parquet folders, and the four ways of writing them.

Plain Parquet has no MERGE or DELETE, and a plan cannot overwrite the folder it
reads.  So every write of a table creates a new version folder, and an
append-only commit log names each table's current version.  A write that fails
half-way leaves an unnamed folder behind and the previous version current, so
a stopped run can simply be started again.  One writer per store is assumed.

A table that changes a little at a time can be split into parts, each a folder
of its own.  ``upsert`` and ``append`` with ``part`` then read and overwrite only
the parts their rows fall into, and leave every other file as it is.  A change
that stops half-way may have replaced some parts; making it again completes it.

The sink functions are the ones the gate needs:

* ``replace``: the new rows become the table (an empty input empties it);
* ``upsert``: insert new keys, overwrite every non-key column of matched keys;
* ``append``: add rows, optionally skipping rows whose id is already present;
* ``delete_where``: remove rows whose predicate is true, keeping null.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

Seed = DataFrame | Callable[[], DataFrame]

#: Columns of split tables: the part a row is in, and whether it only keeps an emptied part in place.
PART, BLANK = "_part", "_blank"


def part_of(part: str) -> Column:
    return F.coalesce(F.expr(part).cast("string"), F.lit("none")).alias(PART)


def hashed_parts(key: str, parts: int) -> str:
    """A part for each row by its key; ``parts`` must stay the same for the life of a store."""
    return f"concat('part', pmod(xxhash64({key}), {parts}))"


class TableStore:
    """Named tables under ``root``; tables never written fall back to their seed."""

    def __init__(self, spark: SparkSession, root: str, seeds: Mapping[str, Seed] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._log = f"{self.root}/_commits"
        self._current: dict[str, tuple[int, str]] = self._load_log()
        self._schemas: dict[str, T.StructType] = {}

    def _load_log(self) -> dict[str, tuple[int, str]]:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log)
            rows = (
                log.groupBy("table_name")
                .agg(F.max_by(F.struct("version", "path"), "version").alias("last"))
                .collect()
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.table_name: (r.last.version, r.last.path) for r in rows}

    def has(self, name: str) -> bool:
        return name in self._current or name in self.seeds

    def version(self, name: str) -> int:
        return self._current.get(name, (0, ""))[0]

    def read(self, name: str) -> DataFrame:
        return self._rows(self._stored(name))

    @staticmethod
    def _rows(stored: DataFrame) -> DataFrame:
        return stored.where(~F.col(BLANK)).drop(PART, BLANK) if PART in stored.columns else stored

    def _stored(self, name: str) -> DataFrame:
        if name in self._current:
            reader = self.spark.read
            if name in self._schemas:
                reader = reader.schema(self._schemas[name])
            return reader.parquet(self._current[name][1])
        seed = self.seeds.get(name)
        if seed is None:
            raise KeyError(f"no table {name!r} in store {self.root}")
        return seed() if callable(seed) else seed

    def write(self, name: str, df: DataFrame, note: str = "") -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the stored rows."""
        self.write_many({name: df}, note)
        return self.read(name)

    def write_many(self, tables: Mapping[str, DataFrame], note: str = "") -> None:
        """Write new versions of several tables and commit them together.

        The data folders are written first; one append to the commit log then
        makes all of them current at once, so readers never see half of it.
        """
        staged = {}
        for name, df in tables.items():
            version = self.version(name) + 1
            path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
            df.write.mode("errorifexists").parquet(path)
            staged[name] = (version, path, df.schema)
        self._commit({name: (v, p) for name, (v, p, _) in staged.items()}, note)
        for name, (version, path, schema) in staged.items():
            self._current[name] = (version, path)
            self._schemas[name] = schema

    def change_parts(
        self, name: str, part: str, changed: DataFrame, change: Callable[[DataFrame], DataFrame], note: str = ""
    ) -> DataFrame:
        """Apply ``change`` to the parts of a table that rows of ``changed`` fall into.

        ``part`` is a SQL expression naming a row's part.  ``change`` gets the rows of those parts and
        returns what they shall hold, which must stay in them; making the same change twice must be
        the same as making it once.  The first change splits the table and so writes all of it.
        """
        stored = self._stored(name)
        types = {f.name: f.dataType for f in stored.schema.fields}
        if PART not in types:
            split = change(stored).withColumns({PART: part_of(part), BLANK: F.lit(False)})
            path = f"{self.root}/{name}/parts-{uuid.uuid4().hex[:8]}"
            split.hint("rebalance", PART).write.partitionBy(PART).parquet(path)
            version = self.version(name) + 1
            self._commit({name: (version, path)}, note)
            self._current[name] = (version, path)
            fields = [f for f in split.schema.fields if f.name != PART]
            self._schemas[name] = T.StructType([*fields, T.StructField(PART, T.StringType())])
            return self.read(name)
        parts = [r[0] for r in changed.select(part_of(part)).distinct().collect()]
        if not parts:
            return self.read(name)
        rows = change(self._rows(stored.where(F.col(PART).isin(parts)))).withColumns({PART: part_of(part), BLANK: F.lit(False)})
        # Spark overwrites the parts that it writes rows to, so a part left without rows gets a blank one.
        blank = self.spark.createDataFrame([(p, True) for p in parts], f"{PART} string, {BLANK} boolean")
        rows = rows.unionByName(blank, allowMissingColumns=True).select(*(F.col(c).cast(t) for c, t in types.items()))
        writer = rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PART).parquet(self._current[name][1])
        return self.read(name)

    def _commit(self, versions: Mapping[str, tuple[int, str]], note: str) -> None:
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(version).cast("bigint").alias("version"),
                F.lit(path).alias("path"),
                F.lit(note).alias("note"),
                F.localtimestamp().alias("committed_at"),
            )
            for name, (version, path) in versions.items()
        ]
        commit = self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*entries)))
        commit.write.mode("append").parquet(self._log)


# ---------------------------------------------------------------------------
# Sinks


def replace(store: TableStore, name: str, rows: DataFrame, note: str = "") -> DataFrame:
    """The rows become the whole table; an empty input leaves it empty."""
    return store.write(name, rows, note)


def upsert_rows(target: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key has no new row, plus every new row.

    Matched keys take every supplied non-key column of the new row, nulls
    included.  Target columns the new rows lack are kept for unmatched keys and
    null for replaced ones; new columns the target lacks are added.
    """
    kept = target.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def key_counts(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """(distinct keys, most rows sharing one key) in one aggregation."""
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(F.count(F.lit(1)).alias("keys"), F.max("n").alias("most")).first()
    return int(totals["keys"]), int(totals["most"] or 0)


def upsert(
    store: TableStore, name: str, new: DataFrame, keys: Sequence[str], note: str = "", check_unique: bool = True,
    counts: tuple[int, int] | None = None, part: str | None = None,
) -> DataFrame:
    """Insert new keys and overwrite matched ones; raises if ``new`` repeats a key.

    An empty input leaves the table as it is.  ``counts`` may pass the result
    of ``key_counts`` when the caller has it already.  With ``part``, an
    expression on the keys, only the parts that the new keys belong to are written.
    """
    distinct_keys, most = counts if counts is not None else key_counts(new, keys)
    if distinct_keys == 0:
        return store.read(name)
    if check_unique and most > 1:
        raise ValueError(f"upsert into {name!r} has repeated keys {list(keys)}")
    if part is not None:
        return store.change_parts(name, part, new, lambda rows: upsert_rows(rows, new, keys), note)
    return store.write(name, upsert_rows(store.read(name), new, keys), note)


def append(
    store: TableStore, name: str, rows: DataFrame, id_column: str | None = None, note: str = "", part: str | None = None
) -> DataFrame:
    """Add rows; with ``id_column``, rows whose id is already stored are skipped.

    The table is written as a new version, which becomes current only when it is
    whole: a stopped append leaves nothing behind that a retry would take for done.
    With ``part``, an expression on the id column, only the parts of the new ids are written.
    """

    def added(current: DataFrame) -> DataFrame:
        new = rows
        if id_column is not None:
            new = new.join(current.select(id_column).distinct(), id_column, "left_anti")
        return current.unionByName(new.select(*[F.col(c).cast(current.schema[c].dataType) for c in current.columns]))

    if part is not None:
        if id_column is None:
            raise ValueError("an append to parts needs an id column, or a retry would add its rows again")
        return store.change_parts(name, part, rows, added, note)
    return store.write(name, added(store.read(name)), note)


def keep_unless(delete: Column) -> Column:
    """Keep a row unless the delete predicate is true; a null predicate keeps it."""
    return ~F.coalesce(delete, F.lit(False))


def delete_where(
    store: TableStore, name: str, delete: Column, note: str = "", part: str | None = None
) -> tuple[int, int, DataFrame]:
    """Remove rows whose predicate is true; returns (rows before, rows after, table).

    The table is left as it is when nothing would be deleted.  With ``part``, only the parts that lose rows are written.
    """
    current, keep = store.read(name), keep_unless(delete)
    totals = current.agg(F.count(F.lit(1)).alias("before"), F.count_if(keep).alias("after")).first()
    if totals.after == totals.before:
        return totals.before, totals.after, current
    if part is not None:
        table = store.change_parts(name, part, current.filter(~keep), lambda rows: rows.filter(keep), note)
    else:
        table = store.write(name, current.filter(keep), note)
    return totals.before, totals.after, table
