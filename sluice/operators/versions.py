"""Versioned sources: the newest version of each key and how many versions it has.

A source keeps every saved version of a record.  The newest is the one with
the latest update time, or creation time when the update time is null;
versions lacking both are the oldest.

The newest time and the count come first, from the key and the two times
alone: a hash aggregate that Spark combines before the shuffle, so a key that
holds a third of all rows arrives as one row per input partition.  The full row
is then fetched by key and time, which spreads such a key over its many times.
Only rows tied on the newest time meet in the last step, where the remaining
columns decide, so the choice never depends on partitioning.

Where full rows are wide, only the histories of wanted keys are shuffled, whatever the size of the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.windows import recency

RECENCY = "_recency"
LATEST = "_latest"
COUNT = "_count"
#: Stands for the time of versions that lack both times: older than any other.
NEVER = "0001-01-01 00:00:00"
#: Bits of the map by which ``sifted`` passes over rows; 64 of them make one broadcast row.
MAP_BITS = 26


def sifted(rows: DataFrame, columns: Sequence[Column], wanted: DataFrame, wanted_columns: Sequence[Column]) -> DataFrame:
    """Rows whose ``columns`` may occur in ``wanted``: all that do, and a few that share a bit with one that does.

    For joins that keep few of many wide rows: only what is left needs to be shuffled.  The wanted values are
    hashed into a map of bits, which is broadcast and has a fixed greatest size however many they are.
    """
    types = [f.dataType for f in rows.select(*columns).schema]
    place = F.shiftrightunsigned(F.xxhash64(*(c.try_cast(t) for c, t in zip(wanted_columns, types))), 64 - MAP_BITS)
    marks = wanted.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_place & 63 AS int)))").alias("_bits")
    )
    asked = rows.withColumn("_at", F.shiftrightunsigned(F.xxhash64(*columns), 64 - MAP_BITS))
    met = (F.shiftright("_at", 6) == F.col("_word")) & F.expr("(_bits & shiftleft(1L, cast(_at & 63 AS int))) <> 0")
    return asked.join(F.broadcast(marks), met, "left_semi").drop("_at")


def version_time(updated: str = "updateddate", created: str = "createddate") -> Column:
    """The time that orders versions, never null."""
    return F.coalesce(recency(F.col(updated), F.col(created)), F.lit(NEVER).cast("timestamp_ntz"))


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    updated: str = "updateddate",
    created: str = "createddate",
    count_as: str | None = None,
    among: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """One row per key: the newest version, columns unchanged and in source order.

    With ``count_as``, a column of that name counts every row of the key,
    exact repeats included.  With ``among``, only the keys present there are kept,
    null parts matching null.  With ``wide``, histories of other keys and rows that are not the newest are
    sifted out before anything is shuffled, and full rows are shuffled once, which pays when they hold much
    more than keys and times.
    """
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys]
    time = version_time(updated, created)
    timed = history = rows.withColumn(RECENCY, time)
    if among is not None:
        wanted = among.select(*(F.col(k).alias(f"_wanted_{k}") for k in keys))
        if wide:
            history = sifted(timed, [F.col(k) for k in keys], wanted, [F.col(f"_wanted_{k}") for k in keys])
    # Time and count are read by both uses of the newest times, so that they have one plan, which Spark then runs once.
    every = history.groupBy(*keys).agg(F.max(RECENCY).alias(RECENCY), F.count(F.lit(1)).alias(COUNT)).where(F.col(RECENCY).isNotNull() & (F.col(COUNT) > 0))
    newest = every
    if among is not None:
        newest = every.join(wanted, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys], "left_semi")
    if wide:
        at = [F.col(c) for c in (*keys, RECENCY)]
        found = sifted(timed, at, every, at)
        # Older rows that slipped through lose to the newest; keys that slipped through have no count.
        found = found.select(*keys, F.struct(RECENCY, *others).alias(LATEST)).unionByName(newest.select(*keys, COUNT), allowMissingColumns=True)
    else:
        newest = newest.select(*(F.col(k).alias(f"_of_{k}") for k in keys), F.col(RECENCY).alias("_newest"), COUNT)
        same = F.col(RECENCY) == F.col("_newest")
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
        found = timed.join(newest, same).select(*keys, F.struct(*others).alias(LATEST), COUNT)
    out = found.groupBy(*keys).agg(F.max(LATEST).alias(LATEST), F.max(COUNT).alias(COUNT)).where(F.col(COUNT).isNotNull())
    cols = [F.col(c) if c in keys else F.col(f"{LATEST}.{c}").alias(c) for c in rows.columns]
    if count_as:
        cols.append(F.col(COUNT).alias(count_as))
    return out.select(*cols)


def version_counts(rows: DataFrame, keys: Sequence[str], count_as: str = "versions") -> DataFrame:
    """Rows per key over the whole history, with partial aggregation before the shuffle."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))


def duplicated_count(versions_col: str = "versions") -> F.Column:
    """The version count when above 1, else 0; it is never 1."""
    v = F.col(versions_col)
    return F.when(v > 1, v).otherwise(F.lit(0)).cast("bigint")
