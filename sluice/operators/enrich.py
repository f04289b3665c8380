"""Enrichment joins: lookups, the newest related row, chains of them, and parent probes.

Related tables are reduced to the keys being enriched before their newest row
is chosen, so a run shuffles only the history of the records it stages.  All
joins are left equi-joins; adaptive execution turns them into broadcast joins
when the runtime size of a side is small and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .versions import LATEST, latest_per_key, sifted, version_time

#: Leading columns that tell rows without a join key apart: their own key and their times.
SPREAD_BY = 4


def prefixed(rows: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Select columns of a related table renamed ``<table>_<column>``."""
    return rows.select(*[F.col(c).alias(f"{table}_{c}") for c in columns])


def left_join(rows: DataFrame, side: DataFrame, on: str, side_on: str) -> DataFrame:
    """Left join in which rows without a key, which match nothing, are spread over the tasks instead of meeting in one."""
    spread = F.when(rows[on].isNull(), F.xxhash64(*(rows[c] for c in rows.columns[:SPREAD_BY]))).otherwise(0)
    return rows.join(side, (F.struct(rows[on], spread) == F.struct(side[side_on], F.lit(0).cast("bigint"))) & (rows[on] == side[side_on]), "left")


def join_lookup(rows: DataFrame, lookup: DataFrame, on: str, lookup_on: str) -> DataFrame:
    """Left join to a lookup that is not deduplicated: a repeated lookup key repeats the row."""
    return rows.join(lookup, rows[on] == lookup[lookup_on], "left")


def restrict_to(rows: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Rows whose ``column`` value occurs in ``keys``; nulls match nothing."""
    wanted = keys.select(F.col(key_column).alias(column)).filter(F.col(column).isNotNull())
    return rows.join(wanted, column, "left_semi")


def latest_related(
    related: DataFrame, fk: str, table: str, columns: Sequence[str], restrict: DataFrame | None = None,
    restrict_column: str | None = None,
) -> DataFrame:
    """Newest row of ``related`` per foreign key over all time, with prefixed columns.

    Returns ``<table>_<fk>`` plus the prefixed ``columns``; with ``restrict``,
    hardly any foreign keys but those present there are considered, and only their rows are shuffled.
    """
    picked = related.filter(F.col(fk).isNotNull()).select(fk, *[c for c in columns if c != fk], "createddate",
                                                          "updateddate")
    if restrict is None:
        newest = latest_per_key(picked, [fk])
    else:
        # One aggregation reads ``restrict`` once, so plans stay linear along a chain.
        near = sifted(picked, [F.col(fk)], restrict, [F.col(restrict_column or fk)])
        others = [c for c in picked.columns if c != fk]
        newest = near.groupBy(fk).agg(F.max(F.struct(version_time().alias("_time"), *others)).alias(LATEST)).select(fk, f"{LATEST}.*")
    return prefixed(newest, table, [fk] + [c for c in columns if c != fk])


def join_latest_child(
    parents: DataFrame, parent_key: str, child: DataFrame, fk: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Left join each parent to the newest child naming it; a miss gives nulls."""
    newest = latest_related(child, fk, table, columns, restrict=parents, restrict_column=parent_key)
    return parents.join(newest, parents[parent_key] == newest[f"{table}_{fk}"], "left")


@dataclass(frozen=True)
class Hop:
    """One step of a chain: from ``via`` (a column already on the row) to ``table``.

    ``latest`` picks the newest row of ``table`` per ``key`` (versioned tables);
    otherwise every row with the key matches (lookups).
    """

    table: str
    rows: DataFrame
    via: str
    key: str
    columns: Sequence[str]
    latest: bool = True


def _as_is(rows: DataFrame) -> DataFrame:
    return rows


def join_latest_chain(rows: DataFrame, hops: Sequence[Hop], keep: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Fold newest-row and lookup joins along a chain; a miss nulls every later hop.

    Each hop's table is first reduced to the keys the chain can reach: the
    first hop's to the values on ``rows``, each later hop's to the values of
    the previous hop's table.  The reductions depend only on those small side
    tables, never on the joined rows, so the plan stays linear in the hops.
    A side table feeds both its join and the next hop's reduction; ``keep``
    (for example a persist) lets a job compute it once.
    """
    reach = rows.select(F.col(hops[0].via).alias("_reached")) if hops else None
    sides = []
    for hop in hops:
        if hop.latest:
            side = latest_related(hop.rows, hop.key, hop.table, hop.columns, restrict=reach,
                                  restrict_column="_reached")
        else:
            side = prefixed(restrict_to(hop.rows, hop.key, reach, "_reached"), hop.table,
                            [hop.key] + [c for c in hop.columns if c != hop.key])
        side = keep(side)
        sides.append((hop, side))
        nxt = hops[len(sides)] if len(sides) < len(hops) else None
        if nxt is not None:
            reach = side.select(F.col(nxt.via).alias("_reached"))
    for hop, side in sides:
        rows = left_join(rows, side, hop.via, f"{hop.table}_{hop.key}")
    return rows


def join_known_at(
    rows: DataFrame, key: str, time: str, related: DataFrame, related_key: str, related_time: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``known``: a struct of ``related_time`` and ``columns`` from the newest related row of each row's own time.

    That is the related row with the greatest struct among those not later than the row; related rows
    without a time are known from the start and are the oldest.  Null when none was known.

    No pair of a row and a related row is ever formed: both lie in one order of time, and a running maximum
    goes over it day by day.  What earlier days knew is carried over, so a key's history is shared by many tasks.
    """
    known = F.struct(F.col(related_time), *(F.col(c) for c in columns if c != related_time))
    day = F.coalesce(F.to_date("_at"), F.lit("0001-01-01").cast("date")).alias("_day")
    news = related.where(F.col(related_key).isNotNull()).select(F.col(related_key).alias("_key"), F.col(related_time).alias("_at"), known.alias("_known"))
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = news.withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType)).unionByName(asked, allowMissingColumns=True).withColumn("_day", day)
    days = both.groupBy("_key", "_day").agg(F.max("_known").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col("_key").alias("_of"), F.col("_day").alias("_on"), F.max("_last").over(earlier).alias("_before"))
    # Related rows come first among those of one time.
    today = Window.partitionBy("_key", "_day").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_today", F.max("_known").over(today)).where("_row is not null")
    joined = found.join(carried, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_day") == F.col("_on")), "left")
    return joined.select("_row.*", F.coalesce("_today", "_before").alias("known"))


def probe_parent(children: DataFrame, fk: str, parents: DataFrame, parent_key: str, alias: str) -> DataFrame:
    """Add ``alias``: the foreign key when some parent row carries it, else null."""
    named = sifted(parents.select(parent_key), [F.col(parent_key)], children, [F.col(fk)])
    # distinct: a parent stored in many versions must not repeat the child row
    found = named.distinct().select(F.col(parent_key).alias(alias))
    return children.join(found, children[fk] == found[alias], "left")


def repeated_lookup_keys(lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key_value, rows) for every lookup key stored on more than one row."""
    parts = [
        rows.groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "rows")
        for table, (rows, key) in lookups.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
