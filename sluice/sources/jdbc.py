"""Staging tables in a relational database, read in parallel over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` key ranges, one query per range.

    The key bounds come from one small ``min``/``max`` query, so the ranges
    cover every row; rows outside them cannot exist.
    """
    props = {"fetchsize": str(fetch_size), **dict(properties or {})}
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **props)
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of any SQL query run inside the database."""
    return spark.read.format("jdbc").options(url=url, query=query, **dict(properties or {})).load()


def write_table(rows: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 5_000,
                properties: Mapping[str, str] | None = None) -> None:
    """Write rows to a database table; ``mode='overwrite'`` truncates instead of dropping it."""
    writer = rows.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size),
                                               **dict(properties or {}))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.mode(mode).save()


def lower_case_columns(rows: DataFrame) -> DataFrame:
    """Databases often return upper-case names; staging binds columns by lower-case name."""
    return rows.select(*[F.col(f"`{c}`").alias(c.lower()) for c in rows.columns])
