"""Keeping the newest version and version count of every key while versions stream in.

The stream is aggregated by key with the same struct ``max`` the batch job
uses, so the result does not depend on batch order or size.  Structured
Streaming keeps the per-key state in its state store and the offsets in the
checkpoint folder; each micro-batch's changed keys (``update`` mode) are
upserted into a versioned table.  Re-running a batch after a restart upserts
the same rows again, so the table ends the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import recency
from ..session import workspace
from ..sources.schemas import PROJECT_VERSIONS
from ..sources.store import TableStore, upsert_rows
from ..sources.tables import stream_table

LATEST = "_latest"


def latest_versions_aggregate(
    stream: DataFrame, keys: Sequence[str], count_as: str = "versions",
    updated: str = "updateddate", created: str = "createddate",
) -> DataFrame:
    """Streaming aggregate: per key the newest version (as a struct) and the rows seen."""
    others = [c for c in stream.columns if c not in keys]
    newest = F.max(F.struct(recency(F.col(updated), F.col(created)).alias("_recency"), *others)).alias(LATEST)
    return stream.groupBy(*keys).agg(newest, F.count(F.lit(1)).alias(count_as))


def flatten(aggregated: DataFrame, keys: Sequence[str], columns: Sequence[str], count_as: str) -> DataFrame:
    """Key, the newest version's columns in source order, and the count."""
    cols = [F.col(c) if c in keys else F.col(f"{LATEST}.{c}").alias(c) for c in columns]
    return aggregated.select(*cols, F.col(count_as))


def run_latest_versions(
    spark: SparkSession,
    source: DataFrame,
    keys: Sequence[str],
    store: TableStore,
    table: str,
    checkpoint: str,
    count_as: str = "versions",
) -> DataFrame:
    """Drain the stream ``source`` into ``table`` of ``store`` and return the table.

    Stopping and calling again with the same ``checkpoint`` resumes where the
    last committed batch ended.
    """
    columns = source.columns
    aggregated = latest_versions_aggregate(source, keys, count_as)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        changed = flatten(batch, keys, columns, count_as).persist()  # an upsert reads it twice
        rows = upsert_rows(store.read(table), changed, keys) if store.has(table) else changed
        store.write(table, rows, note=f"batch {batch_id}")
        changed.unpersist()

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(table)


def stream_latest_project_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest version and version count of every project, with project_versions read as a stream."""
    folder = workspace(spark, "stream_latest_versions")
    store = TableStore(spark, folder)
    return run_latest_versions(
        spark, stream_table(spark, f"{root}/project_versions.parquet", PROJECT_VERSIONS), ["projectid"], store, "latest_project_versions",
        f"{folder}/_stream_checkpoint",
    )
