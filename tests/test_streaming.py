"""Streaming newest versions: batch splits, order and restarts do not change the result."""

from datetime import datetime, timedelta

from sluice.operators.versions import latest_per_key
from sluice.sources.store import TableStore
from sluice.sources.tables import stream_table
from sluice.streaming.latest_versions import run_latest_versions

SCHEMA = "k long, createddate timestamp_ntz, updateddate timestamp_ntz, label string"


def versions():
    base = datetime(2026, 1, 1)
    out = []
    for k in range(12):
        for v in range(1 + k % 4):
            updated = None if (k + v) % 3 == 0 else base + timedelta(days=v * 3 + k % 2)
            out.append((k, base + timedelta(days=k), updated, f"{k}-{v}"))
    out.append((0, None, None, "no times"))  # a version lacking both times
    out.append(out[3])  # an exact repeat
    return out


def write_parts(spark, folder, parts):
    for i, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part*")


def test_stream_matches_batch_and_survives_restart(spark, tmp_path):
    rows = versions()
    batch = latest_per_key(spark.createDataFrame(rows, SCHEMA), ["k"], count_as="versions")
    expected = sorted(map(tuple, batch.collect()))

    src = str(tmp_path / "src")
    reversed_rows = list(reversed(rows))
    parts = [reversed_rows[i::3] for i in range(3)]
    write_parts(spark, src, parts[:2])
    store = TableStore(spark, str(tmp_path / "sink"))
    checkpoint = str(tmp_path / "checkpoint")
    run_latest_versions(spark, stream(spark, src), ["k"], store, "latest", checkpoint)
    # more versions arrive; the restarted query resumes from its checkpoint
    spark.createDataFrame(parts[2], SCHEMA).coalesce(1).write.parquet(f"{src}/part2")
    resumed = TableStore(spark, store.root)
    out = run_latest_versions(spark, stream(spark, src), ["k"], resumed, "latest", checkpoint)
    assert sorted(map(tuple, out.collect())) == expected


def test_table_is_streamed_from_a_file_or_a_folder(spark, tmp_path):
    rows = versions()
    frame = spark.createDataFrame(rows, SCHEMA)
    frame.repartition(3).write.parquet(str(tmp_path / "many.parquet"))
    frame.coalesce(1).write.parquet(str(tmp_path / "one"))
    (part,) = (tmp_path / "one").glob("part-*")
    single = tmp_path / "single"
    single.mkdir()
    part.rename(single / "t.parquet")
    (single / "t_old.parquet").write_bytes((single / "t.parquet").read_bytes())
    expected = sorted(map(tuple, latest_per_key(frame, ["k"], count_as="versions").collect()))
    for name, path in (("many", tmp_path / "many.parquet"), ("file", single / "t.parquet")):
        store = TableStore(spark, str(tmp_path / f"store-{name}"))
        source = stream_table(spark, str(path), SCHEMA)
        out = run_latest_versions(spark, source, ["k"], store, "latest", str(tmp_path / f"checkpoint-{name}"))
        assert sorted(map(tuple, out.collect())) == expected
