"""Reading the warehouse: one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import DECLARED


class Warehouse:
    """Parquet tables ``<root>/<name>.parquet``, read with their declared schemas.

    Reads are lazy, so filters and column selections of later steps reach the
    Parquet scan (``PushedFilters`` and a pruned ``ReadSchema``).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in DECLARED:
            reader = reader.schema(DECLARED[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def stream_table(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int = 1000) -> DataFrame:
    """The Parquet table at ``path`` as a stream: a folder of part files, or a single file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if place.getFileSystem(conf).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    # A stream reads folders only: take the one that holds the file, and no other file in it.
    return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())


def read_source_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a query on the catalog (Hive-style warehouse tables) and return its rows lazily."""
    return spark.sql(query)
