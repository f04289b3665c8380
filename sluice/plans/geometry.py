"""Geometry jobs over the project history's hex geometry columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import clean_hex, decode_geometry, hex_wkb_to_wkt, normalize_point
from ..sources.tables import Warehouse
from .entities import PROJECT
from .staging import geometry_status_counts


def geometry_values(rows: DataFrame, columns) -> DataFrame:
    """Distinct non-null values found in any of the columns, as ``raw``."""
    stacked = rows.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("raw"))
    return stacked.filter(F.col("raw").isNotNull()).distinct()


def normalized_points(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct geometry value of the four project columns with its EWKB point, or null."""
    values = geometry_values(Warehouse(spark, root).project_versions, PROJECT.geometry)
    return values.select("raw", normalize_point(F.col("raw")).alias("point"))


def cleaned_polygon_hex(spark: SparkSession, root: str) -> DataFrame:
    """Distinct polygon texts lower-cased, without '0x' and without a leading SRID 4326 prefix."""
    values = geometry_values(Warehouse(spark, root).project_versions, ["polygon"])
    return values.select("raw", clean_hex(F.col("raw")).alias("clean"))


def polygon_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Distinct polygon texts rendered as WKT; blank or malformed values give null."""
    values = geometry_values(Warehouse(spark, root).project_versions, ["polygon"])
    return values.select("raw", hex_wkb_to_wkt(F.col("raw")).alias("wkt"))


def decoded_geometries(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored geometry text with its type, SRID and WKT, malformed ones marked.

    ``decode_geometry_strict`` gives the same shapes and stops at the first malformed value instead.
    """
    values = geometry_values(Warehouse(spark, root).project_versions, ["location", "startlocation", "endlocation", "polygon"])
    decoded = values.select("raw", decode_geometry(F.col("raw")).alias("g"))
    return decoded.select("raw", "g.geometry_type", "g.srid", "g.wkt", F.col("g.error").isNotNull().alias("malformed"))


def geometry_conversion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per geometry column over every project version: converted, rejected and empty values."""
    rows = Warehouse(spark, root).project_versions
    return geometry_status_counts(rows, {c: c for c in PROJECT.geometry})


NORMALIZED_POINTS_SQL = r"""
WITH v AS (
  SELECT DISTINCT raw FROM (
    SELECT location AS raw FROM project_versions UNION ALL SELECT startlocation FROM project_versions
    UNION ALL SELECT endlocation FROM project_versions UNION ALL SELECT polygon FROM project_versions)
  WHERE raw IS NOT NULL),
h AS (SELECT raw, regexp_replace(lower(regexp_replace(raw,
        '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')), '^0x', '') AS h FROM v)
SELECT raw, CASE WHEN regexp_full_match(h, '[0-9a-f]{44}')
  THEN '0101000020e6100000' || substr(h, 29, 16) || substr(h, 13, 16) END AS point
FROM h
"""

CLEANED_POLYGON_HEX_SQL = r"""
SELECT raw, regexp_replace(replace(lower(raw), '0x', ''), '^e6100000', '') AS clean
FROM (SELECT DISTINCT polygon AS raw FROM project_versions WHERE polygon IS NOT NULL)
"""

GEOMETRY_COUNTS_SQL = r"""
WITH s AS (
  SELECT 'location' AS column_name, location AS raw FROM project_versions
  UNION ALL SELECT 'startlocation', startlocation FROM project_versions
  UNION ALL SELECT 'endlocation', endlocation FROM project_versions
  UNION ALL SELECT 'polygon', polygon FROM project_versions),
t AS (SELECT column_name, raw,
        regexp_replace(raw, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g') AS t FROM s),
k AS (SELECT column_name,
        CASE WHEN raw IS NULL OR t = '' THEN 'empty'
             WHEN regexp_full_match(regexp_replace(lower(t), '^0x', ''), '[0-9a-f]{44}') THEN 'converted'
             ELSE 'rejected' END AS kind FROM t)
SELECT column_name,
  CAST(count(*) FILTER (WHERE kind = 'converted') AS BIGINT) AS converted,
  CAST(count(*) FILTER (WHERE kind = 'rejected') AS BIGINT) AS rejected,
  CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty
FROM k GROUP BY column_name
"""
