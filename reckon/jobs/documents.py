"""Jobs on nested location documents: flattening and type-aware null checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.jobs import read_table
from reckon.operators import checks, evidence, nested
from reckon.session import run_folder

TABLE = "location_nested"


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested location documents with each top-level struct replaced by parent_field columns."""
    return nested.flatten_struct(read_table(spark, tables_dir, TABLE))


def flatten_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested location documents with one row per alias (empty or NULL alias lists keep a row)."""
    return nested.flatten_array(read_table(spark, tables_dir, TABLE), "aliases")


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested location documents flattened completely, structs to columns and arrays to rows."""
    return nested.flatten_nested(read_table(spark, tables_dir, TABLE))


def null_check_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null checks on integer, struct, array and nested columns alike."""
    return checks.null_value_check(
        read_table(spark, tables_dir, TABLE), "zipcode,geo,places,aliases,stats", TABLE
    )


def nested_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its places the warehouse table lacks; these are written as a dataset."""
    documents = read_table(spark, tables_dir, TABLE)
    missing = evidence.missing_references(
        documents, "doc_id", "places", "recordnumber", read_table(spark, tables_dir, "location_target")
    )
    path = run_folder(spark, "missing-places")
    missing.write.parquet(path)
    lost = spark.read.parquet(path).groupBy("doc_id").agg(F.count("*").alias("missing_count"))
    places = documents.select("doc_id", F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("place_count"))
    return places.join(lost, "doc_id", "left").select(
        "doc_id", "place_count", F.coalesce("missing_count", F.lit(0)).alias("missing_count"),
        F.when(F.col("missing_count") > 0, "fail").otherwise("pass").alias("status"),
    )


# DuckDB statements of what the jobs above return, over the table as a view.
FLATTEN_STRUCT_SQL = """
SELECT doc_id, zipcode, places, aliases, geo.lat AS geo_lat, geo.long AS geo_long,
       stats.taxreturnsfiled AS stats_taxreturnsfiled,
       stats.estimatedpopulation AS stats_estimatedpopulation, stats.origin AS stats_origin
FROM location_nested
"""

FLATTEN_ARRAY_SQL = """
SELECT doc_id, zipcode, geo, places,
       unnest(CASE WHEN aliases IS NULL OR len(aliases) = 0 THEN [NULL::VARCHAR] ELSE aliases END) AS aliases,
       stats
FROM location_nested
"""

FLATTEN_NESTED_SQL = """
WITH a AS (
  SELECT *, unnest(CASE WHEN places IS NULL OR len(places) = 0 THEN [NULL] ELSE places END) AS p
  FROM location_nested),
b AS (
  SELECT *, unnest(CASE WHEN aliases IS NULL OR len(aliases) = 0 THEN [NULL::VARCHAR] ELSE aliases END) AS al
  FROM a)
SELECT doc_id, zipcode, al AS aliases, geo.lat AS geo_lat, geo.long AS geo_long,
       p.recordnumber AS places_recordnumber, p.city AS places_city,
       p.locationtype AS places_locationtype, p.decommisioned AS places_decommisioned,
       stats.taxreturnsfiled AS stats_taxreturnsfiled,
       stats.estimatedpopulation AS stats_estimatedpopulation,
       stats.origin.system AS stats_origin_system, stats.origin.version AS stats_origin_version
FROM b
"""

NULL_CHECK_TYPED_SQL = """
WITH c AS (SELECT count(*)::BIGINT AS n,
  count(*) FILTER (WHERE zipcode IS NULL)::BIGINT AS zipcode,
  count(*) FILTER (WHERE geo IS NULL)::BIGINT AS geo,
  count(*) FILTER (WHERE places IS NULL)::BIGINT AS places,
  count(*) FILTER (WHERE aliases IS NULL)::BIGINT AS aliases,
  count(*) FILTER (WHERE stats IS NULL)::BIGINT AS stats
  FROM location_nested),
u AS (SELECT 'zipcode' AS col, n, zipcode AS f FROM c UNION ALL SELECT 'geo', n, geo FROM c
      UNION ALL SELECT 'places', n, places FROM c UNION ALL SELECT 'aliases', n, aliases FROM c
      UNION ALL SELECT 'stats', n, stats FROM c)
SELECT 'null_value_check' AS check_type, NULL::VARCHAR AS source_name, 'location_nested' AS target_name,
       NULL::BIGINT AS source_rows, n AS target_rows, f AS failed_count, col AS column_name,
       CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM u
"""

NESTED_REFERENCE_CHECK_SQL = """
WITH p AS (SELECT doc_id, unnest(places).recordnumber AS r FROM location_nested),
m AS (SELECT doc_id, count(*) AS n FROM p
      WHERE NOT EXISTS (SELECT 1 FROM location_target t WHERE t.recordnumber = p.r) GROUP BY doc_id)
SELECT d.doc_id, coalesce(len(d.places), 0)::BIGINT AS place_count, coalesce(m.n, 0)::BIGINT AS missing_count,
       CASE WHEN m.n > 0 THEN 'fail' ELSE 'pass' END AS status
FROM location_nested d LEFT JOIN m ON m.doc_id = d.doc_id
"""
