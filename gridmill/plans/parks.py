"""Park registers: harmonise a nested and a flat register into one park table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.scalars import array_item, concat_fields
from gridmill.operators.nearest import nearest_sites
from gridmill.operators.relational import filter_like
from gridmill.operators.setops import harmonize_sources, partition_sizes
from gridmill.sources import schemas
from gridmill.sources.files import read_csv_multiline, read_json_multiline
from gridmill.sources.tables import read_table


# A plain decimal number; texts such as NaN or 1.5d are none.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def nested_mapping(city: str = "Durham") -> dict[str, F.Column]:
    """Shared park columns as expressions over the nested register."""
    return {
        "park_id": concat_fields(F.col("datasetid"), "_", F.col("fields.objectid").cast("string"), f"_{city}"),
        "park_name": F.col("fields.park_name"),
        "city": F.lit(city),
        "address": F.col("fields.address"),
        "has_playground": F.col("fields.playground"),
        "zipcode": F.col("fields.zip"),
        "land_in_acres": F.col("fields.acres").cast("double"),
        "geoX": array_item(F.col("geometry.coordinates"), 0).cast("double"),
        "geoY": array_item(F.col("geometry.coordinates"), 1).cast("double"),
    }


def flat_mapping(city: str = "Philadelphia", prefix: str = "phil_") -> dict[str, F.Column]:
    """Shared park columns as expressions over the flat register (it has no coordinates)."""
    return {
        "park_id": concat_fields(prefix, F.col("objectid")),
        "park_name": F.col("asset_name"),
        "city": F.lit(city),
        "address": F.col("address"),
        "has_playground": F.lit("UNKNOWN"),
        "zipcode": F.col("zipcode"),
        "land_in_acres": F.when(F.col("acreage").rlike(NUMBER), F.col("acreage").try_cast("double")),
    }


def harmonize_parks(nested: DataFrame, flat: DataFrame) -> DataFrame:
    """Both registers in the nine-column park schema, unioned by name; every row kept.

    Only flat-register rows whose land use mentions 'park' (any case) are parks.
    """
    parks_only = filter_like(flat, "use_", "%park%", ignore_case=True)
    return harmonize_sources([(nested, nested_mapping()), (parks_only, flat_mapping())], schemas.PARK)


def nearest_playgrounds(nested: DataFrame) -> DataFrame:
    """For each park of the nested register not known to have a playground, the nearest park with one, and the metres to it.

    Parks without valid coordinates are kept, with nulls, and are never the nearest.
    Equal distances go to the smaller ``recordid``.
    """
    lon, lat = (array_item("geometry.coordinates", i) for i in (0, 1))
    located = F.coalesce(lon.between(-180, 180) & lat.between(-90, 90), F.lit(False))
    parks = nested.select("recordid", "fields.park_name", F.coalesce(F.col("fields.playground") == "Yes", F.lit(False)).alias("playground"),
                          F.when(located, lon).alias("lon"), F.when(located, lat).alias("lat"))
    on_map, without = parks.filter("lon IS NOT NULL"), parks.filter("NOT playground")
    nearest = nearest_sites(on_map.filter("NOT playground"), on_map.filter("playground").withColumnRenamed("recordid", "id"))
    return (without.filter("lon IS NOT NULL").join(nearest, ["lon", "lat"], "left")
            .select("recordid", "park_name", F.col("site").alias("nearest_recordid"), F.col("distance").alias("distance_m"))
            .unionByName(without.filter("lon IS NULL").select("recordid", "park_name"), allowMissingColumns=True))


def read_park_registers(spark: SparkSession, nested_path: str, flat_path: str) -> tuple[DataFrame, DataFrame]:
    """The nested register as multi-line JSON arrays and the flat one as multi-line header CSV (all text)."""
    return (read_json_multiline(spark, nested_path, schemas.PARKS_NESTED),
            read_csv_multiline(spark, flat_path))


def park_partition_report(parks: DataFrame, partitions: int = 5) -> DataFrame:
    """Rows per partition after a round-robin spread over ``partitions``."""
    return partition_sizes(parks, partitions)


def park_acreage_by_city(parks: DataFrame) -> DataFrame:
    """Per city: parks, parks with a known area, and their total area."""
    return parks.groupBy("city").agg(
        F.count(F.lit(1)).alias("parks"),
        F.count("land_in_acres").alias("with_area"),
        F.sum("land_in_acres").alias("total_acres"))


def park_harmonize_files(spark: SparkSession, nested_path: str, flat_path: str) -> DataFrame:
    """One park table from a nested register (JSON arrays) and a flat one (header CSV)."""
    return harmonize_parks(*read_park_registers(spark, nested_path, flat_path))


def park_acreage_by_city_files(spark: SparkSession, nested_path: str, flat_path: str) -> DataFrame:
    """Parks and their total area per city, from the two register files."""
    return park_acreage_by_city(park_harmonize_files(spark, nested_path, flat_path))


def nearest_playgrounds_query(spark: SparkSession, root: str) -> DataFrame:
    return nearest_playgrounds(read_table(spark, root, "parks_nested"))


NEAREST_PLAYGROUNDS_SQL = """
WITH p AS (
  SELECT recordid, fields.park_name AS park_name, coalesce(fields.playground = 'Yes', false) AS playground,
         CASE WHEN geometry.coordinates[1] BETWEEN -180 AND 180 AND geometry.coordinates[2] BETWEEN -90 AND 90
              THEN radians(geometry.coordinates[1]) END AS lon, radians(geometry.coordinates[2]) AS lat
  FROM parks_nested),
places AS (SELECT DISTINCT lon, lat FROM p WHERE NOT playground AND lon IS NOT NULL),
pairs AS (
  SELECT a.lon, a.lat, b.recordid, 2 * 6371000 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
         + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance
  FROM places a, p b WHERE b.playground AND b.lon IS NOT NULL),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY distance, recordid) = 1)
SELECT p.recordid, park_name, n.recordid AS nearest_recordid, distance AS distance_m
FROM p LEFT JOIN nearest n ON p.lon = n.lon AND p.lat = n.lat WHERE NOT playground
"""
