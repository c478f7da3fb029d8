"""Jobs over house listings: typing, date validation and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.functions.scalars import day_year_label, parse_date
from gridmill.operators.mapping import conform_records
from gridmill.operators.relational import preview_rows
from gridmill.sources import schemas
from gridmill.sources.files import read_csv_inferred, read_csv_schema
from gridmill.sources.sinks import write_table
from gridmill.sources.tables import read_table
from gridmill.session import work_path

DATE_FORMAT = "yyyy-MM-dd"


def listing_report(listings: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Listings conformed to the listing record type plus ``formatedDate`` = ``<day>_<year>``.

    A vacancy date that is not a valid date in ``date_format`` becomes null.
    """
    typed = conform_records(listings, schemas.LISTING, date_format)
    return typed.withColumn("formatedDate", day_year_label("vacant_by"))


def listing_report_from_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read ``sep``-separated header CSV and run :func:`listing_report`.

    Number types are inferred.  Addresses and vacancy dates stay text whatever
    they look like, so an address ``0012`` keeps its zeros and only dates in the
    report's own format count.
    """
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name.lower() in ("address", "vacant_by") else f.dataType)
                           for f in read_csv_inferred(spark, path, sep=sep).schema])
    return listing_report(read_csv_schema(spark, path, schema, sep=sep, escape='"'))


def listing_report_files(spark: SparkSession, path: str) -> DataFrame:
    """The listing report from semicolon-separated header CSV."""
    return listing_report_from_csv(spark, path)


def tag_listing_dates(houses: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Listings with the parsed date ``vacant_date`` and ``reason`` (null when the date is valid)."""
    parsed = parse_date("vacant_by", date_format)
    reason = (F.when(F.col("vacant_by").isNull() | (F.trim(F.col("vacant_by")) == ""), F.lit("missing"))
              .when(parsed.isNull(), F.lit("unparsable")))
    return houses.select("*", parsed.alias("vacant_date"), reason.alias("reason"))


def quarantine_listings(houses: DataFrame, quarantine_path: str,
                        date_format: str = DATE_FORMAT) -> tuple[DataFrame, DataFrame]:
    """Write listings whose vacancy date is missing or unreadable to ``quarantine_path``.

    Returns (valid listings typed with a date column, quarantined rows read back).
    """
    tagged = tag_listing_dates(houses, date_format)
    write_table(tagged.filter(F.col("reason").isNotNull()).select("id", "vacant_by", "reason"), quarantine_path)
    valid = (tagged.filter(F.col("reason").isNull())
             .select("id", "address", "sqft", "price", F.col("vacant_date").alias("vacant_by")))
    return valid, houses.sparkSession.read.parquet(quarantine_path)


def preview_listings(houses: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """The first ``n`` listings by id with text cut to ``width`` characters, as rows."""
    return preview_rows(houses.select("id", "address", "sqft", "price", "vacant_by"), n, width, order_by=["id"])


def listing_date_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    _, rejected = quarantine_listings(read_table(spark, root, "houses"), work_path(spark, "quarantine", "houses"))
    return rejected


def preview_listings_query(spark: SparkSession, root: str) -> DataFrame:
    return preview_listings(read_table(spark, root, "houses"))


LISTING_DATE_QUARANTINE_SQL = """
SELECT id, vacant_by,
       CASE WHEN vacant_by IS NULL OR trim(vacant_by) = '' THEN 'missing' ELSE 'unparsable' END AS reason
FROM houses
WHERE vacant_by IS NULL
   OR NOT regexp_full_match(vacant_by, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(vacant_by, '%Y-%m-%d') IS NULL
"""

PREVIEW_LISTINGS_SQL = """
SELECT id,
       CASE WHEN length(address) > 20 THEN substr(address, 1, 17) || '...' ELSE address END AS address,
       sqft, price,
       CASE WHEN length(vacant_by) > 20 THEN substr(vacant_by, 1, 17) || '...' ELSE vacant_by END AS vacant_by
FROM houses ORDER BY id LIMIT 20
"""
