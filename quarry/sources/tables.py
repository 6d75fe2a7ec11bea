"""Declared schemas of the five source tables and a schema-enforcing reader.

Every table is read with its declared schema instead of relying on inference, so a
file that drifts from the declared types fails at scan time rather than producing silently
retyped columns downstream. Parquet scans keep column pruning and predicate pushdown:
callers select and filter after ``read_table`` and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COUNTRY_STATS = StructType(
    [
        StructField("country", StringType()),
        StructField("continent", StringType()),
        StructField("year", IntegerType()),
        StructField("pop", LongType()),
        StructField("lifeExp", DoubleType()),
        StructField("gdpPercap", DoubleType()),
    ]
)

LAUREATE = StructType(
    [
        StructField("id", StringType()),
        StructField("firstname", StringType()),
        StructField("surname", StringType()),
        StructField("motivation", StringType()),
        StructField("share", StringType()),
    ]
)

PRIZES = StructType(
    [
        StructField("category", StringType()),
        StructField("overAllMotivation", StringType()),
        StructField("year", IntegerType()),
        StructField("laureates", ArrayType(LAUREATE)),
    ]
)

BOOKS = StructType(
    [
        StructField("isbn", StringType()),
        StructField("book_title", StringType()),
        StructField("book_author", StringType()),
        StructField("year_of_publication", StringType()),
        StructField("publisher", StringType()),
        StructField("image_url_s", StringType()),
        StructField("image_url_m", StringType()),
        StructField("image_url_l", StringType()),
    ]
)

BOOK_USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("location", StringType()),
        StructField("age", IntegerType()),
    ]
)

BOOK_RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("isbn", StringType()),
        StructField("book_rating", IntegerType()),
        StructField("rating_time", TimestampType()),
        StructField("ingest_time", TimestampType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "country_stats": COUNTRY_STATS,
    "prizes": PRIZES,
    "books": BOOKS,
    "book_users": BOOK_USERS,
    "book_ratings": BOOK_RATINGS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema from a folder or a catalog database.

    ``base_dir`` without a slash names a database if the session's catalog has one of that
    name; a column there that is missing or can't hold the declared type is an error.
    """
    if "/" not in base_dir and spark.catalog.databaseExists(base_dir):
        return spark.table(f"`{base_dir}`.`{name}`").to(SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
