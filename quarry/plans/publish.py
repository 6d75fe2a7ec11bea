"""Publishing the source tables in a catalog database, so that analyses open them by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import SCHEMAS, output_dir, read_table, write_table

PUBLISHED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in SCHEMAS
)


def publish_tables(spark: SparkSession, base_dir: str, database: str = "library") -> DataFrame:
    """Store all source tables under their names in ``database``; return their row counts.

    Each run writes new files and then points the tables at them. Running it again replaces what
    the names stand for, readers never see half a table, and no earlier file is deleted.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = output_dir(spark, "publish_tables")
    counts = []
    for name in SCHEMAS:
        table, path = f"`{database}`.`{name}`", f"{folder}/{name}"
        stored = write_table(read_table(spark, base_dir, name), path)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=path, source="parquet", schema=stored.schema)
        rows = spark.table(table).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(rows.select(F.lit(name).alias("table_name"), "n_rows"))
    return reduce(DataFrame.union, counts)
