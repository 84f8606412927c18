"""Catalog tables with declared columns and defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources.tables import path_exists


def create_table(spark: SparkSession, name: str, columns: str, path: str, partition_by: str | None = None,
                 buckets: tuple[str, int] | None = None) -> None:
    """Create a parquet table at ``path`` unless the catalog has it.

    ``columns`` declares names, types and defaults in SQL. Data that is already at
    ``path``, written by another session for example, belongs to the table. With
    ``buckets`` (a column and a number), joins on that column needn't shuffle the table.
    """
    if spark.catalog.tableExists(name):
        return
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    parts = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    if buckets:
        parts += " CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(*buckets)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {parts} LOCATION '{place}'")
    if partition_by and path_exists(spark, path):
        spark.catalog.recoverPartitions(name)


def insert_rows(name: str, rows: DataFrame, partition: tuple[str, str] | None = None) -> None:
    """Insert rows by column name; columns left out take the table's defaults.

    With a ``partition`` (column and value) they replace what is in it, so that an
    insert repeated after a crash doesn't double its rows.
    """
    spark = rows.sparkSession
    if partition is None:
        spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=rows)
    else:
        column, value = partition
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = '{value}') BY NAME SELECT * FROM {{rows}}", rows=rows)
