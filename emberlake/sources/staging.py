"""Materialize an intermediate table under the shared checkpoint folder.

Small per-day tables (the current documents, the gate) and Silver itself are
read several times by one job. Writing them once as Parquet under
``spark.checkpoint.dir`` cuts the lineage, survives the loss of executors, and
lets later stages read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberlake.session import fresh_folder


#: Look at the size of a page and of a row group after every row, not after every hundredth.
_SMALL_PAGES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size.row.check.min": "1", "parquet.block.size.row.check.max": "1"}


def stage_documents(df: DataFrame, name: str) -> DataFrame:
    """``stage`` for rows that each hold a whole document: they are written and read one at a time.

    Spark's usual reader fills batches of some thousand rows, which documents of a megabyte don't allow.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", "zstd").options(**_SMALL_PAGES).parquet(path)
    by_row = df.sparkSession.newSession()
    by_row.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    by_row.conf.set("spark.sql.session.timeZone", df.sparkSession.conf.get("spark.sql.session.timeZone"))
    return by_row.read.schema(df.schema).parquet(path).select(*df.columns)


def stage(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and return it read back."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = spark.read.schema(df.schema) if not partition_by else spark.read
    return reader.parquet(path).select(*df.columns)
