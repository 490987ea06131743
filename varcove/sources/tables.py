"""Tables by folder or by catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``, spread over the cluster."""
    return spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's parallelism.

    A small table stored as one file (or one Parquet row group) scans as a
    single task; it is then redistributed round-robin. A large table already
    scans as many splits and is left as it is, so no shuffle is added there.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def scan_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A catalog table by (possibly qualified) name."""
    return spark.table(qualified_name)
