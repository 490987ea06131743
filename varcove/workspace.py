"""Where jobs write: a folder under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor and the
driver can reach; jobs put their tables and exports below it, one new folder
and one new database per run, so runs never collide and never delete anything
they did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from varcove.functions.names import quote_ident, sql_string


def shared_folder(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``, else the warehouse folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_folder(spark)}/varcove/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new database with its own location; returns (name, run folder)."""
    folder = new_run_folder(spark, label)
    name = f"varcove_{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {quote_ident(name)} LOCATION {sql_string(folder + '/warehouse')}"
    )
    return name, folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes ``df`` in a single
    job (a reliable checkpoint computes it once more to save it). The folder is
    new for every call and is left in place for the returned DataFrame.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
