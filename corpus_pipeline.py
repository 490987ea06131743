"""Preparation of a text corpus: from raw documents to packed training sequences.

Every stage is a function of (spark, docs, tables_dir). It works on all that the
stage before it kept, and its result is written as Parquet before the next one
reads it. All but the last return the columns of ``documents``; the last returns the
token ids of the cleaned texts with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.near_copies import group_near_copies
from varcove.llm.packing import pack_texts, training_ranks
from varcove.llm.quality import judge_quality
from varcove.llm.repeats import remove_repeats
from varcove.llm.secrets import scan_secrets
from varcove.workspace import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the texts that the quality rules reject."""
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    judged = judge_quality(keyed.select("doc_id", "text_key", "text", "lang", "source"))
    rejected = judged.where("NOT kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return keyed.join(rejected, same, "left_anti").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one text of each group of near copies, and one row of each exact repeat.

    Different texts that share an id, or have none, are told apart: such rows are
    compared under a key made from id and text, above all usual ids.
    """
    shared = docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 OR id IS NULL").select("id")
    shared = materialize(shared, "shared-ids")
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    several = docs.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"])
    made = F.lit(2**62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**62))
    keyed = docs.join(shared, same, "left_anti").withColumn("copy_key", F.col("doc_id").cast("long")).unionByName(
        several.withColumn("copy_key", made)
    )
    groups = group_near_copies(keyed.select("copy_key", "text"), "copy_key")
    return keyed.join(groups.where("NOT kept").select("copy_key"), "copy_key", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that already stand in an earlier text or earlier in the same one."""
    cut = remove_repeats(docs)
    text = F.col("kept_text").alias("text")
    changed = F.when(F.col("n_removed") > 0, F.length("kept_text").cast("long")).otherwise(F.col("n_chars")).alias("n_chars")
    return cut.select(*[{"text": text, "n_chars": changed}.get(c, F.col(f"`{c}`")) for c in docs.columns])


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secret values in the texts."""
    found = scan_secrets(docs, redact=True, file_cols=["source", "lang"])
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")).alias("n_chars")
    return found.select(*[changed if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the token ids of the texts into training sequences."""
    return pack_texts(docs, training_ranks(), with_ids=True)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_copies", keep_one_copy),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
