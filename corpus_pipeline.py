"""Prepare a text corpus for training: language, near duplicates, benchmark leaks, secrets, mix.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps; ``run`` writes
every stage's result as a table and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from citeweave.llm.decontamination import find_benchmark_passages
from citeweave.llm.frames import join_few, row_identity, unused_name
from citeweave.llm.language_id import identify_languages
from citeweave.llm.mixing import mix_sources
from citeweave.llm.near_duplicates import near_duplicates
from citeweave.llm.secrets import redact_secrets
from citeweave.operators.frames import RoundStore


def _listed(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The documents whose identity is (``left_semi``) or isn't (``left_anti``) in column row of ``rows``."""
    key = unused_name(docs, "_row")
    keyed = docs.withColumn(key, row_identity(text_id=F.xxhash64("text")))
    return join_few(keyed, rows.select(F.col("row").alias(key)), key, how).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go.

    A prediction counts if its score is no lower than what 999 of 1000 right answers reach on the
    labelled documents held out of training, however many those are.  Without such documents all texts
    with a letter stay.
    """
    store = RoundStore(spark, "unknown-languages", keep=2)
    found = store.put(identify_languages(docs))
    least = found.where("held_out and agrees").agg(F.percentile_approx("score", 0.001, 100_000)).first()[0] or 0.0
    rejected = store.put(found.where(~F.col("has_letter") | (F.col("score") < least))
                         .select(row_identity().alias("row")).distinct())
    return _listed(docs, rejected, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id and text hash."""
    store = RoundStore(spark, "dropped-duplicates")
    groups = near_duplicates(spark, docs)
    row = row_identity().alias("row")
    dropped = store.put(groups.where(~F.col("kept")).select(row).distinct())
    repeated = store.put(groups.where("kept").groupBy(row).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row"))
    kept = _listed(docs, dropped, "left_anti")
    key = unused_name(docs, "_text")
    once = (_listed(kept, repeated, "left_semi").withColumn(key, F.xxhash64("text")).dropDuplicates(["doc_id", key]).select(*docs.columns))
    return _listed(kept, repeated, "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    store = RoundStore(spark, "benchmark-leaks")
    found = find_benchmark_passages(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    leaks = store.put(found.select(row_identity().alias("row")).distinct())
    return _listed(docs, leaks, "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with live-looking credentials replaced."""
    hidden = redact_secrets(spark, docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else hidden


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix takes them; ``copy`` numbers the copies from 1."""
    store = RoundStore(spark, "mix")
    copies = store.put(mix_sources(spark, docs).where("copies > 0").groupBy(F.coalesce("doc_id", F.lit(-1)).alias("_id"), "size")
                       .agg(F.max("copies").alias("_copies")))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    keyed = docs.withColumn("_key", F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), size.alias("size")))
    return (join_few(keyed, copies.select(F.struct("_id", "size").alias("_key"), "_copies"), "_key", "inner")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
            .select(*[c for c in docs.columns if c != "copy"], "copy"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; a stage's table goes once the next is written."""
    store = RoundStore(spark, "corpus-pipeline", keep=2)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = store.put(stage(spark, docs, tables))
    return store.finish(docs)
