"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; stages are written as
Parquet and read again in between, so a lost executor costs one stage at most.  All but the
last keep the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, free_name, read_corpus_table, stored, stored_row_by_row, tokenizer_path
from climalytics.llm.decontamination import benchmark_matches
from climalytics.llm.line_quality import fit_line_quality, line_quality
from climalytics.llm.near_duplicates import near_duplicates
from climalytics.llm.packing import packed_sequences
from climalytics.llm.repeated_text import changed_texts

# Documents whose lines are mostly bad go; doubtful ones stay.
REJECTED_BELOW = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the line classifier, fitted on the labels, finds mostly bad."""
    model = fit_line_quality(documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels"))
    return docs.where(line_quality(F.col("text"), model) >= REJECTED_BELOW)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the smallest doc_id, null last.

    Rows are told apart by doc_id and text together, as ids may be missing or repeat.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id").distinct()
    ids = docs.select(row.alias("row"), "doc_id").groupBy("row").agg(F.min("doc_id").alias("id"), F.count("*").alias("times"))
    kept = stored(groups.join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row", "times")).alias("first")).select("first.row", "first.times"), "kept")
    name = free_name(docs, "row")
    named = docs.withColumn(name, row)
    kept = kept.withColumnRenamed("row", name)
    once = named.join(kept.where("times = 1"), name, "left_semi")
    repeated = named.join(kept.where("times > 1"), name, "left_semi").dropDuplicates([name])
    return once.unionAll(repeated).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; a character cut in two becomes U+FFFD.

    Rows without doc_id stay as they are.
    """
    name = free_name(docs, "kept")
    kept = F.col(name)
    changed = changed_texts(docs).select("doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias(name))
    joined = docs.join(changed, "doc_id", "left")
    new = {"text": F.coalesce(kept, "text"), "n_chars": F.when(kept.isNull(), F.col("n_chars")).otherwise(
        F.length(kept)).cast(docs.schema["n_chars"].dataType)}
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; rows without doc_id are not searched and stay."""
    found = benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all remaining documents into sequences."""
    return packed_sequences(docs, tokenizer_path())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the packed sequences."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored_row_by_row(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
