"""Turns a raw document table into a deduplicated, clean, balanced and sharded training set.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  Its result is
written before the next stage starts, so a lost executor repeats one stage at most.
All stages return documents with the columns they came with; the last adds the shard of
each and its place there.  Texts may be NULL or empty: such documents fail the quality
rules.  Rows without doc_id or with one that others share are documents of their own.

    python corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.contamination import find_benchmark_items
from relform.llm.line_quality import fit_line_field, quality_verdict
from relform.llm.mixing import mix_sources
from relform.llm.near_duplicates import near_duplicates
from relform.llm.sharding import shard_rows
from relform.operators.keys import with_row_ids
from relform.runtime import scratch_dir
from relform.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or consist mostly of boilerplate lines."""
    field = fit_line_field(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_verdict(F.col("text"), field)["kept"])


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Documents read from Parquet files, with a ``row_key`` made of the file's number and the row's place in it."""
    file = F.col("_metadata.file_path").alias("_file")
    files = with_row_ids(docs.select(file).distinct(), ["_file"], "_number")
    placed = docs.select("*", file, F.col("_metadata.row_index").alias("_place"))
    # One row for each file, which is no more than what Spark's driver holds to plan the scan.
    return placed.join(F.broadcast(files), "_file").select(
        *docs.columns, (F.shiftleft("_number", 40) + F.col("_place")).alias("row_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    keyed = with_row_keys(docs)
    kept = near_duplicates(keyed, id_col="row_key").where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_row_keys(docs)
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text")
    found = find_benchmark_items(texts, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("row_key"))
    return keyed.join(found.distinct(), "row_key", "left_anti").select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    mixed = mix_sources(docs).where("times > 0")
    return mixed.select("record", F.explode(F.sequence(F.lit(1), "times"))).select("record.*")


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into shards."""
    return shard_rows(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("mixing", balance_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the document table; results go to ``out_dir`` or the shared checkpoint folder.

    The last stage is stored with a folder for each shard.
    """
    out_dir = out_dir or scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out_dir.rstrip('/')}/stage_{number}"
        done = stage(spark, docs, data_dir)
        done.write.partitionBy(*(["shard"] if number == len(STAGES) else [])).parquet(path)
        docs = spark.read.schema(done.schema).parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), *sys.argv[1:3])
