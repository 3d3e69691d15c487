"""From raw documents to shards of a training corpus, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last adds where each row is stored.  ``run`` writes
every stage's result to the shared scratch folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formshift.llm import decontamination, mixing, near_dedup, quality, sharding
from formshift.llm.tables import keep_at, new_folder, passing_tables, read


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, read(spark, folder, "labels"))


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.uncontaminated(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights, in the order of training."""
    return mixing.training_order(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with hilbert, shard and slot, each shard a run along the curve."""
    return sharding.shard_rows(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_per_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages.

    A stage's table is removed as soon as the next one is written; that of the last but one stays, as the result reads it.
    """
    docs, read_last = read(spark, folder, "documents"), []
    for name, stage in STAGES[:-1]:
        path = new_folder(spark, name.replace(" ", "-"))
        with passing_tables(spark) as passing:
            docs = keep_at(stage(spark, docs, folder), path)
            passing.extend(read_last)
        read_last = [path]
    return STAGES[-1][1](spark, docs, folder)
