"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  Stages that filter return the
columns they were given.  Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventframe.llm import near_dedup, packing, quality_classifier, quality_rules
from eventframe.llm.corpus import one_per_id, read_table, settle


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_classifier.quality_score("text", model) >= quality_classifier.ACCEPT)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail no rule of the newest policy."""
    policy = quality_rules.POLICIES[max(quality_rules.POLICIES)]
    failed = quality_rules.failed_rules(quality_rules.measured("text"))
    return docs.where(quality_rules.stands(failed, policy))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat an id are one document.  The smallest of them stays, compared
    column by column.  Rows without an id all stay.
    """
    dropped = settle(near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct(), "dropped")
    return one_per_id(docs.join(dropped, "doc_id", "left_anti").select(docs.columns), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of fixed length: the token ids of every document in their place.

    The pieces of a sequence, put together by ``offset``, are its token ids.
    """
    return packing.pack_pieces(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name)
    return docs
