"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns a table,
which is written before the next stage reads it, so a lost executor costs no
more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.llm import bpe, mixing, near_dedup, pii, toxicity
from rulestream.llm.queries import surrogate_key, table
from rulestream.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model learned from the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.fit_severity(docs, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles; documents without an id all stay."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for the personal data in their texts."""
    return pii.with_surrogates(docs, surrogate_key(spark)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``place`` in training order: sources interleaved block by block, each at its target share.

    Places ascend with gaps.  They are a column because a table that is written
    and read again need not keep the order of its rows.
    """
    ordered = mixing.in_order(mixing.mixed(docs.drop("place")))
    return ordered.select(*docs.drop("place").columns, F.monotonically_increasing_id().alias("place"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its ``place`` in training order."""
    return bpe.encoded(docs, bpe.read_definition(), "place")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("replace personal data", replace_personal_data),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the tokens."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
