"""Prepares a training corpus from a table of documents, stage by stage.

Toxic documents go, then all but one of each group of near-copies, then those
that share passages with benchmark items.  What is left is mixed by source and
written as token files.  Each stage is kept as a table before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from delaycast.llm.contamination import contamination
from delaycast.llm.mixing import mixed_documents
from delaycast.llm.near_copies import near_copies
from delaycast.llm.storage import stored
from delaycast.llm.token_files import token_files
from delaycast.llm.toxicity import toxicity
from delaycast.session import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic; learns from the table of labels."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return docs.join(toxicity(docs, labels).where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return docs.join(near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that share no passage with benchmark items."""
    found = contamination(docs, spark.read.parquet(table_path(tables, "benchmark")))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents by the weights of their sources, some of them more than once."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token files; the result tells where each document lies in them."""
    return token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in a folder of tables."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
