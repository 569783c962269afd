"""The operators applied to a folder of tables; each job takes (spark, folder) and returns its result."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.contamination import contamination
from delaycast.llm.conversations import conversation_digests, repair_conversations
from delaycast.llm.languages import languages
from delaycast.llm.manifest import document_manifest
from delaycast.llm.mixing import mix
from delaycast.llm.near_copies import near_copies
from delaycast.llm.near_vectors import near_vectors
from delaycast.llm.personal_data import KINDS, labelled_windows, personal_data, train_tagger
from delaycast.llm.repeats import repeats
from delaycast.llm.token_files import token_files
from delaycast.llm.toxicity import toxicity
from delaycast.llm.url_filters import Rule, filter_urls, page_links
from delaycast.llm.web_archives import read_archives, write_archives
from delaycast.session import table_path, work_path

#: Which sites a crawl may keep; the longest fitting rule decides.
SITE_POLICY = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _remainder(n: int):
    """A fixed share-out of documents into n parts."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives that store equal payloads once, and read the records back."""
    folder = work_path(spark, "web-archives")
    write_archives(_table(spark, tables, "pages"), folder, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    return read_archives(spark, folder).drop("url", "html")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out to test the predictions."""
    docs = _table(spark, tables, "documents")
    held_out = _remainder(4) == 2
    found = languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, and the items' ids as a digest."""
    found = contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256)).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def token_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Where the token files hold each document, and a checksum of its ids as read back.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    return token_files(_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-copies of each document and whether it is the one to keep."""
    return near_copies(_table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document; labels of a fifth of the documents are held out to test the scores."""
    docs = _table(spark, tables, "documents")
    scores = toxicity(docs, _table(spark, tables, "labels").where(_remainder(5) != 0))
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mix(_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _listed(spans: str):
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what rules find, and all spans with the tagger's."""
    docs = _table(spark, tables, "documents")
    found = personal_data(docs, train_tagger(labelled_windows(docs)))
    counts = [F.expr(f"size(filter(ruled, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("ruled"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def near_vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of at least 0.9."""
    return near_vectors(_table(spark, tables, "embeddings"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of at least 50 words in each document that occur elsewhere too."""
    return repeats(_table(spark, tables, "documents"))


def manifest_audit(docs: DataFrame) -> DataFrame:
    """Check received documents against the manifest of the recorded ones.

    ``docs`` has both texts: ``text`` as recorded and ``received_text``.  A row is
    verified if its received version leads to the root of the manifest.
    """
    found = document_manifest(docs)
    folded = F.element_at("version", -1)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
                        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the site policy allows, judged under all addresses that lead to them."""
    pages = _table(spark, tables, "pages")
    return filter_urls(pages.select("page_id", "url"), page_links(pages), SITE_POLICY).drop("url")


def conversation_audit(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation.

    ``conversations`` has the conv_id of all that are expected, also of those
    whose turns have all been lost.
    """
    reports, repaired = repair_conversations(turns)
    found = reports.join(conversation_digests(repaired), "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    return every.select("conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
