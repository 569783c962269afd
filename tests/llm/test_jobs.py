"""Published columns of the jobs, and pipeline stages, on small tables made up for the test."""

import hashlib

import corpus_pipeline
from delaycast.llm import jobs

ITEM = "which river runs through the old town of the northern valley"
PROSE = " ".join(f"word{i}" for i in range(60))


def test_overlap_digest_and_stages(spark, documents, tmp_path):
    texts = [f"They asked {ITEM.upper()} and left", PROSE, PROSE + " more", "short text", None, "", ITEM]
    docs = documents(texts, source=["a", "a", "b", "b", None, "a", "a"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = [("q2", ITEM), ("q10", ITEM), ("q3", "nobody asks this"), ("q4", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = {r.doc_id: r for r in jobs.benchmark_overlap(spark, str(tmp_path)).collect()}
    digest = lambda ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert [(rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].contaminated) for i in (0, 3, 4)] == [(15, 11, 2, True), (2, 0, 0, False), (0, 0, 0, False)]
    assert rows[0].items_sha256 == digest(["q10", "q2"]) and rows[1].items_sha256 == digest([])

    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 4, 5]
    single = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert single.columns == docs.columns and sorted(r.doc_id for r in single.collect()) == [0, 1, 3, 4, 5, 6]
