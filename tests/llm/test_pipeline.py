"""The whole pipeline over a small made-up table with everything that tables may hold."""

from __future__ import annotations

import random

import corpus_pipeline
from cadence.llm.byte_bpe import decode_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int, ids string, rejected_host string"


def made_up_rows():
    rng = random.Random(12)
    fresh = lambda n: [f"v{rng.randrange(10 ** 6)}" for _ in range(n)]
    passage = fresh(80)
    rows = {k: fresh(200) for k in range(40)}
    rows[50], rows[51] = list(rows[3]), rows[4][:100] + ["changed"] + rows[4][101:]  # an exact and a near copy
    rows[60], rows[61] = fresh(150) + passage + fresh(50), fresh(90) + passage + fresh(120)  # a shared passage
    texts = {k: " ".join(words) for k, words in rows.items()}
    return texts | {70: None, 71: "", 72: "too short", 73: "no " * 4000, 74: " \n "}, " ".join(passage)


def frame(spark, texts):
    rows = [(k, text, None if k % 9 == 0 else "en", ("a", "b", None)[k % 3], None, k, "x", None) for k, text in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def test_all_stages_run_and_take_effect(spark, tmp_path):
    texts, passage = made_up_rows()
    frame(spark, texts).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions")}
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {k: spark.conf.get(k) for k in before} == before
    found = {r["doc_id"]: r["text"] for r in decode_documents(tokens, corpus_pipeline.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken").collect()}
    assert not {50, 51, 70, 71, 72, 73, 74} & set(found) and len(found) > 30
    assert all(found[k] == texts[k] for k in found if k < 60)
    assert sum(passage in text for text in found.values()) <= 1
    (tmp_path / "empty").mkdir()
    frame(spark, texts).limit(0).write.parquet(str(tmp_path / "empty" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
