"""The whole corpus pipeline on small tables with null, empty, short, repeated and leaked texts."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, _key string, _repeats int, _of int, _copy int, _kept int, _rejected int"
QUESTION = "which river flows through the old town before it reaches the northern harbour and the sea"
WORDS = "the a river town people house morning letter garden winter because after before under slowly never often green small old walked found asked opened carried remembered".split()


def test_every_stage_decides_and_keeps_the_columns(spark):
    draw = random.Random(9)
    story = lambda: " ".join(draw.choice(WORDS) for _ in range(150))
    texts = [story() for _ in range(40)]
    leaked = f"{story()} {QUESTION} {story()}"
    rows = [(i, t, "en", "ab"[i % 2], "x", 1, 1, 1, 1, 1) for i, t in enumerate([*texts, texts[0], texts[0], leaked, "too short", "", None])]
    rows.append((100, texts[1], *[None] * 8))
    folder = tempfile.mkdtemp(prefix="run-")
    docs = spark.createDataFrame([*rows, rows[5]], DOCS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION, "blue"), (2, None, None)], "item_id bigint, text string, answer string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == docs.columns
    kept = result.collect()
    assert {r.text for r in kept} <= set(texts) and len({r.text for r in kept}) > 30
    # Copies of one text leave one document, which the mixture may repeat.
    assert len({r.doc_id for r in kept if r.text == texts[0]}) <= 1 and len({r.doc_id for r in kept if r.text == texts[1]}) <= 1


def test_empty_tables_give_an_empty_corpus(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string, answer string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
