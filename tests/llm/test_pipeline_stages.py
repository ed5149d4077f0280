"""Single stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import sentencepiece

from pricelens.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number long, copies string, _row string, row string"
ENGLISH = "the river bends north where old mills stand and small boats carry grain to the market every spring".split()
GERMAN = "der fluss biegt nach norden ab wo alte mühlen stehen und kleine boote jeden frühling korn zum markt bringen".split()


def _table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, lang, source, len(text or ""), 1, "c", "r", "x") for i, text, lang, source in rows], SCHEMA)


def _text(words: list[str], seed: int, size: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(size))


def test_mix_takes_repeated_rows_as_often_as_drawn(spark):
    docs = _table(spark, [(1, _text(ENGLISH, 1, 100), "en", "a"), (2, _text(ENGLISH, 2, 100), "en", "b")] * 30)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    words = {r.source: 0 for r in docs.collect()}
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    # Weights 1 and 2 share the 6,000 words of both sources.
    assert abs(words["a"] - 2000) <= 100 and abs(words["b"] - 4000) <= 100


def test_one_of_similar_documents_stays(spark):
    base = _text(ENGLISH, 3)
    docs = _table(spark, [(4, base, "en", "a"), (2, base + " more", "en", "b"), (None, base, "en", "a"), (7, _text(GERMAN, 1), "de", "a"), (7, _text(GERMAN, 1), "de", "a")])
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 7]


def test_tokens_are_those_of_the_model(spark):
    model = sentencepiece.SentencePieceProcessor(model_proto=jobs.read_model())
    docs = _table(spark, [(1, _text(ENGLISH, 5), "en", "a"), (2, _text(GERMAN, 5), "de", None)])
    found = {r.doc_id: list(r.tokens) for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    assert found == {r.doc_id: model.encode(r.text) for r in docs.collect()}
