"""Merkle manifests, token alignment and toxicity, each against a plain version on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import alignment, jobs, merkle, toxicity

SCHEMA = "doc_id long, text string, source string, path string, id string, n long, g long"


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [_sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        levels.append(nodes)
    return levels


def _root(rows: list[tuple]) -> str:
    groups = defaultdict(list)
    for group, order, leaf in rows:
        groups[group].append((order is not None, order or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    return _levels([_levels([x[2] for x in sorted(groups[g])])[-1][0] for g in order])[-1][0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 2}, {"a": 700, "b": 17, "é": 1, None: 256, "": 257}])
def test_changed_leaves_give_the_root_of_the_changed_table(spark, sizes):
    rows = [(g, i if i % 50 else None, _sha(str(g), str(i // 2))) for g, n in sizes.items() for i in range(n)]
    tree = merkle.build_manifest(spark.createDataFrame(rows, "source string, g long, path_ string"), "source", "g", "path_")
    changed = F.sha2(F.concat("path_", F.lit("!")), 256)
    found = tree.select("source", "g", "path_", "root", F.element_at(merkle.copied_nodes("path", changed), -1).alias("version"),
                        F.element_at(merkle.copied_nodes("path", "path_"), -1).alias("same")).collect()
    assert len(found) == len(rows)
    assert {r.root for r in found} == {r.same for r in found} == {_root(rows)}
    for r in random.Random(1).sample(found, min(12, len(found))):
        i = rows.index((r.source, r.g, r.path_))
        if rows.count(rows[i]) == 1:
            assert r.version == _root([*rows[:i], (r.source, r.g, _sha(r.path_, "!")), *rows[i + 1 :]])


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None)], "x string, y string")
    digests = [r[0] for r in rows.select(merkle.row_digest("x", "y")).collect()]
    assert len(set(digests)) == 5
    assert digests[0] == _sha("1:a2:bc") and digests[2] == _sha("-1:-")


def test_manifest_of_an_empty_table(spark):
    assert merkle.build_manifest(spark.createDataFrame([], "source string, doc_id long, digest string"), "source", "doc_id").count() == 0


TEXTS = ["The river bends north, it's 12345 miles.", "", None, "Übergrößenträger  \n\t naïve 東京タワー 🙂 end", "a" * 30_000, " " * 40 + "x",
         "the the the", "<|endoftext|> and <s> stay text", "keeps ▁ this not", "The river bends north, it's 12345 miles.", "nul \x00 byte"]


def _plain_links(texts):
    first = Tokenizer.from_str(jobs.read_model(name=jobs.BYTE_MODEL).decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=jobs.read_model())
    tables = [t.tokens for t in (alignment.ByteTokenizer(jobs.read_model(name=jobs.BYTE_MODEL)), alignment.PieceTokenizer(jobs.read_model()))]
    docs, usual = [], Counter()
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if text and any(b"".join(t[i] for i in x) != (" " + text).encode() for t, x in zip(tables, ids)):
            ids = [[], []]
        ends = [np.cumsum([len(t[i]) for i in x]).astype(int) for t, x in zip(tables, ids)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[i for i, e in zip(x, end) if a < e <= b] for x, end in zip(ids, ends)] for a, b in zip([0, *cuts], cuts)]
        links = Counter()
        for a, b in groups:
            for (x, n), (y, m) in ((p, q) for p in Counter(a).items() for q in Counter(b).items()):
                links[x, y] += n * m
        usual.update(links.keys())
        docs.append((ids, groups, links))
    most = defaultdict(int)
    for (x, _), n in usual.items():
        most[x] = max(most[x], n)
    written = [";".join("|".join(",".join(map(str, side)) for side in g) for g in groups) for _, groups, _ in docs]
    return written, [(len(a), len(b), len(groups), sum(links.values()), sum(n for k, n in links.items() if usual[k] == most[k[0]]),
                      sum(n * usual[k] for k, n in links.items()), _sha(w) if w else "")
                     for ((a, b), groups, links), w in zip(docs, written)]


def test_links_equal_those_of_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "s", "p", "x", 1, 2) for i, t in enumerate(TEXTS)], SCHEMA)
    files = jobs.read_model(name=jobs.BYTE_MODEL), jobs.read_model()
    written, expected = _plain_links(TEXTS)
    assert [tuple(r)[1:] for r in alignment.count_links(docs, *files).orderBy("doc_id").collect()] == expected
    assert [r.groups for r in alignment.token_groups(docs, *files).orderBy("doc_id").collect()] == written
    assert expected[1][0] == expected[2][0] == expected[8][0] == 0 < expected[7][0]
    assert alignment.count_links(docs.limit(0), *files).count() == 0


def test_aligned_rows_stay_as_small_as_their_texts(spark):
    words = "river mill boat grain market spring north stone".split()
    texts = [" ".join(random.Random(i).choices(words, k=40)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    files = spark.sparkContext.broadcast((jobs.read_model(name=jobs.BYTE_MODEL), jobs.read_model()))
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInArrow(alignment._align_chunks(files), alignment._ALIGNED).collect()
    assert len(rows) == len(texts) and len({r.chunk for r in rows}) == 1
    assert max(len(r.pair) + len(r.pairs) for r in rows) <= 100
    assert [r.start for r in rows[1:]] == [r.start + len(r.pairs) for r in rows[:-1]]


def test_gallop_finds_the_first_value_that_is_not_smaller():
    rng = np.random.default_rng(3)
    for _ in range(50):
        long = np.unique(rng.integers(0, 500, 90))
        short = np.unique(rng.integers(0, long[-1] + 1, rng.integers(0, 30)))
        assert (alignment.gallop(short, long, np.zeros(len(short), np.int64)) == np.searchsorted(long, short)).all()


WORDS = "river mill boat grain market spring north stone bridge road field water hill tree cloud winter".split()


def _labelled(n: int, seed: int) -> list[tuple[str, int]]:
    """Texts of plain words; every fourth also has insults, with endings that vary."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "er"]) for _ in range(rng.randrange(20, 80))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "blockhead" + rng.choice(["", "s", "ed", "ish"]))
        out.append((" ".join(words), int(i % 4 == 0)))
    return out


def _train(spark, rows: list[tuple]) -> toxicity.SpanTagger:
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.train(table.drop("toxic"), table.drop("text"))


def test_toxic_passages_of_unseen_texts(spark):
    tagger = _train(spark, [*_labelled(400, 1), (None, 1), ("x", None)])
    unseen = [*_labelled(200, 2), ("You BLOCKHEADING ünd — blockheads blockhead!", 1), ("", 0), (None, 0), ("river " * 50_000, 0)]
    docs = spark.createDataFrame([(i, t, "s", "p", "x", 1, y) for i, (t, y) in enumerate(unseen)], SCHEMA)
    found = toxicity.score_toxicity(docs, tagger).orderBy("doc_id").collect()
    assert np.mean([(r.score >= jobs.TOXIC) == bool(y) for r, (_, y) in zip(found, unseen)]) >= 0.98
    assert all(0 <= r.score <= 1 for r in found)
    assert found[200].passages == "4:16,23:43"
    assert found[201].passages == found[202].passages == "" and found[202].score < jobs.TOXIC


def test_marginals_equal_those_of_all_taggings():
    tagger = toxicity.SpanTagger()
    words = toxicity.Words(pa.array(["a b c d", "e", "", "f g h"]))
    tagger.weights = np.random.default_rng(1).normal(size=len(tagger.weights)).astype(np.float32)
    tagger.usual, tagger.tags = 0.0, np.array([[0.0, 0.7], [-0.4, 1.3]])
    emit, expected = tagger.weights[words.features].sum(axis=0), []
    for first, size in ((0, 4), (4, 1), (5, 3)):
        total, toxic = 0.0, np.zeros(size)
        for code in range(1 << size):
            tags = [code >> i & 1 for i in range(size)]
            weight = np.exp(sum(e for e, t in zip(emit[first:], tags) if t) + tags[0] * tagger.tags[0, 1] + sum(tagger.tags[a, b] for a, b in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        expected += list(toxic / total)
    assert np.allclose(tagger.marginals(words)[0], expected)


def test_without_toxic_labels_no_text_is_toxic(spark):
    tagger = _train(spark, [("fine", 0)])
    assert toxicity.score_toxicity(spark.createDataFrame([(1, "fine words")], "doc_id long, text string"), tagger).first().score < 0.01
