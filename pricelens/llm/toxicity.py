"""Find toxic passages in text, and score whole texts by them.

A conditional random field over a text's words tags each as toxic or not. It
knows a word by its letters and by how it begins, so it also finds forms of
toxic words that it was not shown. The probability of every tag given the whole
text (forward-backward) yields the offending passages, and summed up over the text its score.

Only whole texts are labelled, so words are labelled first: a feature counts as
toxic if it stands in far more places of toxic texts than chance explains.
Places with the same neighbours count once, so copies of a text prove nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.hashing import LOWER, SYMBOL, mix, slices, text_bytes
from pricelens.session import materialize, ship_library

#: The model learns from at most so many toxic texts, three times as many others, and so many characters of each.
SAMPLE_TEXTS = 1_000
PER_DOCUMENT = 8_000
#: A feature's weight is kept under so many bits of its hash.
BITS = 20
PREFIXES = (4, 5, 6)
LANE = 64
ROUNDS = 20


class Words:
    """The words of some texts: where they are, which text they are in, and the features of each (one row per kind)."""

    def __init__(self, column: pa.Array):
        raw, self.offsets = text_bytes(column)
        self.raw = raw
        part = ~SYMBOL[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[self.offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~part[:-1]
        after[:-1] |= ~part[1:]
        self.start, self.end = np.flatnonzero(before & part), np.flatnonzero(after & part) + 1
        self.text = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.opens = np.ones(len(self.start), bool)
        self.opens[1:] = self.text[1:] != self.text[:-1]
        size = self.end - self.start
        padded = np.append(LOWER[raw], np.zeros(8, np.uint8)).astype(np.uint64)
        heads, tail, head = [], np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
        for i in range(8):
            head |= np.where(i < size, padded[self.start + i], np.uint64(0)) << np.uint64(8 * i)
            tail |= np.where(i < size, padded[np.maximum(self.end - 1 - i, 0)], np.uint64(0)) << np.uint64(8 * i)
            if i + 1 in PREFIXES:
                heads.append(head.copy())
        self.features = np.array([mix(value + np.uint64(kind + 1)) >> np.uint64(64 - BITS) for kind, value in enumerate(
            [mix(mix(head) ^ tail) + size.astype(np.uint64), *heads])], np.int64).reshape(len(PREFIXES) + 1, -1)

    def passages(self, chosen: np.ndarray) -> list[str]:
        """Runs of chosen words in every text, as start:end in code points, joined by commas."""
        points = np.append(0, np.cumsum((self.raw & 0xC0) != 0x80))
        at = np.flatnonzero(chosen)
        breaks = np.flatnonzero((np.diff(at) > 1) | self.opens[at[1:]])
        first, last = at[np.append(0, breaks + 1)] if len(at) else at, at[np.append(breaks, len(at) - 1)] if len(at) else at
        out: list[list[str]] = [[] for _ in self.offsets[1:]]
        for text, a, b in zip(self.text[first], self.start[first], self.end[last]):
            zero = points[self.offsets[text]]
            out[text].append(f"{points[a] - zero}:{points[b] - zero}")
        return [",".join(x) for x in out]


class SpanTagger:
    """The random field: a weight per feature for the toxic tag, and one per pair of neighbouring tags."""

    def __init__(self):
        self.weights = np.zeros(1 << BITS, np.float32)
        #: Holds for every word, so one with unknown features isn't toxic.
        self.usual = -6.0
        self.tags = np.zeros((2, 2))
        self.level = (-20.0, 0.0)

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the expected number of each pair of neighbouring tags.

        Words are dealt into lanes of ``LANE`` that advance together. A lane is
        first multiplied out to one matrix; these carry the state from lane to
        lane, and then every lane is filled in. A text's first word forgets
        what was before, so all texts form one chain.
        """
        n = len(words.start)
        lanes = -(-n // LANE)
        emit, opens = np.zeros(lanes * LANE), np.ones(lanes * LANE, bool)
        emit[:n] = np.clip(self.weights[words.features].sum(axis=0) + self.usual, -30, 30)
        opens[:n] = words.opens
        emit, opens = np.exp(emit).reshape(lanes, LANE).T.copy(), opens.reshape(lanes, LANE).T.copy()
        (t00, t01), (t10, t11) = np.exp(self.tags)
        step = [[np.where(opens, 1.0, t00), np.where(opens, t01, t01) * emit], [np.where(opens, 1.0, t10), np.where(opens, t01, t11) * emit]]
        block = np.array([[np.ones(lanes), np.zeros(lanes)], [np.zeros(lanes), np.ones(lanes)]])
        for i in range(LANE):
            block = np.array([[r[0] * step[0][k][i] + r[1] * step[1][k][i] for k in (0, 1)] for r in block])
            block /= block.sum(axis=(0, 1))
        ahead, behind = np.ones((2, lanes)), np.ones((2, lanes))
        rows = block.transpose(2, 0, 1).tolist()
        x, y = 1.0, 0.0
        for k, ((a, b), (c, d)) in enumerate(rows):
            ahead[0, k], ahead[1, k] = x, y
            x, y = x * a + y * c, x * b + y * d
            x, y = x / (x + y), y / (x + y)
        x, y = 0.5, 0.5
        for k in range(lanes - 1, -1, -1):
            (a, b), (c, d) = rows[k]
            behind[0, k], behind[1, k] = x, y
            x, y = a * x + b * y, c * x + d * y
            x, y = x / (x + y), y / (x + y)
        before = np.empty((LANE, 2, lanes))
        for i in range(LANE):
            before[i] = ahead
            ahead = np.array([ahead[0] * step[0][k][i] + ahead[1] * step[1][k][i] for k in (0, 1)])
            ahead /= ahead.sum(axis=0)
        toxic, pairs = np.empty((LANE, lanes)), np.zeros((2, 2))
        for i in range(LANE - 1, -1, -1):
            joint = np.array([[before[i][j] * step[j][k][i] * behind[k] for k in (0, 1)] for j in (0, 1)])
            joint /= joint.sum(axis=(0, 1))
            toxic[i] = joint[:, 1].sum(axis=0)
            pairs += (joint * ~opens[i]).sum(axis=2)
            behind = np.array([step[j][0][i] * behind[0] + step[j][1][i] * behind[1] for j in (0, 1)])
            behind /= behind.sum(axis=0)
        return toxic.T.reshape(-1)[:n], pairs

    def fit(self, words: Words, labels: np.ndarray) -> None:
        """Raise the probability of the labels, by gradients scaled for each weight."""
        known = np.zeros((2, 2))
        inner = np.flatnonzero(~words.opens)
        np.add.at(known, (labels[inner - 1].astype(int), labels[inner].astype(int)), 1)
        seen, seen_tags, seen_usual = np.full(len(self.weights), 1e-6), np.full((2, 2), 1e-6), 1e-6
        for _ in range(ROUNDS):
            toxic, pairs = self.marginals(words)
            slope = np.zeros(len(self.weights))
            for row in words.features:
                slope += np.bincount(row, labels - toxic, len(slope))
            slope -= 0.01 * self.weights
            seen += slope**2
            self.weights += (slope / np.sqrt(seen)).astype(np.float32)
            all_words = float((labels - toxic).sum())
            seen_usual += all_words**2
            self.usual += all_words / math.sqrt(seen_usual)
            change = known - pairs - 0.01 * self.tags
            seen_tags += change**2
            self.tags += change / np.sqrt(seen_tags) * [[0, 1], [1, 1]]

    def evidence(self, words: Words, toxic: np.ndarray) -> np.ndarray:
        """How many words of each text are toxic, as a logarithm. Squares keep many unlikely ones from adding up."""
        return np.log(np.bincount(words.text, toxic**2, len(words.offsets) - 1) + 1e-3)

    def calibrate(self, evidence: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> None:
        """Fit the score, a logistic function of the evidence, to labelled texts that stand for ``shares`` of all."""
        x, w = np.stack([np.ones(len(evidence)), evidence]), np.zeros(2)
        for _ in range(25):
            p = 1 / (1 + np.exp(-(w @ x)))
            slope = x @ (shares * (labels - p)) - 0.1 * w
            w += np.linalg.solve((x * (shares * p * (1 - p))) @ x.T + 0.1 * np.eye(2), slope)
        self.level = (float(w[0]), float(max(w[1], 0)))

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Score and toxic passages of every text."""
        words = Words(column)
        toxic = self.marginals(words)[0]
        z = self.level[0] + self.level[1] * self.evidence(words, toxic)
        return 1 / (1 + np.exp(-z)), words.passages(toxic >= 0.5)


def label_words(words: Words, toxic_text: np.ndarray) -> np.ndarray:
    """Words of toxic texts with a feature that such texts have far more often than others."""
    around = np.zeros(len(words.start) + 2, np.uint64)
    around[1:-1] = words.features[0].astype(np.uint64) + np.uint64(1)
    place = mix(around[:-2] << np.uint64(32) | around[2:]) >> np.uint64(BITS + 1)
    bad = toxic_text[words.text]
    found = np.zeros(len(words.start), bool)
    for row in words.features:
        keys = np.unique((row.astype(np.uint64) << np.uint64(64 - BITS)) | place << np.uint64(1) | bad.astype(np.uint64))
        feature = (keys >> np.uint64(64 - BITS)).astype(np.int64)
        both = np.bincount(feature, minlength=1 << BITS)
        bad_places = np.bincount(feature, (keys & np.uint64(1)).astype(float), 1 << BITS)
        usual = min(max(bad.mean(), 1e-9), 1 - 1e-9)
        with np.errstate(divide="ignore", invalid="ignore"):
            share = bad_places / both
            surprise = bad_places * np.log(share / usual) + np.where(share < 1, (both - bad_places) * np.log((1 - share) / (1 - usual)), 0)
        clear = (share > 0.8) & (surprise > math.log(np.count_nonzero(both) + 1) + 2)
        found |= clear[row]
    return found & bad


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SpanTagger:
    """Learn from a bounded sample of the texts that ``labels`` marks (1: toxic, 0: not), taken in the order of a hash.

    Both tables have the column ``id_col``. Equal texts count once; rows
    without a text or label don't count. If no sampled text is toxic, every
    score is close to 0. Only hashes are joined with the labels; texts are
    read again for the sample alone.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marked = materialize(texts.select("id", "h").join(known, "id").groupBy("label", "h").agg(F.min("id").alias("id")))
    counts = {r.label: r.n for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    # The limits keep this small enough to send everywhere.
    picked = marked.where("label = 1").orderBy("h").limit(SAMPLE_TEXTS).union(marked.where("label = 0").orderBy("h").limit(3 * SAMPLE_TEXTS))
    sample = texts.join(F.broadcast(picked), ["id", "h"]).select("label", "h", F.substring("text", 1, PER_DOCUMENT).alias("text")).distinct().collect()
    sample.sort(key=lambda r: (r.label, r.h))
    tagger, labels = SpanTagger(), np.array([r.label for r in sample], bool)
    if labels.any():
        words = Words(pa.array([r.text for r in sample], pa.string()))
        tagger.fit(words, label_words(words, labels).astype(float))
        taken = np.where(labels, labels.sum() / counts[1], (~labels).sum() / max(1, counts.get(0, 0)))
        tagger.calibrate(tagger.evidence(words, tagger.marginals(words)[0]), labels.astype(float), taken.min() / taken)
    return tagger


def score_toxicity(docs: DataFrame, tagger: SpanTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1) and ``passages`` of every text.

    ``passages`` lists the toxic ones as start:end in code points, joined by
    commas. A null text is an empty one: it has no passages and a low score.
    Repeated rows get equal results; columns other than the two named aren't read.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            score, passages = shared.value.score(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(score), pa.array(passages, pa.string())], ["id", "score", "passages"])

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(run, "id string, score double, passages string").withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
