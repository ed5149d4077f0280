"""Align the tokens that two tokenizers make of the same text, and count which tokens stand for each other.

Both tokenizers cut a text at byte offsets. Where both cut, a group ends; all
tokens of one tokenizer in a group are linked to all of the other's. The cuts
that both share are found with a galloping search: the shorter list drives, and
each of its offsets looks for its place in the longer one in steps that double,
then by halving the last step.

Documents are handled in chunks of bounded size. A chunk lists each pair of
linked ids once, with the number of its documents that have it, so the count
over the corpus moves chunks' lists instead of documents' links. Every document
keeps a row of its own with a share of that list, so no row is as large as a chunk.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.hashing import slices
from pricelens.session import materialize, ship_library

#: Bytes of text in a chunk. A longer text is a chunk of its own.
CHUNK = 4 << 20
#: A pair of ids is one number: the first times this, plus the second.
PAIR = 1 << 16
#: Groups with more links are counted by their distinct ids.
MANY_LINKS = 1 << 12


class ByteTokenizer:
    """A byte-level BPE tokenizer from its JSON file, with special tokens read as plain text."""

    #: How such a file's pre-tokenizer parts a text.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, file: bytes):
        model = json.loads(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t["content"] for t in model["added_tokens"]}
        vocab = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for token, i in vocab.items():
            self.tokens[i] = bytes(shown[c] for c in token)
        self._encoding = tiktoken.Encoding(
            "file", pat_str=self.PATTERN, mergeable_ranks={self.tokens[i]: i for i in vocab.values()}, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._encoding.encode_ordinary(t), np.int64) for t in texts]


class PieceTokenizer:
    """A SentencePiece tokenizer from its model file. It puts a space before each text by itself."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        ids = range(self._model.get_piece_size())
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else b"" if self._model.is_control(i) or self._model.is_unknown(i)
                       else p.replace("▁", " ").encode() for i in ids if (p := self._model.id_to_piece(i)) is not None]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._model.encode(t[1:]), np.int64) for t in texts]


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place of each value of ``short`` in ``long``: the first that isn't smaller.

    Both ascend, and ``long`` ends with a value no smaller than any in
    ``short``. The search begins at ``start``, which is no later than the
    place, doubles its step until it is past the value, then halves it.
    """
    low, high, step = start.copy(), start.copy(), 1
    ahead = np.flatnonzero(long[high] < short)
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, len(long) - 1)
        ahead = ahead[long[high[ahead]] < short[ahead]]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = long[middle] < short[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low


class Alignment:
    """The tokens of some texts under two tokenizers, cut into groups.

    ``sizes`` holds each text's number of tokens, ``ids`` the tokens of all
    texts in a row and ``last`` where each group's last token is among them;
    each has an entry for either tokenizer. A text has no tokens if it is null or
    empty, or if a tokenizer's tokens don't join to a space and the text.
    """

    def __init__(self, texts: list[str | None], tokenizers: tuple):
        spaced = [" " + t if t else "" for t in texts]
        whole = [t.encode() for t in spaced]
        found = [self._encode(tokenizer, spaced, whole) for tokenizer in tokenizers]
        kept = found[0][3] & found[1][3]
        self.ids, ends, self.sizes = [], [], []
        for ids, widths, sizes, _ in found:
            of_kept = np.repeat(kept, sizes)
            self.ids.append(ids[of_kept])
            ends.append(np.cumsum(widths[of_kept]))
            self.sizes.append(np.where(kept, sizes, 0))
        few, many = sorted((0, 1), key=lambda k: len(ends[k]))
        at = self._places(ends[few], ends[many], few, many)
        shared = ends[many][at] == ends[few] if len(at) else np.zeros(0, bool)
        self.last = [None, None]
        self.last[few], self.last[many] = np.flatnonzero(shared), at[shared]
        self.texts = np.repeat(np.arange(len(texts)), self.sizes[0])[self.last[0]]

    @staticmethod
    def _encode(tokenizer, texts: list[str], whole: list[bytes]) -> tuple[np.ndarray, ...]:
        lists = tokenizer.encode(texts)
        sizes = np.array([len(x) for x in lists], np.int64)
        ids = np.concatenate([np.zeros(0, np.int64), *lists])
        joined = pa.array(tokenizer.tokens, pa.large_binary()).take(pa.array(ids))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        data, stops = memoryview(joined.buffers()[2] or b"").cast("B"), offsets[np.cumsum(sizes)]
        same = [data[a:b] == w for a, b, w in zip([0, *stops[:-1]], stops, whole)]
        return ids, np.diff(offsets), sizes, np.array(same, bool)

    def _places(self, short: np.ndarray, long: np.ndarray, few: int, many: int) -> np.ndarray:
        """Where the ends of the shorter list are in the longer; each search starts where an earlier one of its text ended."""
        start = np.repeat(np.cumsum(self.sizes[many]) - self.sizes[many], self.sizes[few])
        coarse = gallop(short[::32], long, start[::32])
        return gallop(short, long, np.maximum(start, np.repeat(coarse, 32)[: len(short)]))

    def group_sizes(self) -> list[np.ndarray]:
        """Each group's number of tokens under either tokenizer."""
        return [np.diff(last, prepend=-1) for last in self.last]

    def group_texts(self, counts: tuple[int, int]) -> list[str]:
        """Every text's groups: ``1,2|3;4|5,6`` for tokens 1 and 2 beside 3, then 4 beside 5 and 6.

        ``counts`` are the numbers of ids that the tokenizers have.
        """
        marks = pa.array([f"{i}{mark}" for n, end in zip(counts, "|;") for i in range(n) for mark in ("," + end)], pa.large_string())
        order = np.empty(sum(map(len, self.ids)), np.int64)
        for k, (ids, last, size) in enumerate(zip(self.ids, self.last, self.group_sizes())):
            code = 2 * ids + 2 * counts[0] * k
            code[last] += 1
            other = self.last[1 - k] + 1 if k else self.last[1] + 1 - self.group_sizes()[1]
            order[np.arange(len(ids)) + np.repeat(other, size)] = code
        text = marks.take(pa.array(order))
        offsets = np.frombuffer(text.buffers()[1], np.int64) if len(order) else np.zeros(1, np.int64)
        data, stops = memoryview(text.buffers()[2] or b""), offsets[np.cumsum(self.sizes[0] + self.sizes[1])]
        return [str(data[a : max(a, b - 1)], "ascii") for a, b in zip([0, *stops[:-1]], stops)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct pairs of linked ids: the text, the pair as one number, and how often it is linked.

        A group with very many links is not written out: its distinct ids are
        paired, and their counts multiplied.
        """
        sizes, (a, b) = self.group_sizes(), self.ids
        n = sizes[0] * sizes[1]
        small = n <= MANY_LINKS
        first = [last - size + 1 for last, size in zip(self.last, sizes)]
        group = np.repeat(np.flatnonzero(small), n[small])
        k = np.arange(len(group)) - np.repeat(np.cumsum(n[small]) - n[small], n[small])
        keys = self.texts[group] << 32 | a[first[0][group] + k // sizes[1][group]] * PAIR + b[first[1][group] + k % sizes[1][group]]
        keys, times = np.unique(keys, return_counts=True)
        for g in np.flatnonzero(~small):
            (ua, na), (ub, nb) = (np.unique(ids[f[g] : last[g] + 1], return_counts=True) for ids, f, last in zip(self.ids, first, self.last))
            keys = np.concatenate([keys, self.texts[g] << 32 | (ua[:, None] * PAIR + ub).ravel()])
            times = np.concatenate([times, (na[:, None] * nb).ravel()])
        if not small.all():
            keys, at = np.unique(keys, return_inverse=True)
            times = np.bincount(at, times, len(keys)).astype(np.int64)
        return keys >> 32, keys & 0xFFFFFFFF, times


@lru_cache(maxsize=1)
def _tokenizers(byte_file: bytes, piece_file: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_file), PieceTokenizer(piece_file)


_LINKED = "id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
_ALIGNED = """chunk long, id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    pair array<int>, times array<long>, start int, pairs array<long>, docs array<long>"""


def _align_chunks(files):
    """One row per text: its figures, its pairs as places in its chunk's list, and a share of that list from ``start``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        first = TaskContext.get().partitionId() << 32
        for chunk, batch in enumerate(slices(batches, "text", CHUNK), first):
            found = Alignment(batch.column(1).to_pylist(), both)
            rows, sizes = batch.num_rows, found.group_sizes()
            text, pair, times = found.links()
            pairs, at, docs = np.unique(pair, return_inverse=True, return_counts=True)
            groups = found.group_texts(tuple(len(t.tokens) for t in both))
            own = np.append(0, np.cumsum(np.bincount(text, minlength=rows)))
            share = np.arange(rows + 1) * len(pairs) // rows
            columns = [np.full(rows, chunk), batch.column(0), *found.sizes, np.bincount(found.texts, minlength=rows),
                       np.bincount(found.texts, sizes[0] * sizes[1], rows).astype(np.int64),
                       [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                       _lists(own, at.astype(np.int32)), _lists(own, times),
                       share[:-1].astype(np.int32), _lists(share, pairs), _lists(share, docs)]
            yield pa.record_batch([pa.array(c) if isinstance(c, (list, np.ndarray)) else c for c in columns], _names(_ALIGNED))

    return run


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _add_counts(texts: pa.Table, marks: pa.Table) -> pa.Table:
    """The figures of a chunk's texts, from the corpus's count of each pair in its list."""
    at, n, top = (marks.column(name).to_numpy() for name in ("at", "n", "best"))
    count, best = np.zeros((2, at.max(initial=-1) + 1), np.int64)
    count[at], best[at] = n, top
    sizes = pc.list_value_length(texts.column("pair")).to_numpy()
    pair, times = (pc.list_flatten(texts.column(name)).to_numpy() for name in ("pair", "times"))
    text = np.repeat(np.arange(len(sizes)), sizes)
    for name, value in (("n_best", best), ("count_sum", count)):
        total = np.zeros(len(sizes), np.int64)
        np.add.at(total, text, times * value[pair])
        texts = texts.append_column(name, pa.array(total))
    return texts.select(_names(_LINKED))


def count_links(docs: DataFrame, byte_file: bytes, piece_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every text, and how usual these correspondences are.

    ``byte_file`` is the JSON file of a byte-level BPE tokenizer and
    ``piece_file`` a SentencePiece model; see :class:`Alignment` for groups and
    links. Returns the id and, per row, the numbers of tokens, ``n_a`` and
    ``n_b``; ``n_groups``; ``n_links``; ``n_best``, how many links are those
    that their first token has in the most documents, ties included;
    ``count_sum``, the sum over the links of the documents that have them; and
    ``groups_sha256``, a hash of the groups as :func:`token_groups` writes them.

    Null and empty texts, and texts that a tokenizer doesn't keep whole, have
    zeros and an empty hash. Repeated rows count as documents of their own.
    Columns other than the two named are not read.
    """
    kind, texts, files = _prepare(docs, byte_file, piece_file, id_col, text_col)
    aligned = materialize(texts.mapInArrow(_align_chunks(files), _ALIGNED))
    listed = aligned.select("chunk", "start", F.posexplode(F.arrays_zip("pairs", "docs")).alias("i", "p")).select(
        F.col("chunk").alias("of"), (F.col("start") + F.col("i")).alias("at"), "p.*")
    counts = materialize(listed.groupBy("pairs").agg(F.sum("docs").alias("n")))
    first = F.floor(F.col("pairs") / PAIR)
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    marked = counts.withColumn("a", first).join(best, "a").select("pairs", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    marks = listed.join(marked, "pairs").select("of", "at", "n", "best")
    found = aligned.drop("start", "pairs", "docs").groupBy("chunk").cogroup(marks.groupBy("of")).applyInArrow(_add_counts, _LINKED)
    return found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def token_groups(docs: DataFrame, byte_file: bytes, piece_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The aligned tokens of every text: the id and ``groups``, as :meth:`Alignment.group_texts` writes them."""
    kind, texts, files = _prepare(docs, byte_file, piece_file, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*files.value)
        for batch in slices(batches, "text", CHUNK):
            groups = Alignment(batch.column(1).to_pylist(), both).group_texts(tuple(len(t.tokens) for t in both))
            yield pa.record_batch([batch.column(0), pa.array(groups, pa.string())], ["id", "groups"])

    found = texts.mapInArrow(run, "id string, groups string")
    return found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def _prepare(docs: DataFrame, byte_file: bytes, piece_file: bytes, id_col: str, text_col: str) -> tuple:
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    return kind, texts, docs.sparkSession.sparkContext.broadcast((byte_file, piece_file))
