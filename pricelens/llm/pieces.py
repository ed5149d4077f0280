"""SentencePiece encoding and decoding of whole texts, each where it is read.

The neighbours of a word's lattice that together make a piece are its open
edges. A fold over them finds the path that the model takes. Models of merged
pairs do not take the path of the highest total score, so the fold follows
their rule instead: again and again it joins the two neighbours that make the
best piece. It takes a step in all new words of a slice at once, so words
need no table of their own, and no text is moved.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pricelens.llm.hashing import slices
from pricelens.session import ship_library

_WORD = re.compile("▁+[^▁]*|^[^▁]+")
#: Words of more characters are encoded by the model itself, as the fold takes a step per character.
LONGEST = 62
#: A task keeps the ids of at most about so many words, and starts anew when it has more.
FREQUENT = 300_000
_NONE = np.iinfo(np.int64).max


class Pieces:
    """A model's piece table, built from the bytes of its file so that tasks need no file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.vocab_size()
        names = self.model.id_to_piece(list(range(size)))
        usable = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        # Characters that only occur inside pieces get numbers after the model's ids; the last one is for all others.
        numbers = {names[i]: i for i in usable}
        for char in sorted({c for i in usable for c in names[i]} - numbers.keys()):
            numbers[char] = size + len(numbers) - len(usable)
        self.size, self.other = size, size + len(numbers) - len(usable)
        self.chars = np.full(0x110000, self.other, np.int64)
        for name, number in numbers.items():
            if len(name) == 1:
                self.chars[ord(name)] = number
        scores = {i: -self.model.get_score(i) for i in usable}
        places = {score: at for at, score in enumerate(sorted(set(scores.values())))}
        edges = sorted((numbers[names[i][:k]] * (self.other + 1) + numbers[names[i][k:]], i, places[scores[i]])
                       for i in usable for k in range(1, len(names[i])) if names[i][:k] in numbers and names[i][k:] in numbers)
        # The last edge is never found, so that searches stay inside the table.
        self.edges, self.joined, self.rank = np.array([*edges, (_NONE, 0, 0)], np.int64).T.copy()

    def _open(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of the edge that joins each two neighbours, or of the last one if they make no piece."""
        wanted = left * (self.other + 1) + right
        at = np.searchsorted(self.edges, wanted)
        return np.where(self.edges[at] == wanted, at, len(self.edges) - 1)

    def _fold(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces that are left of all words, the word of each, and the place of its first character."""
        last = len(self.edges) - 1
        piece, word, place = self.chars[codes], np.repeat(np.arange(len(sizes)), sizes), np.arange(len(codes))
        edge = np.full(len(codes), last)
        inner = np.flatnonzero(word[:-1] == word[1:])
        edge[inner] = self._open(piece[inner], piece[inner + 1])
        done = []
        while len(piece):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            # Of equally good pieces, the leftmost is made.
            order = np.where(edge == last, _NONE, self.rank[edge] << 32 | np.arange(len(edge)))
            best = np.minimum.reduceat(order, starts)
            going = best != _NONE
            stays = np.repeat(going, np.diff(np.append(starts, len(word))))
            done.append((piece[~stays], word[~stays], place[~stays]))
            at = best[going] & 0xFFFFFFFF
            piece[at] = self.joined[edge[at]]
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            piece, word, place, edge = piece[stays], word[stays], place[stays], edge[stays]
            edge[at] = last
            for left in (at[at > 0] - 1, at[at < len(word) - 1]):
                left = left[word[left] == word[left + 1]]
                edge[left] = self._open(piece[left], piece[left + 1])
        piece, word, place = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return piece[order], word[order], place[order]

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of every word, as the bytes of 32-bit integers."""
        short = [w if len(w) <= LONGEST else "" for w in words]
        codes = np.frombuffer("".join(short).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return [self._whole(w) for w in words]
        piece, word, place = self._fold(codes, np.array([len(w) for w in short]))
        # A character that is no piece is written as its bytes.
        spelled = {i: [self.bytes.get(b, 0) for b in chr(codes[place[i]]).encode()] for i in np.flatnonzero(piece >= self.size).tolist()}
        if spelled:
            counts = np.ones(len(piece), np.int64)
            counts[list(spelled)] = [len(x) for x in spelled.values()]
            piece, word = np.repeat(piece, counts), np.repeat(word, counts)
            piece[piece >= self.size] = [b for x in spelled.values() for b in x]
        ids, ends = piece.astype(np.int32).tobytes(), (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        return [ids[a:b] if s else self._whole(w) for w, s, a, b in zip(words, short, ends, ends[1:])]

    def _whole(self, word: str) -> bytes:
        return np.array(self.model.encode(word[1:].replace("▁", " ")), np.int32).tobytes()


def words_of(text: str | None) -> list[str]:
    """Words of a text with their spaces in front, as the model sees them."""
    return _WORD.findall("▁" + text.replace(" ", "▁")) if text else []


def encode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the ids of the whole text as the model encodes it.

    ``model`` holds the bytes of the model's file, which must take text as it
    is (no normalisation) and put a space in front. A null or empty text has
    no tokens; repeated rows get equal ones. A column named ``tokens`` is
    replaced and all others are kept.
    """
    ship_library(docs.sparkSession)
    shared, most = docs.sparkSession.sparkContext.broadcast(model), FREQUENT
    kept = docs.drop("tokens")
    at = [c.lower() for c in kept.columns].index(text_col.lower())
    name = kept.columns[at]

    def tokens(batches):
        pieces, known = Pieces(shared.value), {}
        for batch in slices(batches, name, 1 << 20):
            texts = [words_of(t) for t in batch.column(at).to_pylist()]
            if len(known) > most:
                known.clear()
            new = list(set().union(*texts) - known.keys())
            known.update(zip(new, pieces.ids_of(new)))
            rows = [b"".join([known[w] for w in words]) for words in texts]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), ids)], [*batch.schema.names, "tokens"])

    return kept.mapInArrow(tokens, StructType([*kept.schema.fields, StructField("tokens", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, model: bytes, tokens_col: str = "tokens", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its tokens stand for; null tokens give null."""
    ship_library(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kept = encoded.drop(out)
    at, made = kept.columns.index(tokens_col), []

    def run(batches):
        if not made:
            made.append(sentencepiece.SentencePieceProcessor(model_proto=shared.value))
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = [None if t is None else made[0].decode(t) for t in part.column(at).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, out])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(out, StringType())]))
