"""Language identification by cross-parsing.

Each language has a suffix automaton of some of its labelled text. A text is
parsed against each from left to right into the longest phrases that the
labelled text has. The language in which it needs the fewest phrases for its
length is the one it is most likely written in.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from pricelens.llm.hashing import slices, text_bytes
from pricelens.session import ship_library

#: Labelled text used for each language: at most so many characters, of documents cut to PER_DOCUMENT.
SAMPLE_CHARS = 60_000
PER_DOCUMENT = 1_000
LETTERS = 100
#: Texts are parsed in pieces of this length side by side; a phrase ends where its piece ends.
PIECE = 512
_NEW = 1 << 30


def suffix_automaton(symbols: list[int], size: int) -> np.ndarray:
    """Automaton that accepts every part of ``symbols``: next state per state and symbol, -1 for none."""
    step, link, length, last = [[-1] * size], [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append([-1] * size)
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and step[at][c] < 0:
            step[at][c] = new
            at = link[at]
        if at < 0:
            continue
        old = step[at][c]
        if length[old] > length[at] + 1:
            copy = len(step)
            step.append(step[old][:])
            length.append(length[at] + 1)
            link.append(link[old])
            link[old] = copy
            while at >= 0 and step[at][c] == old:
                step[at][c] = copy
                at = link[at]
            old = copy
        link[new] = old
    return np.array(step, np.int32)


class CrossParser:
    """Automata of all languages in one table, for parsing many texts at once."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        letters = [c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:LETTERS]]
        self.size = len(letters) + 2
        self.symbols = np.array([chr(c).isalpha() for c in range(0x110000)]).astype(np.uint8)
        for i, c in enumerate(letters):
            for form in {c, c.upper()}:
                if len(form) == 1:
                    self.symbols[ord(form)] = i + 2
        tables, self.roots, base = [], [], 0
        for language in self.languages:
            text = self.encode(samples[language])
            table = suffix_automaton(text.tolist(), self.size)
            # Where no phrase goes on, a new one starts with the same symbol; so does the first, at the root.
            start = np.maximum(table[0], 0)
            table = np.where(table >= 0, table + base, (start + base)[None, :] | _NEW)
            table[0] |= _NEW
            tables.append(table)
            self.roots.append(base)
            base += len(table)
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Symbols of a text: letters by frequency, 1 for rare letters, 0 for a run of anything else."""
        found = self.symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        return found[~_repeats(found)]

    def phrases(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases that each text needs in each language."""
        lengths = np.diff(bounds)
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = bounds[owner] + number * PIECE
        size = np.minimum(PIECE, bounds[owner + 1] - start)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        roots = np.array(self.roots, np.int32)[:, None]
        state, counts = np.repeat(roots, len(owner), 1), np.zeros((len(roots), len(owner)), np.int32)
        alive = np.searchsorted(-size, -np.arange(PIECE), side="left")
        for i in range(int(size[0]) if len(size) else 0):
            n = alive[i]
            reached = self.table[state[:, :n] * self.size + symbols[start[:n] + i]]
            counts[:, :n] += reached >> 30
            state[:, :n] = reached & (_NEW - 1)
        return np.array([np.bincount(owner, c, len(lengths)) for c in counts]).T

    def predict(self, column: pa.Array) -> tuple[list[str], list[float], list[float]]:
        """Language, score and mean phrase length of every text."""
        raw, offsets = text_bytes(column)
        points = np.zeros(len(raw) + 1, np.int64)
        np.cumsum((raw & 0xC0) != 0x80, out=points[1:])
        bounds = points[offsets]
        found = self.symbols[np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        repeats = _repeats(found)
        repeats[bounds[:-1][bounds[:-1] < len(found)]] = False
        kept = np.zeros(len(found) + 1, np.int64)
        np.cumsum(~repeats, out=kept[1:])
        letters = np.zeros(len(found) + 1, np.int64)
        np.cumsum(found > 0, out=letters[1:])
        bounds, letters = kept[bounds], letters[bounds[1:]] - letters[bounds[:-1]]
        length = np.maximum(1, np.diff(bounds))
        if not self.languages:
            return ["und"] * len(column), [0.0] * len(column), [0.0] * len(column)
        needed = self.phrases(found[~repeats], bounds)
        best = needed.argmin(axis=1)
        fewest = needed[np.arange(len(best)), best]
        rest = np.sort(needed, axis=1)[:, 1] if needed.shape[1] > 1 else length
        score = np.clip(1 - fewest / np.maximum(rest, 1), 0, 1)
        return ([self.languages[b] if n else "und" for b, n in zip(best, letters)], np.where(letters > 0, score, 0.0).tolist(),
                np.where(letters > 0, length / np.maximum(fewest, 1), 0.0).tolist())


def _repeats(symbols: np.ndarray) -> np.ndarray:
    out = np.zeros(len(symbols), bool)
    out[1:] = (symbols[1:] == 0) & (symbols[:-1] == 0)
    return out


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> CrossParser:
    """Build the parser from a bounded sample of each language's labelled texts, in the order of a hash.

    Texts that begin alike, as far as they are used, count once, so copies
    neither fill a sample nor push other texts out of it.
    """
    start = F.substring(text_col, 1, PER_DOCUMENT)
    texts = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(start).alias("h"), start.alias("text"))
    counts = texts.select("lang", "h").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    wanted = 4 * SAMPLE_CHARS // PER_DOCUMENT
    # Thinned out first, so that ranking a language with very many documents stays small.
    share = F.pmod("h", F.lit(1 << 30)) * F.col("n") < F.lit(float(1 << 30)) * wanted * 4
    few = texts.join(F.broadcast(counts), "lang").where(share).select("lang", "h", "text").distinct()
    ranked = few.withColumn("i", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))).where(F.col("i") <= wanted)
    samples: dict[str, str] = {}
    for row in ranked.orderBy("lang", "i").collect():
        if len(samples.get(row.lang, "")) < SAMPLE_CHARS:
            samples[row.lang] = samples.get(row.lang, "") + " " + row.text
    return CrossParser({k: v[:SAMPLE_CHARS] for k, v in samples.items()})


def identify_language(docs: DataFrame, parser: CrossParser, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``phrase_length`` to every row of ``docs``.

    ``lang_pred`` is one of the parser's languages, or ``und`` for a null
    text or one without letters. ``score`` (0 to 1) says how many fewer
    phrases it needs than the second best; ``phrase_length`` is the mean
    length of its phrases. Only the text is looked at, whole. Ties go to the
    first language by name. Columns of these names are replaced.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(parser)
    made = ["lang_pred", "score", "phrase_length"]
    kept = docs.drop(*made)
    text = kept.withColumn("_text", F.coalesce(text_col, F.lit("")))

    def run(batches):
        for batch in slices(batches, "_text", 1 << 20):
            names = batch.schema.names[:-1]
            found = shared.value.predict(batch.column(len(names)))
            yield pa.record_batch([*(batch.column(i) for i in range(len(names))), *map(pa.array, found)], [*names, *made])

    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("phrase_length", DoubleType())])
    return text.mapInArrow(run, schema)


def held_out(id_col: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
