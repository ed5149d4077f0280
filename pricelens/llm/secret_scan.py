"""Find secrets in text: fixed patterns, and hard-to-guess values where credentials stand.

A value that follows a word for a credential is judged by what it would cost
to guess: the cheapest way to put it together from common words, dates,
repeats, keyboard walks and single characters, found by dynamic programming.
``pwd: summer2021`` is cheap and most likely an example; a random value of
the same length is not. Words are ranked by how many of the texts use them, so
ordinary words that happen to follow one for a credential are cheap as well.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.hashing import slices
from pricelens.session import materialize, ship_library

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT_WORDS = ("pwd", "passphrase", "passcode", "credential", "bearer", "private_key", "auth_key", "access_key",
                  "client_key", "login", "pin code")
_CONTEXT = re.compile(rf"""(?:{"|".join(_CONTEXT_WORDS)})s?["']?\x20*[:=\x20]\x20*["']?([!-~]+)""", re.ASCII | re.IGNORECASE)
#: Texts without any of these, in lower case, have no match.
_CUES = {_ASSIGN: ("password", "passwd", "secret", "token", "apikey", "api_key"), _CONTEXT: _CONTEXT_WORDS}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d", re.ASCII)
KINDS = ("assign", "access", "hex", "guess")

#: Words common in passwords and placeholders, most common first.
COMMON_WORDS = (
    "password", "the", "admin", "welcome", "login", "user", "test", "example", "secret", "love", "dragon", "monkey",
    "master", "hello", "football", "baseball", "shadow", "sunshine", "princess", "summer", "winter", "spring", "autumn",
    "letmein", "trustno", "access", "change", "changeme", "default", "guest", "root", "pass", "word", "your", "here",
    "none", "null", "true", "false", "value", "string", "key", "token", "insert", "placeholder", "sample", "demo",
    "company", "server", "system", "computer", "internet", "money", "flower", "orange", "banana", "purple", "silver",
    "and", "for", "with", "from", "that", "this", "not", "was", "are", "has", "have", "will", "can", "must", "should",
    "failed", "failure", "success", "successful", "successfully", "unsuccessful", "required", "requirements", "invalid",
    "incorrect", "expired", "expiration", "missing", "provided", "information", "credentials", "authentication",
    "authorization", "authenticated", "authorized", "unauthorized", "application", "applications", "account", "accounts",
    "administrator", "attempt", "attempts", "before", "after", "between", "because", "button", "certificate",
    "certificates", "certification", "configuration", "connection", "customer", "database", "details", "device", "directly",
    "disabled", "enabled", "encrypted", "encryption", "environment", "functionality", "generated", "generator", "identity",
    "immediately", "instructions", "management", "manager", "network", "notification", "permission", "permissions",
    "personal", "protected", "protection", "provider", "recovery", "registration", "request", "response", "restrictions",
    "screen", "security", "service", "services", "session", "settings", "somewhere", "something", "storage", "stored",
    "successive", "temporary", "through", "unknown", "username", "validation", "verification", "verified", "website",
)
#: Words of the corpus are listed if more than one in so many is this word, so there are fewer than that.
LISTED = 300_000
LONGEST_WORD = 20
_WORD = re.compile(rf"\b[a-z]{{3,{LONGEST_WORD}}}\b", re.ASCII)
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {pair for row in _ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}


def guess_bits(value: str, words: dict[str, int] | None = None) -> float:
    """Bits needed to guess ``value`` when its parts are guessed in the cheapest way.

    Linear in the length: each part ends where it can be no longer, except
    words, which have a bounded length.
    """
    words = _RANKS if words is None else words
    low, n = value.lower(), len(value)
    dates = {m.end(): m.start() for m in _DATE.finditer(value)}
    cost = [0.0] * (n + 1)
    same = walk = 0
    for i in range(1, n + 1):
        c = value[i - 1]
        best = cost[i - 1] + (math.log2(10) if c.isdigit() else math.log2(26) if c.isalpha() else math.log2(33))
        if i > 1 and low[i - 2] != low[i - 1]:
            same = i - 1
        if i > 1 and (low[i - 2], low[i - 1]) not in _NEXT:
            walk = i - 1
        if i - same >= 3:
            best = min(best, cost[same] + 6 + math.log2(i - same))
        if i - walk >= 3:
            best = min(best, cost[walk] + 7 + math.log2(i - walk))
        if i in dates:
            best = min(best, cost[dates[i]] + 15)
        for length in range(3, min(LONGEST_WORD, i) + 1):
            if (rank := words.get(low[i - length : i])) is not None:
                case = 0 if value[i - length : i].islower() else 1 if value[i - length + 1 : i].islower() else length
                best = min(best, cost[i - length] + 1 + math.log2(rank + 1) + case)
        cost[i] = best
    return cost[n]


_RANKS = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word is, apart from values that may be secrets."""
    for batch in slices(batches, "text", 4 << 20):
        found = Counter()
        for text in batch.column(0).to_pylist():
            low = text.lower()
            for pattern, group in ((_ASSIGN, 2), (_CONTEXT, 1)):
                if any(k in low for k in _CUES[pattern]):
                    low = pattern.sub(lambda m: m[0][: m.start(group) - m.start()], low)
            found.update(set(_WORD.findall(low)))
        yield pa.record_batch({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})


def ranked_words(texts: DataFrame) -> dict[str, int]:
    """Rank of the common words, then of those in at least two of the texts in column ``text``."""
    counts = materialize(texts.select("text").mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    listed = counts.where((F.col("n") > 1) & (F.col("n") * LISTED > total)).collect()
    words = dict.fromkeys([*COMMON_WORDS, *(r.word for r in sorted(listed, key=lambda r: (-r.n, r.word)))])
    return {w: i + 1 for i, w in enumerate(words)}


def secret_spans(text: str, min_bits: float, words: dict[str, int] | None = None) -> list[tuple[int, int, int, float]]:
    """All spans as (start, index of kind, end, bits), in order; bits are those of the value."""
    low, found = text.lower(), []
    if any(k in low for k in _CUES[_ASSIGN]):
        found += [(m.start(), 0, m.end(), guess_bits(m[2], words)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), guess_bits(m[0][4:], words)) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), guess_bits(m[0], words)) for m in _HEX.finditer(text)]
    if any(k in low for k in _CUES[_CONTEXT]):
        for m in _CONTEXT.finditer(text):
            if len(m[1]) >= 6 and (bits := guess_bits(m[1].strip("\"',;.()"), words)) >= min_bits:
                found.append((m.start(), 3, m.end(), bits))
    return sorted(found)


def _scan(min_bits: float, words: Broadcast, schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            columns = [[] for _ in range(6)]
            for text in batch.column(1).to_pylist():
                spans = secret_spans(text, min_bits, words.value)
                named = [f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in spans]
                base = ",".join(x for x, s in zip(named, spans) if s[1] < 3)
                row = [*(sum(s[1] == k for s in spans) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(),
                       ",".join(named), [s[3] for s in spans]]
                for column, x in zip(columns, row):
                    column.append(x)
            yield pa.record_batch([batch.column(0).cast(schema[0].type),
                                   *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema)

    return run


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bits: float = 40.0) -> DataFrame:
    """Secrets in every text.

    Returns per row the id; ``n_assign``, ``n_access`` and ``n_hex``, the
    counts of assigned values, access keys and long hexadecimal strings;
    ``base_sha256``, the hash of these spans; ``spans``, all spans as
    kind:start:end in code points, joined by commas, with those of kind
    ``guess`` where a credential's value costs ``min_bits`` or more; and
    ``bits``, the guess cost of each span's value.

    The cost of words depends on all texts: one that at least two of them use
    is cheaper than its letters. A null text is an empty one, and repeated rows
    get equal results. Columns other than the two named are not read.
    """
    ship_library(docs.sparkSession)
    kind = dict(docs.select(F.col(id_col).alias("id")).dtypes)["id"]
    schema = pa.schema([("id", pa.string()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
                        ("base_sha256", pa.string()), ("spans", pa.string()), ("bits", pa.list_(pa.float64()))])
    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = docs.sparkSession.sparkContext.broadcast(ranked_words(texts))
    found = texts.mapInArrow(
        _scan(min_bits, words, schema), "id string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, bits array<double>")
    return found.withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)
