"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The join is exact and works on a token-group matrix. Documents with equal
sets are one item. Items are first partitioned into groups of similar ones:
each is compared with one pivot per MinHash value. The matrix then holds,
for each token of a group's union, the groups that have it; a query item
counts the tokens it shares with each other group, which bounds its overlap
with any member, and only groups that reach the bound are opened and their
members compared.

Only the rarest tokens of each item are needed. An item of n tokens shares
at least m = ceil(t n) of them with any partner at similarity t. Of its
first n - m + k tokens in a fixed order, k or more are therefore shared, and
two partners have the first of these in common. The order puts tokens that
many documents repeat last, so a widely copied passage brings together only
documents that consist mostly of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.hashing import SPACE, mix, shingle_sets, slices, text_bytes, word_hashes
from pricelens.llm.linking import broadcast_if_small, components, pivot_pairs
from pricelens.session import materialize, ship_library

MINHASHES = 4
#: Tokens placed last in the order for being frequent: at most so many, the most frequent ones.
COMMON_TOKENS = 1_000_000
COMMON_FROM = 16
_COUNT_AT = 4_000_000


def _set_key(tokens: np.ndarray) -> int:
    return int(mix(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].astype(np.int64))


def _sets(batch: pa.RecordBatch, column: str, width: int) -> Iterator[np.ndarray]:
    words, first = word_hashes(*text_bytes(batch.column(batch.schema.get_field_index(column))), SPACE)
    return shingle_sets(words, first, width)


def _repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    return tokens[counts > 1].view(np.int64), counts[counts > 1]


def _describe(width: int, schema: pa.Schema):
    """Size, key and MinHash values of every set; now and then the tokens that repeat among them."""
    seeds = mix(np.arange(1, MINHASHES + 1, dtype=np.uint64))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in slices(batches, "text"):
            sizes, keys, hashes = [], [], []
            for tokens in _sets(batch, "text", width):
                sizes.append(len(tokens))
                keys.append(_set_key(tokens))
                hashes.append([int(mix(tokens ^ s).min().astype(np.int64)) for s in seeds] if len(tokens) else None)
                held.append(tokens)
                total += len(tokens)
            rows = [batch.column(0), sizes, keys, hashes, pa.nulls(len(sizes)), pa.nulls(len(sizes))]
            yield pa.record_batch([pa.array(x, f.type) if isinstance(x, list) else x.cast(f.type)
                                   for x, f in zip(rows, schema)], schema)
            if total >= _COUNT_AT:
                yield _common_row(held, schema)
                held, total = [], 0
        if held:
            yield _common_row(held, schema)

    return run


def _common_row(sets: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    tokens, counts = _repeated(sets)
    return pa.record_batch([pa.array([x], f.type) for x, f in
                            zip([None, None, None, None, tokens, counts], schema)], schema)


def _rarest(width: int, percent: int, common: np.ndarray, rank: np.ndarray):
    """The first tokens of every distinct set, with the number ``need`` that a partner must share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            out, keys, needs = [], [], []
            for tokens in _sets(batch, "text", width):
                key, n = _set_key(tokens), len(tokens)
                if not n or key in seen:
                    continue
                seen.add(key)
                need = max(1, n // 20)
                length = n - -(-percent * n // 100) + need
                at = np.minimum(np.searchsorted(common, tokens), max(0, len(common) - 1))
                late = common[at] == tokens if len(common) else np.zeros(n, bool)
                first = tokens[~late][:length]
                if len(first) < length:
                    last = tokens[late]
                    first = np.concatenate([first, last[np.argsort(rank[at[late]])][: length - len(first)]])
                out.append(first)
                keys.append(key)
                needs.append(need)
            if len(seen) > 1_000_000:
                seen.clear()
            if out:
                each = [len(x) for x in out]
                yield pa.record_batch({"key": pa.array(np.concatenate(out).view(np.int64)),
                                       "id": pa.array(np.repeat(np.array(keys, np.int64), each)),
                                       "need": pa.array(np.repeat(np.array(needs, np.int32), each))})

    return run


def _similar(width: int, percent: int):
    """Pairs of texts whose sets reach the similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            left = list(_sets(batch, "text_a", width))
            keep = []
            for a, b in zip(left, (s for part in slices([batch], "text_b") for s in _sets(part, "text_b", width))):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, texts: DataFrame, owners: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that reach the similarity. ``owners`` names a row of ``texts`` for each set."""
    pairs = materialize(pairs)
    wanted = broadcast_if_small(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(owners, "id").select("id", "row")
    )
    found = materialize(texts.join(wanted, "row").select("id", "text").dropDuplicates(["id"]))
    both = (
        pairs.join(found.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(found.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return materialize(both.mapInArrow(_similar(width, percent), "b long, a long").select("a", "b"))


def _candidates(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of items of different groups, where the first may reach the overlap with the other's group."""
    own = materialize(
        postings.join(groups, "id", "left")
        .select("key", "id", "need", F.coalesce("component_id", "id").alias("g"))
    )
    matrix = own.groupBy("key", "g").agg(F.min("need").alias("group_need"))
    shared = matrix.groupBy("key").agg(F.min("g").alias("g0"), F.max("g").alias("g1")).where("g0 < g1").select("key")
    matrix = matrix.join(shared, "key")
    opened = (
        own.join(shared, "key", "left_semi").join(matrix.withColumnRenamed("g", "other"), "key").where("g > other")
        .groupBy("id", "other").agg(F.count("*").alias("n"), F.min(F.least("need", "group_need")).alias("least"))
        .where("n >= least")
    )
    members = own.select(F.col("g").alias("other"), F.col("id").alias("b")).distinct()
    return opened.join(members, "other").select(F.col("id").alias("a"), "b")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Connected groups of documents with 100 * |A n B| >= percent * |A u B|.

    A document's set has its distinct runs of ``width`` words (A-Z as a-z,
    words parted by ASCII white space), or its whole word sequence if it is
    shorter. Returns one row per document: the id, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.

    Documents without words, or with a null text, have size 0 and no links.
    Repeated rows are copies of each other and each gets its row. A null id
    is kept, and never names a group unless all its members lack one.
    Columns other than the two named are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"),
    )
    kind = dict(docs.select(F.col(id_col).alias("doc")).dtypes)["doc"]
    schema = pa.schema([("row", pa.int64()), ("n", pa.int64()), ("id", pa.int64()), ("hashes", pa.list_(pa.int64())),
                        ("tokens", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
    described = materialize(
        texts.select("row", "text").mapInArrow(
            _describe(width, schema),
            "row long, n long, id long, hashes array<long>, tokens array<long>, counts array<long>")
    )
    sets = described.where("n is not null")
    owners = sets.where("n > 0").groupBy("id").agg(F.min("row").alias("row"))

    members = sets.where("n > 0").select(F.posexplode("hashes").alias("i", "h"), "id").select(
        F.xxhash64("i", "h").alias("key"), "id").distinct()
    close = _links(pivot_pairs(members), texts, owners, width, percent)

    common = (
        described.where("tokens is not null").select(F.explode(F.arrays_zip("tokens", "counts")).alias("x"))
        .groupBy("x.tokens").agg(F.sum("x.counts").alias("n")).where(F.col("n") >= COMMON_FROM)
        .orderBy(F.desc("n"), "tokens").limit(COMMON_TOKENS).toPandas()
    )
    tokens = common["tokens"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    rank = np.arange(len(tokens), 0, -1)[order]
    shared = spark.sparkContext.broadcast((tokens[order], rank))
    rarest = texts.select("text").mapInArrow(
        lambda batches: _rarest(width, percent, *shared.value)(batches), "key long, id long, need int")
    each = Window.partitionBy("key")
    postings = (
        rarest.withColumns({"lo": F.min("id").over(each), "hi": F.max("id").over(each)})
        .where("lo < hi").select("key", "id", "need")
    )
    far = _links(_candidates(postings, components(close)), texts, owners, width, percent)

    groups = components(close.union(far)).withColumnRenamed("component_id", "g")
    placed = materialize(
        texts.select("doc", "row").join(sets.select("row", "n", "id").dropDuplicates(["row"]), "row")
        .join(groups, "id", "left")
        .select("doc", "n", F.when(F.col("n") > 0, F.coalesce("g", "id")).alias("g"))
    )
    least = placed.where("g is not null").groupBy("g").agg(F.min("doc").alias("component_id"))
    return placed.join(least, "g", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc").cast(kind).alias("component_id"),
    )
