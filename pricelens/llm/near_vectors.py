"""Near-duplicate vectors by spherical-cap filters.

Filter directions are a product code: a vector is cut into two halves, each
with its own random unit directions, and every pair of one direction from
each half is a filter. The best filters of a vector are read off the sorted
scores of its halves, without looking at all of them. Vectors meet in the
filters that both exceed, and each meeting is verified by cosine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.linking import components
from pricelens.session import materialize, ship_library

#: A vector is in each filter whose score is so close to its best. Two unit vectors of cosine 0.98 are 0.2
#: apart, so one direction's score differs by 0.2 / sqrt(dimensions) as a rule.
SLACK = 0.8
TILE = 512


def _directions(size: int, codes: int, half: int) -> np.ndarray:
    made = np.random.default_rng([size, codes, half]).standard_normal((codes, size))
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def filters_of(vector: np.ndarray, codes: int) -> np.ndarray:
    """Numbers of all filters within the slack of the vector's best."""
    unit = vector / np.linalg.norm(vector)
    cut = max(1, len(unit) // 2)
    left = _cached(cut, codes, 0) @ unit[:cut]
    right = _cached(len(unit) - cut, codes, 1) @ unit[cut:] if len(unit) > cut else np.zeros(1)
    slack = SLACK * math.sqrt(2) / math.sqrt(len(unit))
    order = np.argsort(-right)
    least = left.max() + right[order[0]] - slack
    return np.sort(np.concatenate([
        i * codes + order[: np.searchsorted(-right[order], left[i] - least, side="right")]
        for i in np.flatnonzero(left >= least - right[order[0]])
    ]))


_MADE: dict[tuple[int, int, int], np.ndarray] = {}


def _cached(size: int, codes: int, half: int) -> np.ndarray:
    if (size, codes, half) not in _MADE:
        _MADE[size, codes, half] = _directions(size, codes, half)
    return _MADE[size, codes, half]


def _decode(codes: int):
    def run(batches):
        for batch in batches:
            found = [filters_of(np.array(v, float), codes) for v in batch.column("vector").to_pylist()]
            yield batch.append_column("filters", pa.array(found, pa.list_(pa.int64())))

    return run


def _verify(least: float):
    """Links inside one filter's tile pair, counted only in the first filter that both vectors share."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        here, first, second = (k.as_py() for k in key[-3:])
        ids = rows["id"].to_numpy()
        tile, times = rows["tile"].to_numpy(), rows["times"].to_numpy()
        vectors = np.array(rows["vector"].to_pylist(), float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        filters = rows["filters"].to_pylist()
        known = {f: i for i, f in enumerate(sorted({f for fs in filters for f in fs if f < here}))}
        before = np.zeros((len(ids), len(known)), np.float32)
        for i, fs in enumerate(filters):
            before[i, [known[f] for f in fs if f < here]] = 1
        linked = vectors @ vectors.T >= least
        if first != second:
            linked &= tile[:, None] != tile[None, :]
        linked &= before @ before.T == 0
        np.fill_diagonal(linked, False)
        root, last = ids.copy(), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        keep = linked.any(axis=1)
        return pa.table({"id": ids[keep], "n": (linked @ times)[keep], "root": root[keep]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    least: float = 0.98, per_filter: int = 64,
) -> DataFrame:
    """Groups of vectors of the same label whose cosine is at least ``least``.

    Returns one row per vector: the id, ``n_links`` (other vectors linked to
    it), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether it is that one). The number of filters grows with the table, so
    that about ``per_filter`` vectors meet in each; fuller ones are cut into
    tiles that are compared pair by pair in tasks of their own.

    Vectors without label, null, empty, zero or with null or non-finite
    parts have no links; nor have vectors of different length. Equal
    vectors are verified once. Columns other than the three named are not
    read.
    """
    ship_library(vectors.sparkSession)
    parts = F.col("vector")
    sound = (F.size(parts) > 0) & F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = materialize(
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
        .withColumn("copy", F.when(F.col("label").isNotNull() & sound, F.xxhash64("label", "vector")))
    )
    single = rows.where("copy is not null").groupBy("copy").agg(
        F.min("id").alias("id"), F.count("*").alias("times"),
        F.first(F.xxhash64("label", F.size("vector"))).alias("space"), F.first("vector").alias("vector"))
    single = materialize(single)
    codes = max(8, math.ceil(math.sqrt(single.count() / per_filter) * 2))
    placed = materialize(single.select("id", "times", "space", "vector").mapInArrow(
        _decode(codes), "id long, times long, space long, vector array<double>, filters array<long>"))

    spread = placed.withColumn("filter", F.explode("filters"))
    tiles = spread.groupBy("space", "filter").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("n"))
    pairs = spread.join(tiles.where("n > 1").drop("n"), ["space", "filter"]).withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = pairs.withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")}).drop("other", "tiles")
    links = materialize(pairs.groupBy("space", "filter", "first", "second").applyInArrow(_verify(least), "id long, n long, root long"))

    groups = components(links, "id", "root")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = single.select("copy", "id", "times").join(counts, "id", "left").join(groups, "id", "left").select(
        "copy", (F.col("times") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.select("id", "copy").join(found, "copy", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
