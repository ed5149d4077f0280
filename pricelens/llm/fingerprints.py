"""Fingerprints that tell how much two versions of a text share.

A fingerprint is an invertible Bloom lookup table of the digests of a text's
paragraphs. Each digest is added to three cells, which keep a count, the
exclusive or of the digests and that of their check values. Subtracting one
version's table from the other's cancels what they share; cells left with one
digest give it away, and removing it uncovers others. When the table is too
small for the difference, larger ones are tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.ordering import with_global_position
from pricelens.session import materialize

#: Cells of the table that a fingerprint shows, and how much larger each retry is.
CELLS = 24
GROWTH = 4
PIECE = 200
BLOCK = 12


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the text's lines; a line of over 200 characters counts by 200."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE}}}"), F.lit(0)), lambda p: F.xxhash64(p)))


def _placed(digest: Column, sign: Column, cells: int) -> Column:
    """A digest with its check value and its three cells, one in each third of the table."""
    third = cells // 3
    spread = F.xxhash64(digest, F.lit(cells))
    at = [(F.pmod(F.shiftrightunsigned(spread, 20 * i), F.lit(third)) + third * i).cast("int").alias(f"c{i}") for i in range(3)]
    return F.struct(digest.alias("digest"), sign.alias("n"), _check(digest).alias("check"), *at)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(7))


def _add(cell: Column, x: Column) -> Column:
    return F.struct((cell["n"] + x["n"]).alias("n"), cell["digest"].bitwiseXOR(x["digest"]).alias("digest"),
                    cell["check"].bitwiseXOR(x["check"]).alias("check"))


def _cells(placed: Column, cells: int) -> Column:
    """The table: counts added, digests and check values combined by exclusive or."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("check"))
    return F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(cells // 3 * t), F.lit(cells // 3 * (t + 1) - 1)), _gather(placed, f"c{t}", empty))
        for t in range(3))))


def _gather(placed: Column, third: str, empty: Column):
    return lambda i: F.aggregate(F.filter(placed, lambda x: x[third] == i), empty, _add)


def table(digests: Column, cells: int = CELLS) -> Column:
    """The fingerprint: count, digest and check value of each cell, in hexadecimal."""
    placed = F.array(F.transform(digests, lambda d: _placed(d, F.lit(1), cells)))
    made = F.flatten(F.transform(placed, lambda p: _cells(p, cells)))
    return F.array_join(F.transform(made, lambda c: F.concat_ws(
        ".", F.hex(c["n"]), F.hex(c["digest"]), F.hex(c["check"]))), " ")


def difference(left: Column, right: Column) -> Column:
    """Digests that only one side has, recovered from the subtracted tables; null if no table size gave them all.

    A table for many digests consists of blocks, with some twelve digests
    each on average, so the work grows with the texts and not with its
    square. A block that can't be resolved is tried again with more cells.
    """
    signed = F.concat(F.transform(left, lambda d: F.struct(d.alias("d"), F.lit(1).alias("s"))),
                      F.transform(right, lambda d: F.struct(d.alias("d"), F.lit(-1).alias("s"))))
    blocks = F.greatest(F.lit(1), F.ceil((F.size(left) + F.size(right)) / BLOCK).cast("int"))
    # The array of one holds the signed digests, so that they are put together once.
    return F.flatten(F.flatten(F.transform(F.array(signed), lambda all_: F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda b: _resolved(F.filter(all_, lambda x: F.pmod(x["d"], blocks) == b))))))


def _resolved(signed: Column) -> Column:
    """Digests left after subtracting those with sign -1 from those with sign 1, by peeling tables of growing size."""
    found = _peeled(signed, CELLS)
    for retry in range(1, 4):
        found = F.coalesce(found, _peeled(signed, CELLS * GROWTH**retry))
    return found


def _peeled(signed: Column, cells: int) -> Column:
    """The digests if a table of this size gives them all, else null."""
    longs = F.array().cast("array<bigint>")
    # Arrays of one hold what is used more than once, so that it is worked out once.
    start = F.transform(F.array(F.transform(signed, lambda x: _placed(x["d"], x["s"], cells))), lambda p: F.struct(
        _cells(p, cells).alias("cells"), longs.alias("found"), F.lit(True).alias("more")))

    def peel(a: Column, _: Column) -> Column:
        pure = F.array_distinct(F.transform(
            F.filter(a["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["digest"]))),
            lambda c: _placed(c["digest"], -c["n"], cells)))
        after = F.transform(F.array(pure), lambda p: F.struct(
            F.transform(a["cells"], lambda c, i: F.aggregate(
                F.filter(p, lambda x: (x["c0"] == i) | (x["c1"] == i) | (x["c2"] == i)), c, _add)).alias("cells"),
            F.concat(a["found"], F.transform(p, lambda x: x["digest"])).alias("found"), (F.size(p) > 0).alias("more")))
        return F.when(a["more"], F.get(after, F.lit(0))).otherwise(a)

    return F.aggregate(F.sequence(F.lit(1), F.lit(30)), F.get(start, F.lit(0)), peel, lambda a: F.when(
        F.forall(a["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0) & (c["check"] == 0)), a["found"]))


def likeness(left: Column, right: Column) -> Column:
    """Share of all distinct paragraphs that both texts have; 1 for two without any.

    Falls back on comparing the digests themselves should every table fail.
    """
    total = F.size(left) + F.size(right)
    apart = F.coalesce(F.size(difference(left, right)), total - 2 * F.size(F.array_intersect(left, right)))
    # The array of one holds the count, so that the peeling is done once.
    share = F.get(F.transform(F.array(apart), lambda n: (total - n) / (total + n).cast("double")), F.lit(0))
    return F.when(total == 0, 1.0).otherwise(share)


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edit replaces the second half of a text by the start of the next one
    by descending id, as a test of how the fingerprint follows changes.
    Returns per row the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text is an empty one. Rows with the same id follow each other by
    a hash of their text, and repeated rows get equal results. A null id
    comes last. A single row is its own next. Columns other than the two
    named are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("id", "text"))
    ids = texts.select("id", "row", F.length("text").alias("size")).distinct()
    placed = with_global_position(ids, [F.col("id").desc_nulls_last(), F.col("row")])
    placed = materialize(placed)
    count = placed.count()
    before = placed.select(((F.col("pos") % F.lit(max(1, count))) + 1).alias("pos"), F.col("row").alias("giver_to"),
                           F.floor(F.col("size") / 2).cast("int").alias("half"))
    chain = materialize(placed.select("pos", "id", "row").join(before, "pos").drop("pos"))

    # Both uses of the texts below need the same two columns, so Spark moves each text once.
    own = texts.select("row", "text").join(chain, "row").withColumn("digests", paragraph_digests(F.col("text")))
    given = own.select(F.col("giver_to").alias("row"), F.expr("left(text, half)").alias("start"),
                       F.col("digests").alias("next_digests")).dropDuplicates(["row"])
    size = F.length("text")
    both = own.select("id", "row", "text", "digests").join(given, "row").withColumn(
        "edited", F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), "start"))
    both = materialize(both.select(
        "id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "digests",
        paragraph_digests(F.col("edited")).alias("edited_digests"), "next_digests"))
    return both.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", table(F.col("digests")).alias("fingerprint"),
        table(F.col("edited_digests")).alias("edited_fingerprint"),
        likeness(F.col("digests"), F.col("edited_digests")).alias("near_edited"),
        likeness(F.col("digests"), F.col("next_digests")).alias("near_next"),
    )
