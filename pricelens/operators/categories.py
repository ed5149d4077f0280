"""Give listings without a category the one that the rest of the row suggests.

A naive Bayes classifier is learned from the labelled listings: how often each
word, pair of neighbouring words, subcategory and brand goes with each category.
Its tables are counts made by Spark, and listings meet them in a join, so neither
the vocabulary nor the listings are ever in one place. Evidence is added up in
whole numbers, which makes the answers independent of the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import block_category
from pricelens.session import materialize

#: Weight of a feature's overall share against its counts within a category.
SMOOTHING = 0.5
#: Logarithms are kept as whole numbers of this size.
UNIT = 1_000_000


def category_features() -> Column:
    """What tells a listing's category: words and word pairs of its name, its subcategory and its brand."""
    words = F.filter(F.split("name_clean", r"[^\p{L}\p{M}]+"), lambda w: F.length(w) > 1)
    pairs = F.when(F.size(words) > 1, F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat(
        F.element_at(words, i), F.lit(" "), F.element_at(words, i + 1))))
    own = [F.when(c != "", F.array(F.concat(F.lit(kind), c))) for kind, c in
           (("subcategory:", block_category(F.col("subcategory"))), ("brand:", F.col("brand_clean")))]
    return F.array_distinct(F.concat(words, *(F.coalesce(x, F.array().cast("array<string>")) for x in (pairs, *own))))


def _points(c: Column) -> Column:
    return F.round(F.log(c) * UNIT).cast("long")


def suggest_categories(processed: DataFrame) -> DataFrame:
    """The likeliest category of every named row without one: ``row_ord``, ``category``, ``confidence``.

    Categories are trimmed and in lower case, as are those learned from, so
    spellings count together. ``confidence`` (0 to 1) is the category's
    probability among those that share a feature with the row. A row that
    shares none with any category gets the most frequent one, with its share
    of the labelled rows. Ties go to the first by name.
    """
    rows = processed.select("row_ord", "name_clean", block_category(F.col("category")).alias("category"), category_features().alias("features"))
    # Many rows list the same product, so each set of features is counted and judged once.
    known = materialize(rows.where("category != ''").groupBy("category", "features").agg(F.count("*").alias("n")))
    sizes = known.groupBy("category").agg(F.sum("n").alias("size"))
    total = known.agg(F.sum("n").alias("total"))
    each = known.select("category", "n", F.explode("features").alias("feature")).groupBy("feature", "category").agg(F.sum("n").alias("n"))
    shares = each.groupBy("feature").agg(F.sum("n").alias("seen"), F.collect_list(F.struct("category", "n")).alias("counts"))
    evidence = shares.withColumn("share", F.col("seen") / total.scalar()).select("feature", F.transform("counts", lambda c: F.struct(
        c["category"].alias("category"), _points(1 + c["n"] / (SMOOTHING * F.col("share"))).alias("points"))).alias("counts"))

    asked = materialize(rows.where("category = '' and name_clean != ''").select("row_ord", F.xxhash64("features").alias("item"), "features"))
    items = asked.select("item", "features").distinct().select("item", F.explode("features").alias("feature"))
    found = items.join(evidence, "feature").select("item", "feature", F.explode("counts").alias("c")).select("item", "feature", "c.*")
    features = items.join(shares.select("feature"), "feature").groupBy("item").agg(F.count("*").alias("k"))
    missing = _points(SMOOTHING / (F.col("size") + SMOOTHING))
    scores = found.groupBy("item", "category").agg(F.sum("points").alias("points")).join(sizes, "category").join(features, "item").select(
        "item", "category", (F.col("points") + _points(F.col("size")) + F.col("k") * missing).alias("points"))
    ranked = scores.groupBy("item").agg(F.array_sort(F.collect_list(F.struct((-F.col("points")).alias("behind"), "category"))).alias("order"))
    odds = F.aggregate("order", F.lit(0.0), lambda s, x: s + F.exp((F.col("order")[0]["behind"] - x["behind"]) / UNIT))
    best = ranked.select("item", F.col("order")[0]["category"].alias("category"), (1 / odds).alias("confidence"))

    usual = sizes.agg(F.max_by("category", F.struct("size", "category")).alias("usual"), (F.max("size") / F.sum("size")).alias("usual_share"))
    return asked.join(best, "item", "left").crossJoin(F.broadcast(usual)).where("usual is not null").select(
        "row_ord", F.coalesce("category", "usual").alias("category"), F.coalesce("confidence", "usual_share").alias("confidence"))


def fill_categories(processed: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Processed listings with suggested categories where they had none and the suggestion is likely enough."""
    found = suggest_categories(processed).where(F.col("confidence") >= min_confidence).select("row_ord", F.col("category").alias("suggested"))
    category = F.when(block_category(F.col("category")) != "", F.col("category")).otherwise(F.coalesce("suggested", "category"))
    return processed.join(found, "row_ord", "left").withColumn("category", category).select(*processed.columns)
