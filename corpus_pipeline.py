"""From raw documents to token ids: five stages, each written before the next begins.

``STAGES`` lists (name, function); each function takes (spark, docs, folder)
and returns the documents that it keeps. All but the last return the columns
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import jobs, language, lines, mixing, ngram_join, pieces
from pricelens.session import materialize

#: Texts whose phrases are shorter on average are in none of the known languages.
LEAST_PHRASE = 2.0


def _unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` doesn't have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or in a language that no labelled text is in."""
    parser = language.train(docs.where(~language.held_out("doc_id")))
    found = language.identify_language(docs, parser)
    return found.where((F.col("lang_pred") != "und") & (F.col("phrase_length") >= LEAST_PHRASE)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that nearly repeat another; documents of which nothing is left go."""
    found = lines.dedup_lines(docs).where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one row of it if it is repeated.

    Rows are told apart by a number of their own, so documents without an id
    take part as well; in a group they come after those with one.
    """
    number = _unused(docs, "number")
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"), F.col(number).alias("row"))
    found = ngram_join.similar_documents(rows.select(key.alias("key"), "text"), "key")
    stays = found.where(F.col("key.row") == F.col("component_id.row")).select(F.col("key.row").alias(number))
    return rows.join(stays, number, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    number, copies = _unused(docs, "number"), _unused(docs, "copies")
    # Repeated rows are numbered too, so that each is taken as often as it was drawn.
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()))
    taken = mixing.mix_sources(rows.select(F.col(number).alias("doc_id"), "text", "source")).where("copies > 0").select(
        F.col("doc_id").alias(number), F.col("copies").cast("int").alias(copies))
    return rows.join(taken, number).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document as SentencePiece ids."""
    return pieces.encode(docs, jobs.read_model()).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
