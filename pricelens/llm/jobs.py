"""Ready-to-run jobs over a folder with the tables ``documents`` and ``embeddings``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (alignment, fingerprints, language, licences, lines, merkle, mixing, near_vectors,
                           ngram_join, personal_data, pieces, secret_scan, toxicity)

MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
#: Documents with this score or more are called toxic.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A tokenizer's file, by default the SentencePiece model, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat another."""
    return lines.dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def paragraph_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar word n-gram sets."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return licences.find_licences(_table(spark, folder, "documents"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    model = read_model()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.decode(pieces.encode(docs, model).drop("text"), model)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors of the same label."""
    return near_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is kept from training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", language.held_out("doc_id"))
    parser = language.train(docs.where("not held_out"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), parser).drop("text")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to the mix of sources."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", F.col("target"), "taken", "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, and whether each row still leads to its root.

    To show what the manifest detects, a fifth of the documents, picked by a
    hash of their ids, is checked with its text in lower case.
    """
    docs = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = merkle.build_manifest(docs.select(
        "doc_id", "source", merkle.row_digest(*columns, "text").alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, merkle.row_digest(*columns, changed)).alias("changed")),
        "source", "doc_id", "leaf")
    folded = F.element_at(merkle.copied_nodes("path", F.coalesce("changed", "leaf")), -1)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof("path"), 256).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """How byte-level and SentencePiece tokens correspond in every document."""
    return alignment.count_links(_table(spark, folder, "documents"), read_model(name=BYTE_MODEL), read_model())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, and where; a quarter of the documents is kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~language.held_out("doc_id")).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", language.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
