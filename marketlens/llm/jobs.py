"""The operators applied to a folder of tables: each job reads whole tables and returns a row per document or query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.centroids import centroid_clusters
from marketlens.llm.exact import exact_duplicates
from marketlens.llm.language import language, train_language_model
from marketlens.llm.mixing import words_taken
from marketlens.llm.neighbours import nearest_neighbours
from marketlens.llm.quality import quality_score, train_quality_model
from marketlens.llm.repeats import repeated_passages
from marketlens.llm.scoring import score_texts
from marketlens.llm.sentencepiece import encode_documents, model_path
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.tokenfiles import read_token_files, write_token_files
from marketlens.sources.storage import new_folder
from marketlens.sources.tables import read_table


def _held_out(parts: int) -> Column:
    """One document in ``parts`` is kept from learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 1


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, beside its source's target."""
    return words_taken(read_table(spark, data_dir, "documents"))


def pieces_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, model_path(), decoded="decoded")
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "decoded")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of four fifths of them."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~_held_out(5)).withColumn("held_out", _held_out(5))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").filter(~_held_out(3)))
    scored = docs.select("doc_id", _held_out(3).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as a file set, and list what its files hold."""
    path = new_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path, with_ids=False)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.filter(~_held_out(3)))
    found = docs.select("doc_id", _held_out(3).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, and how close the clusters are."""
    found = centroid_clusters(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda v: v.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs earlier in the corpus, and a digest of the rest."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
