"""From raw documents to token ids for training: filter, de-duplicate, mix, encode.

Each stage is a function of (spark, docs, data_dir) to a DataFrame.  Its result
is written as Parquet and read again as the next stage's documents.  The ids of
copies grow with the corpus, so they are merged with the documents and never
broadcast, which would pass them through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.exact import exact_duplicates
from marketlens.llm.mixing import mixed_documents
from marketlens.llm.quality import quality_score, train_quality_model
from marketlens.llm.sentencepiece import encode_documents, model_path
from marketlens.llm.simhash import near_duplicates
from marketlens.sources.storage import new_folder
from marketlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    copies = exact_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    copies = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the proportions that the sources' weights ask for."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return encode_documents(docs.select("doc_id", "source", "text"), model_path()).drop("text")


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_by_source),
    ("encode", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; intermediate tables go to the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
