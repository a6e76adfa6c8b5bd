"""Token ids in compact binary form, with quick access to single documents.

A file set is a folder with two Parquet tables.  ``blocks`` has one row per run
of consecutive documents: their ids, each document compressed on its own, and
an index of where each one lies.  ``dictionary`` holds the Zstandard dictionary
that all of them share; short documents compress well only with it.  Blocks
name it by its hash, so ids are never read with the wrong one.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 8 << 20
DICTIONARY_SAMPLE = 2000
DICTIONARY_BYTES = 64 << 10
_SAMPLE_BYTES = 16 << 10
_CACHED = 1_000_000
_LONG_GAP = re.compile(r"\s\s(\s|\Z)")
# Between a Latin letter and ASCII punctuation; an apostrophe may belong to the letters after it.
_LETTER, _MARK = "[A-Za-zÀ-ÖØ-öø-ɏ]", r"!-&(-/:-@\[-`{-~"
_SEAM = re.compile(f"(?<={_LETTER})(?=['{_MARK}])|(?<=[{_MARK}])(?={_LETTER})")
_ID = np.dtype("<u4")
_INDEX = "array<struct<doc_id: long, offset: int, size: int, n_tokens: int>>"
_BLOCKS = f"block long, dictionary string, first_doc_id long, last_doc_id long, n_tokens long, documents {_INDEX}, data binary"


class IdEncoder:
    """Ids of whole texts by a ``tokenizers`` file, as little-endian 32-bit integers with an end id.

    A byte-level tokenizer never joins a word to the space after it, nor letters
    to punctuation, so a text is cut there and each different part is encoded
    once.  Texts with longer gaps, which are tokens of their own, or with an added
    token of the file, which is found before any cut, are encoded in one piece.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = tokenizer_file

    def __reduce__(self) -> tuple:
        return _worker_encoder, (self.tokenizer_file,)

    @cached_property
    def _words(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _parts(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_file(self.tokenizer_file)

    @cached_property
    def _added(self) -> list[str]:
        return [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space."""
        cut = [_SEAM.split(" " + word) for word in words]
        parts = self._parts
        if len(parts) > _CACHED:
            parts.clear()
        new = list({part for word in cut for part in word if part not in parts})
        parts.update(zip(new, self._ids(new)))
        self._words.update(zip(words, [b"".join([parts[part] for part in word]) for word in cut]))

    def encode(self, text: str | None) -> bytes:
        """Null counts as empty: the end id alone."""
        end = array("I", [END_ID]).tobytes()
        if not text:
            return end
        if _LONG_GAP.search(text) or any(token in text for token in self._added):
            return self._ids([text])[0] + end
        first, *rest = text.split(" ")
        known = self._words
        if len(known) > _CACHED:
            known.clear()
        if new := list(set(rest).difference(known)):
            self._learn(new)
        return b"".join([*self._ids([first]), *[known[word] for word in rest], end])


@cache
def _worker_encoder(tokenizer_file: str) -> IdEncoder:
    """The encoder of a Python worker: what one task has encoded, the next ones need not."""
    return IdEncoder(tokenizer_file)


def _train_dictionary(docs: DataFrame, encoder: IdEncoder, sample: int, size: int) -> bytes:
    """A dictionary from the first ids of at most ``sample`` documents, picked by a hash of doc_id."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    start = F.pandas_udf(lambda texts: texts.map(lambda t: encoder.encode(t)[:_SAMPLE_BYTES]), "binary")
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most ``sample`` numbers
    samples = [bytes(row.ids) for row in sorted(texts.select("doc_id", start("text").alias("ids")).collect())]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    sample: int = DICTIONARY_SAMPLE,
    dictionary_bytes: int = DICTIONARY_BYTES,
    level: int = 3,
) -> None:
    """Encode ``docs(doc_id, text)`` and write a file set to ``path`` in ascending doc_id order.

    Null and empty texts are documents of one end id.  Blocks are numbered in
    document order.  A task that is run again writes the same rows, and Spark
    publishes only complete ones.
    """
    encoder = IdEncoder(tokenizer_file)
    shared = _train_dictionary(docs, encoder, sample, dictionary_bytes)
    name = hashlib.sha256(shared).hexdigest()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(shared)).compress
        number = TaskContext.get().partitionId() << 32
        index, data, held = [], [], 0

        def block() -> pd.DataFrame:
            tokens = sum(entry["n_tokens"] for entry in index)
            row = [number, name, index[0]["doc_id"], index[-1]["doc_id"], tokens, index, b"".join(data)]
            return pd.DataFrame([row], columns=["block", "dictionary", "first_doc_id", "last_doc_id", "n_tokens", "documents", "data"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text)
                frame = compress(ids)
                index.append({"doc_id": doc_id, "offset": held, "size": len(frame), "n_tokens": len(ids) // _ID.itemsize})
                data.append(frame)
                held += len(frame)
                if len(index) == BLOCK_DOCUMENTS or held >= BLOCK_BYTES:
                    yield block()
                    number, index, data, held = number + 1, [], [], 0
        if index:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    spark = docs.sparkSession
    spark.createDataFrame([(name, bytearray(shared))], "dictionary string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, bytes]]:
    dictionaries = {row.dictionary: bytes(row.data) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    return spark.read.parquet(f"{path}/blocks"), dictionaries


def _frames(row, dictionaries: dict[str, bytes], wanted: int | None = None) -> Iterator[tuple[int, bytes]]:
    decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionaries[row.dictionary])).decompress
    for entry in row.documents:
        if wanted is None or entry["doc_id"] == wanted:
            yield entry["doc_id"], decompress(row.data[entry["offset"] : entry["offset"] + entry["size"]])


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document: reads its block and decompresses nothing else; None if there is no such document."""
    blocks, dictionaries = _open(spark, path)
    for row in blocks.filter((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id)).toLocalIterator():
        for _, ids in _frames(row, dictionaries, doc_id):
            return np.frombuffer(ids, _ID)
    return None


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of every document; ``start`` counts the ids of all before it.

    ``ids_crc32`` is the checksum of the ids as stored.  Without ``with_ids``
    the column ``ids`` is left out.
    """
    blocks, dictionaries = _open(spark, path)
    # one row per block of documents
    upto = F.sum("n_tokens").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, 0))
    starts = blocks.select("block", "n_tokens").select("block", (upto - F.col("n_tokens")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                doc_ids, found = zip(*_frames(row, dictionaries))
                sizes = np.array([len(ids) // _ID.itemsize for ids in found])
                out = pd.DataFrame({"doc_id": doc_ids, "start": row.start + np.cumsum(sizes) - sizes, "n_tokens": sizes})
                out["ids_crc32"] = [zlib.crc32(ids) for ids in found]
                yield out.assign(ids=[np.frombuffer(ids, _ID) for ids in found]) if with_ids else out

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    placed = blocks.select("block", "dictionary", "documents", "data").join(starts, "block")
    return placed.mapInPandas(documents, schema)
