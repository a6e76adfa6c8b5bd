"""Exact duplicates by Grace hashing: texts are dealt into buckets that each fit one hash table.

The shuffle writes the records to one spill file per bucket.  Buckets are
split by further hash bits until the texts of each fit into memory; then one
open-addressing table per bucket (a ``dict`` keyed by the whole text) finds the
equal ones.  Copies are merged by the same table before the shuffle, so a text
with very many copies travels once per task at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import WHITE_SPACE
from marketlens.sources.storage import checkpointed

BUCKET_BYTES = 64 << 20
_GROUP = "bucket int, content binary, text_sha256 string, keep_id long, group_size long"


def _merge_equal(room: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge rows of equal content, comparing all of it; a table over ``room`` bytes is passed on and begun anew."""

    def flush(table: dict[bytes, list]) -> pa.RecordBatch:
        found = list(table.values())
        columns = [
            pa.array([g[0] for g in found], pa.int32()),
            pa.array(table.keys(), pa.binary()),
            pa.array([g[1] for g in found], pa.string()),
            pa.array([g[2] for g in found], pa.int64()),
            pa.array([g[3] for g in found], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "content", "text_sha256", "keep_id", "group_size"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            for bucket, content, sha, keep_id, size in zip(*(column.to_pylist() for column in batch.columns)):
                group = table.get(content)
                if group is None:
                    table[content] = [bucket, sha, keep_id, size]
                    held += len(content)
                else:
                    group[2] = min(group[2], keep_id)
                    group[3] += size
            if held > room:
                yield flush(table)
                table, held = {}, 0
        if table:
            yield flush(table)

    return merge


def _bucket_bits(texts: DataFrame, bucket_bytes: int) -> int:
    """Hash bits to deal by: one more, again and again, while a bucket of several texts is too large."""
    bits = 0
    while True:
        buckets = texts.groupBy(F.shiftrightunsigned("hash", 63 - bits).alias("bucket")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")
        )
        largest = buckets.filter("n > 1").agg(F.max("bytes")).first()[0]
        if not largest or largest <= bucket_bytes:
            return bits
        bits += max(1, (largest // bucket_bytes).bit_length())


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text)``.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space; null counts as empty.  Of equal texts the one with
    the smallest doc_id is kept.  ``bucket_bytes`` bounds the text in one hash
    table; a longer single text has a bucket of its own.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    named = docs.select("doc_id", content.alias("content")).withColumn("text_sha256", F.sha2("content", 256))
    rows = checkpointed(named.select("doc_id", "text_sha256", F.octet_length("content").cast("long").alias("bytes")))

    # 63 bits of the digest, so that the shifts below never meet a sign
    hashed = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long") * 8
    texts = rows.groupBy("text_sha256").agg(F.max("bytes").alias("bytes")).withColumn("hash", hashed)
    bits = _bucket_bits(texts, bucket_bytes)

    bucket = F.shiftrightunsigned(hashed, 63 - bits).cast("int")
    records = named.select(
        bucket.alias("bucket"),
        F.col("content").cast("binary").alias("content"),
        "text_sha256",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    merged = records.mapInArrow(_merge_equal(bucket_bytes // 4), _GROUP)
    dealt = merged.repartitionById(1 << bits, F.col("bucket"))
    # A bucket fits its table by construction, so no group is passed on in parts.
    groups = dealt.mapInArrow(_merge_equal(1 << 62), _GROUP).select("text_sha256", "keep_id", "group_size")
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
