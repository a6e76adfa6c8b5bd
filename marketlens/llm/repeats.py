"""Passages that already occur earlier in the corpus, found by sorting suffixes bucket by bucket.

A byte is repeated when it lies in a string of ``length`` bytes that also
starts earlier.  Sorting all suffixes of a corpus to see which agree that far
would take many times its size, so a difference cover decides most of them
first.  Its sample holds a few of every v positions, chosen so that any two
suffixes have sampled positions at one and the same distance below v:

* suffixes that agree on ``length`` bytes meet in two equal sampled strings, so
  a suffix without such a string nearby has no tie and is never sorted;
* ties that go on for v bytes more are settled by the order of the sampled
  strings, so the inside of a long repeat isn't sorted either.

The suffixes that remain are dealt to buckets by their first bytes, and each
bucket is sorted by itself.  Strings are compared by 64-bit fingerprints inside
a bucket of bounded size.

Texts stay where they are: they are packed into blocks, in a table bucketed by
block.  A block sends the fingerprints of the strings it asks about, each once,
and gets one bit for each, in the same order.  Every pass replays the block's
search with the answers so far.
"""

from __future__ import annotations

import uuid
from collections.abc import Generator, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.storage import checkpointed, new_folder

LENGTH = 100
BLOCK_BYTES = 4 << 20
#: Text whose suffixes share a bucket.
BUCKET_BYTES = 16 << 20
#: Difference covers: for each modulus, residues whose differences are all residues.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
#: Suffixes are dealt to buckets by so many first bytes.
PREFIX = 32
#: What blocks ask about, in order: whole texts, sampled strings, long sampled strings, suffixes.
QUESTIONS = 4

_SLICE = 1 << 18
_BLOCK = "block long, ids array<long>, sizes array<int>, text binary"
_ASKED = "bucket int, block long, keys binary, ids array<long>, counts array<int>"
_ANSWER = "question int, block long, bucket int, found binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def _packed(block_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a task in blocks, ordered by doc_id inside each (null first)."""
    first, made = TaskContext.get().partitionId() << 33, 0
    held: list[tuple[int | None, bytes]] = []

    def block() -> pa.RecordBatch:
        held.sort(key=lambda row: (row[0] is not None, row[0]))
        columns = [[first + made], [[i for i, _ in held]], [[len(t) for _, t in held]], [b"".join(t for _, t in held)]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "ids", "sizes", "text"])

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if held and size + len(text) > block_bytes:
                yield block()
                held, size, made = [], 0, made + 1
            held.append((doc_id, text))
            size += len(text)
    if held:
        yield block()


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number for each byte value, and the powers of an odd base and of its inverse modulo 2**64."""
    codes = np.random.default_rng(0).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    powers = []
    for factor in (base, pow(base, -1, 1 << 64)):
        power = np.full(size, factor, np.uint64)
        power[0] = 1
        powers.append(np.multiply.accumulate(power))
    return codes, *powers


def _fingerprints(text: np.ndarray, at: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For each width, 64-bit fingerprints of so many bytes from each of the ascending positions ``at``."""
    codes, powers, inverse = _tables(_SLICE + max(widths))
    out = [np.empty(len(at), np.uint64) for _ in widths]
    for low in range(0, len(text), _SLICE):
        a, b = np.searchsorted(at, [low, low + _SLICE])
        if a == b:
            continue
        part = text[low : low + _SLICE + max(widths)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * powers[: len(part)], out=sums[1:])
        start = at[a:b] - low
        for width, keys in zip(widths, out):
            h = (sums[start + width] - sums[start]) * inverse[start]
            h ^= h >> np.uint64(29)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            keys[a:b] = h ^ (h >> np.uint64(32))
    return out


def _within(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Whether a mark lies from ``before`` positions before each one up to ``after`` behind it."""
    total = np.zeros(before + len(marks) + after + 1, np.int32)
    np.cumsum(marks, out=total[before + 1 : before + len(marks) + 1])
    total[before + len(marks) + 1 :] = total[before + len(marks)]
    return total[before + after + 1 :] > total[: len(marks)]


#: Asked: position and fingerprint of each string, what deals it to a bucket, and whether only earlier places count.
Question = tuple[np.ndarray, np.ndarray, np.ndarray, bool]


def _seen(at: np.ndarray, keys: np.ndarray, dealt: np.ndarray, earlier: bool) -> Generator[Question, np.ndarray, np.ndarray]:
    """Which strings occur elsewhere, or only which occur earlier.  Equal strings of the block are asked about once."""
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
    first = np.minimum.reduceat(order, starts) if len(keys) else order
    several = np.diff(np.append(starts, len(keys))) > 1
    seen = np.ones(len(keys), bool)
    seen[first] = several & (not earlier)
    first = np.sort(first)
    seen[first] |= yield at[first], keys[first], dealt[first], earlier
    return seen


def _search(text: np.ndarray, sizes: np.ndarray, length: int) -> Generator[Question, np.ndarray, np.ndarray]:
    """Ask about the strings of a block, and return which of its bytes are repeated."""
    v = max(m for m in COVERS if m == 1 or m <= 0.6 * length)
    short, long, prefix = length - v + 1, length + v - 1, min(PREFIX, length - v + 1)
    ends = np.cumsum(sizes)
    whole = np.flatnonzero(sizes >= length)
    at = (ends - sizes)[whole]
    keys, dealt = (
        np.array([xxhash.xxh3_64_intdigest(text[a : a + n], seed) for a, n in zip(at, sizes[whole])], np.uint64)
        for seed in (0, 1)
    )
    copies = np.zeros(len(sizes), bool)
    copies[whole] = yield from _seen(at, keys, dealt, True)

    used = np.where(copies, 0, sizes)
    residues = np.isin(np.arange(v), COVERS[v])
    cover = np.resize(residues, max(sizes, default=0))

    def starts(width: int, marks: np.ndarray | None = None) -> np.ndarray:
        """Positions from which a text that isn't a copy has ``width`` more bytes."""
        full = np.zeros(len(text), bool)
        for end, size, n in zip(ends, sizes, used):
            if n >= width:
                full[end - size : end - width + 1] = True if marks is None else marks[: size - width + 1]
        return full

    at = np.flatnonzero(starts(short, cover))
    keys, dealt = _fingerprints(text, at, short, prefix)
    at = at[(yield from _seen(at, keys, dealt, False))]
    sampled = np.zeros(len(text), bool)
    sampled[at] = True

    at = np.flatnonzero(sampled & starts(long))
    keys, dealt = _fingerprints(text, at, long, prefix)
    at = at[(yield from _seen(at, keys, dealt, True))]
    settled = np.zeros(len(text), bool)
    settled[at] = True
    settled = _within(settled, v - 1, 0)

    at = np.flatnonzero(_within(sampled, 0, v - 1) & starts(length) & ~settled)
    keys, dealt = _fingerprints(text, at, length, prefix)
    settled[at[(yield from _seen(at, keys, dealt, True))]] = True
    return _within(settled, length - 1, 0) | np.repeat(copies, sizes)


def _replayed(row: dict, question: int, length: int, buckets: int) -> tuple:
    """What a block asks after all answers to earlier questions, and the bucket of each string; after the last, its result."""
    search = _search(np.frombuffer(row["text"], np.uint8), np.array(row["sizes"], np.int64), length)
    answers = sorted((a["question"], a["bucket"], a["found"]) for a in row["answers"] or [])
    asked = next(search)
    for now in range(question + 1):
        bucket = ((asked[2] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        if now == question:
            return asked, bucket
        counts = np.bincount(bucket, minlength=buckets)
        found = np.zeros(len(bucket), bool)
        for order, (_, b, bits) in zip(
            np.split(np.argsort(bucket, kind="stable"), np.cumsum(counts[counts > 0])), (a for a in answers if a[0] == now)
        ):
            found[order] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(order))
        try:
            asked = search.send(found)
        except StopIteration as end:
            return end.value
    raise ValueError(f"there are only {QUESTIONS} questions")


def _lists(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)


def _asking(question: int, length: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket the fingerprints that a block asks about, with the documents that they lie in."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            (at, keys, _, earlier), bucket = _replayed(row, question, length, buckets)
            if not len(at):
                continue
            order = np.argsort(bucket, kind="stable")
            bucket, keys = bucket[order], keys[order].astype("<u8" if earlier else "<u4")
            doc = np.searchsorted(np.cumsum(row["sizes"]), at, side="right")[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            runs = np.flatnonzero((np.diff(bucket, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0)) if earlier else starts
            first_run = np.searchsorted(runs, starts)
            columns = [
                pa.array(bucket[starts]),
                pa.array(np.full(len(starts), row["block"])),
                pa.array([part.tobytes() for part in np.split(keys, starts[1:])], pa.binary()),
                _lists(pa.array(row["ids"], pa.int64()).take(pa.array(doc[runs])), first_run),
                _lists(pa.array(np.diff(np.append(runs, len(keys))), pa.int32()), first_run),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "keys", "ids", "counts"])


def _compared(asked: pa.Table, question: int, earlier: bool) -> pa.Table:
    """Sort one bucket, and tell each block which of its strings other blocks hold, or hold in an earlier document."""
    parts = [np.frombuffer(k, "<u8" if earlier else "<u4") for k in asked["keys"].to_pylist()]
    keys = np.concatenate(parts)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    sizes = np.diff(np.append(starts, len(keys)))
    found = np.empty(len(keys), bool)
    if earlier:
        # documents of one id in two blocks are ordered by block
        ids = asked["ids"].combine_chunks().flatten()
        block = np.repeat(asked["block"].to_numpy(), [len(x) for x in asked["ids"]])
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        by_doc = np.lexsort((block, ids.fill_null(0).to_numpy(), known))
        place = np.empty(len(by_doc), np.int64)
        place[by_doc] = np.arange(len(by_doc))
        place = np.repeat(place, asked["counts"].combine_chunks().flatten().to_numpy())[order]
        found[order] = place > np.repeat(np.minimum.reduceat(place, starts), sizes)
    else:
        found[order] = np.repeat(sizes > 1, sizes)
    bits = [np.packbits(f).tobytes() for f in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
    same = pa.array(np.full(len(bits), question), pa.int32())
    return pa.table({"question": same, "block": asked["block"], "bucket": asked["bucket"], "found": pa.array(bits, pa.binary())})


def _results(length: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its repeated spans and what is left without them."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            removed = _replayed(row, QUESTIONS, length, buckets)
            text, rows, end = np.frombuffer(row["text"], np.uint8), [], 0
            for doc_id, size in zip(row["ids"], row["sizes"]):
                start, end = end, end + size
                gone = removed[start:end]
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                spans = [{"start": int(a), "end": int(b)} for a, b in edges]
                rows.append((doc_id, size, spans, text[start:end][~gone].tobytes() if spans else row["text"][start:end]))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), _SPANS, pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])


def repeated_passages(
    docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs(doc_id, text)``.

    ``spans`` are the maximal runs of bytes, in UTF-8, that are covered by
    strings of ``length`` bytes which also start earlier: in a document of
    smaller doc_id or before that place in the same one.  ``kept`` holds the
    other bytes.  Null texts count as empty; a null doc_id comes before all
    others, and rows of one doc_id have a fixed but arbitrary order.

    ``block_bytes`` bounds the text that a task holds at once (a longer single
    text is a block of its own), ``bucket_bytes`` that whose suffixes are
    sorted together.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(total // bucket_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = f"text_blocks_{uuid.uuid4().hex}"
    made = texts.mapInArrow(partial(_packed, block_bytes), _BLOCK).write.bucketBy(buckets, "block")
    made.option("path", new_folder(spark, "text-blocks")).option("compression", "zstd").saveAsTable(table)
    blocks = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # from the catalog; its files stay in the folder

    answers = spark.createDataFrame([], _ANSWER)

    def informed() -> DataFrame:
        """Blocks with all answers so far; only these are shuffled, not the texts."""
        known = answers.groupBy("block").agg(F.collect_list(F.struct("question", "bucket", "found")).alias("answers"))
        return blocks.join(known, "block", "left")

    def answered(question: int) -> DataFrame:
        asked = informed().mapInArrow(partial(_asking, question, length, buckets), _ASKED)
        return asked.groupBy("bucket").applyInArrow(lambda rows: _compared(rows, question, question != 1), _ANSWER)

    for question in range(QUESTIONS):
        answers = answers.unionAll(checkpointed(answered(question)))
    return informed().mapInArrow(partial(_results, length, buckets), _RESULT)
