"""Near-duplicates by SimHash: fingerprints within a few bits, found through anchor points.

Every 64-bit fingerprint is cut into two halves.  Two fingerprints that differ
in at most three bits differ in at most one bit in one of the halves.  The
anchors of a half are the code words of the Hamming code over 31 of its bits, a
perfect covering code: each value lies within one bit of exactly one anchor,
its home.  A value that is replicated to all anchors within two bits (covering
radius plus threshold) therefore meets every value within one bit at that
value's home, and only there are pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.text import words
from marketlens.sources.storage import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles: a bit is set if over half of the shingles' hashes set it."""
    found = words(text)
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(shingle_words))) if len(found) >= shingle_words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit column; zero for null and wordless texts."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(prints.view(np.int64))

    return of(text)


def _syndrome(half: Column) -> Column:
    """Of the lowest 31 bits of a half: the exclusive or of the positions, from 1, of the bits set (0 at an anchor).

    Bit k of it is the parity of the bits whose position has bit k set.
    """
    total = F.lit(0).cast("long")
    for k in range(5):
        mask = sum(1 << (position - 1) for position in range(1, 32) if position >> k & 1)
        total = total + F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)).cast("long"), k)
    return total


def _anchored(prints: DataFrame) -> DataFrame:
    """``(half, anchor, print, home)``: each fingerprint at all anchors within two bits of either half."""
    low31 = F.lit((1 << 31) - 1)
    halves = prints.select(
        "print",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("half"), F.col("print").bitwiseAND(low31).alias("bits")),
                F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("print", 32).bitwiseAND(low31).alias("bits")),
            )
        ).alias("h"),
    ).select("print", "h.half", "h.bits")
    halves = halves.withColumn("off", _syndrome(F.col("bits")))

    def bit(position: Column) -> Column:
        # position 0 stands for no bit
        return F.when(position == 0, F.lit(0).cast("long")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("long"), (position - 1).cast("int"))
        )

    # Two flips i and j lead to an anchor where i xor j is the syndrome; i = 0 is the single flip to the home.
    flips = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i < i.bitwiseXOR(F.col("off").cast("int")))
    flips = F.when(F.col("off") == 0, F.array(F.lit(0))).otherwise(flips)
    reached = halves.withColumn("i", F.explode(flips))
    other = F.col("i").bitwiseXOR(F.col("off").cast("int"))
    anchor = F.col("bits").bitwiseXOR(bit(F.col("i"))).bitwiseXOR(bit(other))
    return reached.select("half", anchor.alias("anchor"), "print", (F.col("i") == 0).alias("home"))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: pairs of different values of ``print`` that differ in at most ``max_bits`` (up to 3) bits.

    ``prints`` holds each fingerprint once.  Candidates meet at an anchor of
    half the bits and are compared there; a crowded anchor is an ordinary
    skewed join key, whose rows Spark splits over tasks.  Pairs may repeat.
    Tables with a row for each fingerprint grow with the corpus, so they are
    merged and never broadcast, which would pass them through the driver.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves cover thresholds up to 3 bits")
    placed = _anchored(prints)
    home = placed.filter("home").select("half", "anchor", F.col("print").alias("a"))
    near = placed.select("half", "anchor", F.col("print").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.hint("merge").join(near, ["half", "anchor"]).filter((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id reached over
    links.  Null, empty and wordless texts have fingerprint zero and are
    linked like any other.  Documents with one fingerprint are counted as one
    node, so the size of a group of copies does not matter.
    """
    prints = checkpointed(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    pairs = close_pairs(nodes.select("print"), max_bits)
    links = pairs.join(nodes.select(F.col("print").alias("a"), F.col("node").alias("from")).hint("merge"), "a").join(
        nodes.select(F.col("print").alias("b"), F.col("node").alias("to")).hint("merge"), "b"
    )
    components = connected_components(links.select(F.col("from").alias("a"), F.col("to").alias("b")))
    nodes = nodes.join(components.hint("merge"), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(nodes.hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
