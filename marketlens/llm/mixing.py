"""Mixing sources to target weights, with DataFrame operations only.

The words of each source are packed into blocks of fixed length.  The mix is a
row of slots, cut into output shards.  Each shard draws how many slots every
source fills: a multinomial draw from the quotas of the whole mix, without
replacement, so that the shards together meet every quota exactly.  A source's
slots pass through a pseudorandom permutation of its block numbers, a new one
for each pass over the source, and are joined with the blocks by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import WORD, count_words
from marketlens.sources.storage import checkpointed

BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
_ROUNDS = 24
_RANGES = 1024
#: A word with the white space after it, the first one also with that before it.
_SPACED_WORD = rf"(?:^[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """``index`` under a pseudorandom permutation of 0 ... size - 1 that ``key`` selects.

    A swap-or-not shuffle: every round pairs the indexes by a random sum and
    swaps a pair or not by a hash of its larger member.
    """

    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(*key, turn) - x, size)
        swap = F.xxhash64(F.greatest(x, partner), *key, turn).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap_or_not)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_passes: float = MAX_PASSES
) -> DataFrame:
    """``(source_no, source, source_size, target)``: the words that each source should give to the mix.

    Sources in code point order, null last, have the ``weights`` in turn and
    divide ``share`` times all words among them.  No target exceeds
    ``max_passes`` times its source's size: what is over goes to the other
    sources by weight.  So every target is the smaller of its cap and its
    weight times one common level, which is found at the first source, by cap
    per weight, that the level leaves under its cap.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights) + 1)
    sources = sources.select(number.alias("source_no"), "source", "source_size", weight.alias("weight"))

    cap = F.col("source_size") * float(max_passes)
    by_ratio = Window.orderBy(cap / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - before) / rest
    held = sources.withColumn("ratio", cap / F.col("weight")).withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_no", "level"))).over(everything)
    target = F.least(cap, F.coalesce(common["level"] * F.col("weight"), cap))
    return held.select("source_no", "source", "source_size", target.alias("target"))


def _packed(sizes: DataFrame, block_words: int) -> DataFrame:
    """``(source_no, block, doc_id, first, n)``: the words of each document that lie in each block of its source.

    Each source is laid out group by group, with about as many groups as
    documents in a group, so neither sum below gathers a large source.
    """
    groups = int(sizes.count() ** 0.5) + 1
    sizes = sizes.withColumn("pack", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    packs = sizes.groupBy("source_no", "pack").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source_no").orderBy("pack").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    packs = packs.select("source_no", "pack", (F.sum("words").over(order) - F.col("words")).alias("pack_start"))
    order = Window.partitionBy("source_no", "pack").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("pack_start") + F.sum("size").over(order) - F.col("size")
    laid = sizes.join(packs, ["source_no", "pack"]).withColumn("start", start).filter("size > 0")
    laid = laid.withColumn("end", F.col("start") + F.col("size"))
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    cut = laid.withColumn("block", F.explode(blocks))
    first = F.greatest(F.col("block") * block_words, "start")
    last = F.least((F.col("block") + 1) * block_words, "end")
    return cut.select("source_no", "block", "doc_id", (first - F.col("start")).alias("first"), (last - first).alias("n"))


def _drawn(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """``(shard, slot, source_no, pass, block)``: the block in each slot of the mix."""
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    quotas = targets.filter("source_size > 0").select("source_no", blocks.alias("blocks"), quota.alias("quota"))
    upto = F.sum("quota").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    quotas = quotas.select("*", (upto - F.col("quota")).alias("begin"), upto.alias("end")).filter("quota > 0")
    total = quotas.agg(F.max("end")).first()[0] or 0

    # Tickets begin ... end - 1 belong to a source.  Ranges of tickets lead to it by an equality join.
    width = total // _RANGES + 1
    span = F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))
    owners = quotas.withColumn("range", F.explode(span))
    spark = targets.sparkSession
    ticket = permuted(F.col("id"), F.lit(max(total, 1)), F.lit(seed))
    slots = spark.range(total).select(F.col("id").alias("slot"), ticket.alias("ticket"))
    slots = slots.withColumn("range", F.floor(F.col("ticket") / width))
    slots = slots.join(owners, "range").filter("ticket >= begin and ticket < end")
    nth = F.col("ticket") - F.col("begin")
    slots = slots.withColumn("pass", F.floor(nth / F.col("blocks"))).withColumn("nth", nth % F.col("blocks"))
    block = permuted(F.col("nth"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("pass"))
    shard = F.floor(F.col("slot") / shard_blocks)
    return slots.select(shard.alias("shard"), "slot", "source_no", "pass", block.alias("block"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_passes: float = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs(doc_id, source, text)``; returns the pieces of the mix and the documents with their targets.

    Pieces: ``(shard, slot, pass, source, block, doc_id, first, n)``, the words
    ``first ... first + n - 1`` of a document in a slot; slots of a shard in
    order are its text.  Documents: ``(doc_id, source, size, source_size,
    target)``, wordless ones too.  Rows that repeat a doc_id count once.  A null
    source is a source.  The last block of a source may be short, so a source
    gives its target to within about a block.  The same input and seed always
    give the same mix.
    """
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).dropDuplicates(["doc_id"])
    sizes = checkpointed(sizes)
    targets = checkpointed(source_targets(sizes, weights, share, max_passes))
    known = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    packed = _packed(known.select("doc_id", "source_no", "size"), block_words)
    pieces = _drawn(targets, block_words, shard_blocks, seed).join(packed, ["source_no", "block"])
    return pieces, known.drop("source_no")


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words of each document the mix takes."""
    pieces, known = mix_sources(docs, **options)
    taken = pieces.groupBy("doc_id").agg(F.sum("n").alias("taken"))
    return known.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def _unbroken(runs: str) -> Column:
    """Sorted runs ``(first, n)`` with those joined that follow one another without a gap."""
    end = lambda r: r["first"] + r["n"]
    follows = lambda a, b: F.coalesce(end(a) == b["first"], F.lit(False))
    opening = F.filter(runs, lambda r, i: ~follows(F.get(runs, i - 1), r))
    closing = F.filter(runs, lambda r, i: ~follows(r, F.get(runs, i + 1)))
    return F.zip_with(opening, closing, lambda a, b: F.struct(a["first"].alias("first"), (end(b) - a["first"]).alias("n")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: per pass, each passage of a document that the pass takes.

    A source taken once and a half gives all its documents whole and then, as
    further rows, half of its blocks.  Blocks that lie side by side in a
    document are one passage; where blocks between them are not taken, each
    passage is a row of its own, so no text skips words and a doc_id may
    repeat.  White space between words is kept.
    """
    pieces, _ = mix_sources(docs, **options)
    runs = pieces.groupBy("doc_id", "pass").agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias("_runs"))
    runs = runs.select("doc_id", _unbroken("_runs").alias("_runs"))
    found = F.regexp_extract_all("text", F.lit(_SPACED_WORD), F.lit(0))
    once = docs.dropDuplicates(["doc_id"]).withColumn("_words", found)
    passages = F.transform("_runs", lambda r: F.array_join(F.slice("_words", (r["first"] + 1).cast("int"), r["n"].cast("int")), ""))
    mixed = once.join(runs, "doc_id").withColumn("text", F.explode(passages))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*docs.columns)
