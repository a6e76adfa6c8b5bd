"""Links between fingerprints that differ in a few bits, against comparing all pairs."""

import random

from marketlens.llm.components import _contract
from marketlens.llm.simhash import close_pairs, near_duplicates
from pyspark.sql import functions as F


def test_links_at_one_to_three_bits_and_no_others(spark):
    pick = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = pick.getrandbits(64)
        values |= {value} | {value ^ sum(1 << b for b in pick.sample(range(64), bits)) for bits in (1, 2, 3, 3, 4, 5)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    expected = {frozenset((a, b)) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 3}
    apart = {(signed[a] ^ signed[b]).bit_count() for a, b in map(tuple, expected)}
    assert apart == {1, 2, 3}
    prints = spark.createDataFrame([(v,) for v in signed], "print long").repartition(4)
    assert {frozenset(r) for r in close_pairs(prints).collect()} == expected


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark, capsys):
    texts = [(i, f"one two three four {i // 2}") for i in range(8)]
    pairs = spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    for table in (found, close_pairs(pairs.select(F.col("a").alias("print"))), _contract(pairs, larger_only=True)):
        assert table.collect()
        capsys.readouterr()
        table.explain()  # after the run, with the joins that Spark chose by the tables' sizes
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
