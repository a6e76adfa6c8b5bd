"""The corpus stages that drop copies, on a few made-up texts."""

import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies])
def test_ids_of_copies_are_not_broadcast(spark, capsys, stage):
    texts = [(i, f"one two three four {i // 2}") for i in range(8)]
    kept = stage(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2, 4, 6}
    capsys.readouterr()
    kept.explain()  # after the run, with the joins that Spark chose by the tables' sizes
    last = capsys.readouterr().out.split("Initial Plan")[0]
    assert "LeftAnti" in last and not [x for x in last.splitlines() if "Broadcast" in x and "LeftAnti" in x]
