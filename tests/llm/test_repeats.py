"""Repeated passages against a search of every string; all texts here are made up for the test."""

import random

import pytest

from marketlens.llm.repeats import COVERS, repeated_passages

LETTERS = random.Random(1)
BASE = "".join(LETTERS.choice("abcdé ") for _ in range(2500))


def _rows():
    pick = random.Random(2)
    rows = [
        (None, "x" * 300), (0, None), (1, ""), (2, BASE), (3, BASE[100:700] + "zz" + BASE[50:190]), (4, BASE),
        (5, "a" * 500), (6, "x" * 99), (7, "x" * 100), (8, BASE[:150] + "日本\U0001f600" + BASE[:150]),
    ]
    for i in range(10, 90):
        cuts = [(a, a + pick.randint(10, 400)) for a in (pick.randint(0, 2400) for _ in range(pick.randint(1, 5)))]
        rows.append((i, "".join(BASE[a:b] + pick.choice(["", "q", "日本"]) for a, b in cuts)))
    pick.shuffle(rows)
    return rows


def _plain(rows, length):
    """For each document its repeated spans and the other bytes, by remembering every string."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(data[at : at + length])
        edges = [i for i in range(len(gone)) if gone[i] != (gone[i - 1] if i else 0)]
        out[doc_id] = (len(data), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("length", [100, 25, 3])
def test_repeated_passages(spark, length):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, block string").repartition(4)
    found = repeated_passages(docs, length, block_bytes=6000, bucket_bytes=5000).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == _plain(rows, length)


def test_rows_of_one_id_and_no_rows(spark):
    docs = spark.createDataFrame([(1, BASE[:200])] * 3 + [(2, BASE[50:200])], "doc_id long, text string").repartition(4)
    found = repeated_passages(docs, block_bytes=1).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in found) == [(1, 0), (1, 0), (1, len(BASE[:200].encode())), (2, 0)]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_differences_of_a_cover_are_all_residues():
    for modulus, residues in COVERS.items():
        assert {(a - b) % modulus for a in residues for b in residues} == set(range(modulus))
