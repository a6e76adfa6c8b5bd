"""What nodes around a centre learn of each other in a round of joining."""

import numpy as np
import pandas as pd

from marketlens.llm.neighbours import _met


def _learned(new: list[bool], bound: float) -> set[tuple[int, int]]:
    angles = np.arange(len(new)) / 10
    codes = [np.rint(127 * np.array([np.cos(a), np.sin(a)])).astype(np.int8).tobytes() for a in angles]
    rows = pd.DataFrame({"centre": 9, "new": new, "node": range(len(new)), "code": codes, "bound": np.float32(bound)})
    return {(r.node, int(n)) for frame in _met(iter([rows])) for r in frame.itertuples() for n in r.near}


def test_only_new_links_are_compared():
    assert _learned([False] * 4, -2) == set()
    assert _learned([True, False, False, False], -2) == {(0, 1), (0, 2), (0, 3), (1, 0), (2, 0), (3, 0)}


def test_nodes_learn_only_of_what_their_lists_have_room_for():
    assert _learned([True] * 4, 0.99) == {(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2)}
