"""What the operators agree on about words: runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: str | None) -> list[bytes]:
    """The words in UTF-8 with A-Z in lower case (on bytes, ``split`` and ``lower`` know ASCII only)."""
    return (text or "").encode("utf-8", "replace").lower().split()


class Vocabulary:
    """Numbers the distinct words of a batch, so that work on a word is done once per batch."""

    def __init__(self, texts: Iterable[str | None]):
        numbers: dict[bytes, int] = {}
        lengths, codes = [], []
        for text in texts:
            found = words(text)
            lengths.append(len(found))
            codes.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32, len(found)))
        self.words = list(numbers)
        self.codes = np.concatenate(codes) if codes else np.zeros(0, np.int32)
        self.lengths = np.array(lengths, np.int64)
        self.row = np.repeat(np.arange(len(lengths)), self.lengths)
