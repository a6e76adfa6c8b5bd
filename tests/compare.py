"""Order-insensitive comparison of two result tables with a float tolerance."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "date") and callable(v.date) and not isinstance(v, str) and type(v).__name__ == "datetime":
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-7):
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    lrows = sorted((tuple(_norm(v) for v in r) for r in left.itertuples(index=False)), key=_key)
    rrows = sorted((tuple(_norm(v) for v in r) for r in right.itertuples(index=False)), key=_key)
    for a, b in zip(lrows, rrows):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (a, b)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)
