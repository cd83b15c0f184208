"""Row comparison helpers for the tests."""

from __future__ import annotations

import math


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded to 6 places."""
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
