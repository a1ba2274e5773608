"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import math

from conftest import normalized


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    left, right = normalized(actual), normalized(expected)
    if left == right:
        return
    assert len(left) == len(right), f"{label}: {len(left)} rows, expected {len(right)}"
    for got, want in zip(left, right):
        assert _close(got, want), f"{label}: row {got} differs from {want}"
