"""SQL expressions that score fitted linear models several times faster than a vector UDF."""

from __future__ import annotations

from collections.abc import Iterable


def weighted_sum_sql(
    columns: Iterable[str], weights: Iterable[float], intercept: float = 0.0
) -> str:
    """Return SQL for the weighted sum of the columns plus an intercept."""
    terms = (
        f"{column} * {float(weight)!r}d" for column, weight in zip(columns, weights)
    )
    return " + ".join([*terms, f"double('{intercept}')"])


def argmax_sql(scores: str) -> str:
    """Return SQL for the zero-based index of the first maximum in an array column."""
    return f"int(array_position({scores}, array_max({scores}))) - 1"
