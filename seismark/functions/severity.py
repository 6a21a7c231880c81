"""Event severity expressions: magnitude classes, magnitude bins and alert levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    nullifzero,
    try_element_at,
)

# Class names with their inclusive lower bounds. Events below the lowest bound are unclassified.
MAGNITUDE_CLASSES = (
    ("Minor", 3),
    ("Light", 4),
    ("Moderate", 5),
    ("Strong", 6),
    ("Major", 7),
    ("Great", 8),
)
MIN_CLASSIFIED_MAGNITUDE = MAGNITUDE_CLASSES[0][1]
STRONG_MAGNITUDE = dict(MAGNITUDE_CLASSES)["Strong"]

# The feed's alert levels, from lowest to highest.
ALERT_LEVELS = ("green", "yellow", "orange", "red")


def magnitude_class(magnitude: str = "magnitude") -> Column:
    """Return the magnitude class, or null if the magnitude is null or below the lowest class."""
    cases = (
        f"WHEN {magnitude} >= {lower_bound} THEN '{name}'"
        for name, lower_bound in MAGNITUDE_CLASSES[::-1]
    )
    return expr(f"CASE {' '.join(cases)} END")


def magnitude_bin(magnitude: str = "magnitude") -> Column:
    """Return the magnitude in integer tenths, rounded down: 2.99 gives 29 and -0.05 gives -1.

    Rounding to hundredths first keeps 2.3, which is stored as 2.2999..., in bin 23.
    """
    hundredths = f"signum({magnitude}) * floor(abs({magnitude}) * 100 + 0.5d)"
    return expr(f"try_cast(floor({hundredths} / 10) AS int)")


def alert_rank(alert: Column | str) -> Column:
    """Map an alert level to a rank from 1 (lowest) to 4 (highest); null for unknown values."""
    alert = col(alert) if isinstance(alert, str) else alert
    return nullifzero(array_position(lit(list(ALERT_LEVELS)), alert)).cast("int")


def alert_name(rank: Column) -> Column:
    """Map a rank back to its alert level."""
    return try_element_at(lit(list(ALERT_LEVELS)), rank.cast("int"))
