"""Behavior-label vocabulary and the Column expressions that assign it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five market-behavior labels, in display order, and the first-row marker.
GROWTH_DOMINANT = "Growth Dominant"
SPECULATIVE_CAUTION = "Speculative Caution"
UNCERTAIN_OUTLOOK = "Uncertain Outlook"
DEFENSIVE_PLAY = "Defensive Play"
MIXED_SIGNAL = "Mixed Signal"
FIRST_ROW = "-"
BEHAVIORS = [GROWTH_DOMINANT, SPECULATIVE_CAUTION, UNCERTAIN_OUTLOOK, DEFENSIVE_PLAY, MIXED_SIGNAL]

# Column names of the monthly matrix, one per label in the order above.
BEHAVIOR_COLUMNS = {
    GROWTH_DOMINANT: "growth_dominant",
    SPECULATIVE_CAUTION: "speculative_caution",
    UNCERTAIN_OUTLOOK: "uncertain_outlook",
    DEFENSIVE_PLAY: "defensive_play",
    MIXED_SIGNAL: "mixed_signal",
}

UP, DOWN, NEUTRAL = "up", "down", "neutral"


def direction(current: Column, previous: Column) -> Column:
    """'up', 'down' or 'neutral' (equal, or either side NULL)."""
    return (
        F.when(current > previous, F.lit(UP))
        .when(current < previous, F.lit(DOWN))
        .otherwise(F.lit(NEUTRAL))
    )


def binary_direction(current: Column, previous: Column) -> Column:
    """'up' when the change is positive, else 'down' (flat and missing count as down)."""
    return F.when(F.coalesce(current - previous > 0, F.lit(False)), F.lit(UP)).otherwise(F.lit(DOWN))


def behavior_from_directions(price_dir: Column, pe_dir: Column, dy_dir: Column) -> Column:
    """Map the joint (price, P/E, yield) moves to a behavior label."""
    return (
        F.when((price_dir == UP) & (pe_dir == UP) & (dy_dir == DOWN), F.lit(GROWTH_DOMINANT))
        .when((price_dir == UP) & (pe_dir == DOWN) & (dy_dir == UP), F.lit(SPECULATIVE_CAUTION))
        .when((price_dir == DOWN) & (pe_dir == UP) & (dy_dir == DOWN), F.lit(UNCERTAIN_OUTLOOK))
        .when((price_dir == DOWN) & (pe_dir == DOWN) & (dy_dir == UP), F.lit(DEFENSIVE_PLAY))
        .otherwise(F.lit(MIXED_SIGNAL))
    )
