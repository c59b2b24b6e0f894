"""Column-level helpers: exact money, UTC instants, anniversaries, ratios."""

from reservekit.functions.columns import (
    MONEY,
    anniversary,
    cents_to_money,
    money,
    ratio,
    round_money,
    to_utc,
)

__all__ = [
    "MONEY",
    "anniversary",
    "cents_to_money",
    "money",
    "ratio",
    "round_money",
    "to_utc",
]
