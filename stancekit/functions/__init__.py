"""Column -> Column expressions: text cleaning, markers, hashing, dates and rates."""

from stancekit.functions import filters, scalar, text

__all__ = ["filters", "scalar", "text"]
