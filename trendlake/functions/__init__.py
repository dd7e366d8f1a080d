"""Column expressions and argument checks."""

from trendlake.functions import columns, dates

__all__ = ["columns", "dates"]
