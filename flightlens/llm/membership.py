"""The id filter of the text operators."""

from flightlens.operators.membership import split_by_ids

__all__ = ["split_by_ids"]
