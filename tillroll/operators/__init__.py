"""Distributed operators that stock Spark does not provide as a single call."""

from tillroll.operators.ranking import ordered_positions, percent_rank, row_number, value_ranks, with_value_ranks

__all__ = ["ordered_positions", "percent_rank", "row_number", "value_ranks", "with_value_ranks"]
