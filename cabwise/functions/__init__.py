"""Column expressions shared by the reports: exact arithmetic and text folding."""

from cabwise.functions.exact import gap_percent_r2, percent_r2, ratio_r2
from cabwise.functions.text import fold, normalised_code, normalised_type

__all__ = [
    "fold",
    "gap_percent_r2",
    "normalised_code",
    "normalised_type",
    "percent_r2",
    "ratio_r2",
]
