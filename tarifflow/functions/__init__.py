"""Column expressions and scalar helpers shared by the operators."""

from tarifflow.functions.caps import CAPS, LARGE_LOSS, UNCAPPED, Cap, cap_amount
from tarifflow.functions.exprs import (
    MISSING_LEVEL,
    NA_LEVEL,
    clean_number,
    ratio_or_null,
    ratio_or_zero,
    seeded_hash,
    text_to_number,
)

__all__ = [
    "CAPS", "LARGE_LOSS", "UNCAPPED", "Cap", "cap_amount",
    "MISSING_LEVEL", "NA_LEVEL", "clean_number", "ratio_or_null", "ratio_or_zero",
    "seeded_hash", "text_to_number",
]
