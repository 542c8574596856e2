"""Large-loss caps and the names of their columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Cap(NamedTuple):
    """An amount that single claims are cut at, and its label in column names."""
    label: str
    amount: int

    @property
    def loss_column(self) -> str:
        return f"ClaimAmount_capped_{self.label}"


LARGE_LOSS = Cap("1MIL", 1_000_000)
# The large-loss caps studied, in ascending order.
CAPS = [Cap("1", 1), Cap("10K", 10_000), Cap("25K", 25_000), Cap("50K", 50_000), Cap("100K", 100_000),
        Cap("200K", 200_000), Cap("300K", 300_000), Cap("400K", 400_000), Cap("500K", 500_000),
        Cap("600K", 600_000), Cap("700K", 700_000), Cap("800K", 800_000), Cap("900K", 900_000),
        LARGE_LOSS, Cap("2MIL", 2_000_000)]

UNCAPPED = "uncapped"


def cap_amount(amount: Column, cap: Cap) -> Column:
    """``min(amount, cap)`` that keeps a missing amount missing.

    ``least`` would turn a NULL amount into the cap.
    """
    top = F.lit(float(cap.amount))
    return F.when(amount > top, top).otherwise(amount)
