"""Readers for the portfolio tables."""

from tarifflow.sources.tables import (
    CATEGORICAL_FACTORS,
    CLAIM_COLUMNS,
    NUMERIC_FACTORS,
    POLICY_COLUMNS,
    QUOTE_COLUMNS,
    RATING_FACTORS,
    read_claims,
    read_policies,
    read_premiums,
    read_quotes,
    read_table,
    table_path,
)

__all__ = [
    "CATEGORICAL_FACTORS", "CLAIM_COLUMNS", "NUMERIC_FACTORS", "POLICY_COLUMNS",
    "QUOTE_COLUMNS", "RATING_FACTORS", "read_claims", "read_policies", "read_premiums",
    "read_quotes", "read_table", "table_path",
]
