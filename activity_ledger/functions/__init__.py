"""Column-level functions: dates, emails, CSV fields and paths."""

from activity_ledger.functions.dates import (
    date_column,
    is_valid_date_text,
    parse_process_date,
    strict_date,
)

__all__ = [
    "date_column",
    "is_valid_date_text",
    "parse_process_date",
    "strict_date",
]
