"""Column-level expressions built from Spark's own functions (no Python UDFs)."""

from orderlens.functions.typing import to_date_mdy, to_decimal, to_int, to_long, is_number_text
from orderlens.functions.text import normalize_name, title_case
from orderlens.functions.timefmt import utc_text

__all__ = [
    "to_date_mdy", "to_decimal", "to_int", "to_long", "is_number_text",
    "normalize_name", "title_case", "utc_text",
]
