"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation and are visible to the optimizer.
"""

from crimescope.functions.district import (
    base_name,
    district_from_file_name,
    district_from_path,
    slug_from_path,
)
from crimescope.functions.months import (
    is_valid_month,
    month_from_index,
    month_index,
)
from crimescope.functions.text import (
    is_blank,
    is_plain_decimal,
    canonical_text,
)

__all__ = [
    "base_name",
    "district_from_file_name",
    "district_from_path",
    "slug_from_path",
    "is_valid_month",
    "month_from_index",
    "month_index",
    "is_blank",
    "is_plain_decimal",
    "canonical_text",
]
