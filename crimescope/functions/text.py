"""Text predicates and normal forms used by checks and profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign, digits, then optionally a point and more digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal(text: Column) -> Column:
    """True for plain decimal numbers such as ``-2.588930``; false for null."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def is_blank(text: Column) -> Column:
    """True for a non-null text that is empty or only white space (Unicode)."""
    return F.coalesce(F.regexp_replace(text, r"(?U)^\s+$", "") == F.lit(""), F.lit(False))


def canonical_text(text: Column) -> Column:
    """White space (Unicode) trimmed at both ends, inner runs made one space, lower-cased."""
    squeezed = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))
