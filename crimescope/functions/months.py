"""Month texts (``YYYY-MM``) as calendar month numbers and back.

Feed months are kept as text. Arithmetic on them goes through a month index,
``year * 12 + month - 1``, which is null for any text that is not a valid
``YYYY-MM`` month (``2021/03``, ``2021-13``, null).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def is_valid_month(month: Column) -> Column:
    """True when the text is four digits, a hyphen and a month 01 to 12; false for null."""
    return F.coalesce(month.rlike(VALID_MONTH), F.lit(False))


def month_index(month: Column) -> Column:
    """``year * 12 + month - 1`` for a valid month text, else null."""
    year = F.substring(month, 1, 4).try_cast("int")
    mon = F.substring(month, 6, 2).try_cast("int")
    return F.when(is_valid_month(month), year * 12 + mon - 1)


def month_from_index(index: Column) -> Column:
    """Inverse of :func:`month_index`: the ``YYYY-MM`` text of a month number."""
    return F.format_string(
        "%04d-%02d", F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int")
    )
