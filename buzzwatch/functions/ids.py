"""Reading identifiers stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def read_int_id(text: Column) -> Column:
    """The stored text read as a signed 32-bit integer, widened to BIGINT.

    Only an optional sign followed by ASCII digits is accepted; surrounding
    spaces, decimals such as ``7.0``, words and values outside the 32-bit
    range give null.
    """
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int")).cast("bigint")
