"""Conversion of doubles to exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(col_name: str, decimal_type: str) -> Column:
    """Cast a double column via its shortest round-trip decimal, rounding half away from zero; null on overflow.

    Spark's cast already does this below 2^53. For larger values, Java versions before 19 emit extra digits, so
    shorter representations are tried first.
    """
    candidates = (
        f"format_string('%.{digits - 1}e', {col_name})" for digits in (15, 16, 17)
    )
    round_trip_cases = " ".join(
        f"WHEN double({text}) = {col_name} THEN try_cast({text} AS {decimal_type})"
        for text in candidates
    )
    direct_cast = f"try_cast({col_name} AS {decimal_type})"
    return F.expr(
        f"CASE WHEN {col_name} IS NULL OR abs({col_name}) < {2**53} THEN {direct_cast} {round_trip_cases} END"
    )
