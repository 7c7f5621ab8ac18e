"""Text forms of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(value: Column) -> Column:
    """The shortest decimal number that reads back as the same double, without an exponent.

    Tries one significant digit more at a time.  10000000.0 and 0.00001 are examples; a null
    stays null.  Meant for labels, not for every row of a large table.
    """
    tries = [F.format_string(f"%.{digits}e", value) for digits in range(17)]
    shortest = F.coalesce(*[F.when(text.try_cast("double") == value, text) for text in tries])
    digits = F.regexp_replace(F.substring_index(shortest, "e", 1), "[-.]", "")
    point = F.substring_index(shortest, "e", -1).cast("int") + 1
    length = F.length(digits)
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= length, F.concat(digits, F.repeat(F.lit("0"), point - length), F.lit(".0")))
             .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))))
    return F.concat(F.when(shortest.startswith("-"), F.lit("-")).otherwise(F.lit("")), plain)
