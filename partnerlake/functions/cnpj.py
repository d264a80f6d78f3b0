"""Check-digit validation of company ids (CNPJ), as a pure column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mod-11 weights of the first and second check digit.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _digit(cnpj: Column, pos: int) -> Column:
    # ASCII digit at 1-based position pos, as an int (0..9).
    return F.ascii(F.substring(cnpj, pos, 1)) - F.lit(48)


def _check_digit(cnpj: Column, weights: tuple[int, ...]) -> Column:
    total = sum((_digit(cnpj, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def cnpj_is_valid(cnpj: Column) -> Column:
    """True if cnpj is exactly 14 ASCII digits with both mod-11 check digits right.

    No trimming is done; NULL gives NULL.
    """
    shaped = cnpj.rlike("^[0-9]{14}\\z")
    digits_ok = (_check_digit(cnpj, FIRST_WEIGHTS) == _digit(cnpj, 13)) & (
        _check_digit(cnpj, SECOND_WEIGHTS) == _digit(cnpj, 14)
    )
    return F.when(cnpj.isNull(), F.lit(None).cast("boolean")).when(shaped, digits_ok).otherwise(F.lit(False))
