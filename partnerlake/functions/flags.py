"""Row flags of the Gold profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The role code that marks a foreign partner, the size code of a target
# company and the partner count a target must exceed.
FOREIGN_CODE = "foreign"
TARGET_SIZE_CODE = "03"
TARGET_MIN_PARTNERS_EXCLUSIVE = 1


def foreign_indicator(code: Column, foreign_code: str = FOREIGN_CODE) -> Column:
    """True if the role code equals the foreign code exactly; NULL gives false."""
    return code.eqNullSafe(F.lit(foreign_code))


def target_flag(
    size_code: Column,
    partner_count: Column,
    target_size: str = TARGET_SIZE_CODE,
    threshold: int = TARGET_MIN_PARTNERS_EXCLUSIVE,
) -> Column:
    """True if the size code is exactly target_size (a string) and count > threshold.

    A NULL size code, or no matching company, gives false, never NULL.
    """
    return F.coalesce((size_code == F.lit(target_size)) & (partner_count > F.lit(threshold)), F.lit(False))
