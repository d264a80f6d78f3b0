"""Column expressions: JVM-side building blocks shared by operators and jobs."""

from partnerlake.functions.cnpj import cnpj_is_valid
from partnerlake.functions.flags import foreign_indicator, target_flag
from partnerlake.functions.naming import base_name, name_time, parent_dir, snapshot_name
from partnerlake.functions.text import decode_line, is_blank_line, is_valid_utf8_bytes

__all__ = [
    "base_name",
    "cnpj_is_valid",
    "decode_line",
    "foreign_indicator",
    "is_blank_line",
    "is_valid_utf8_bytes",
    "name_time",
    "parent_dir",
    "snapshot_name",
    "target_flag",
]
