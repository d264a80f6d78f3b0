"""Typed parsing of `;`-delimited snapshot lines held in Bronze.

Rules, applied per snapshot file:

* lines are taken in line_no order and decoded (UTF-8 with invalid bytes as
  U+FFFD by default, or any charset Spark knows, such as ISO-8859-1);
  one trailing carriage return is dropped;
* blank lines are skipped and the first remaining line is the header,
  dropped whatever it holds; later header copies are data;
* fields split on `;`; a field wrapped in double quotes may hold `;` and loses
  its quotes (doubled quotes inside become one);
* fields bind by position; missing ones are NULL and extra ones ignored;
  empty and `""` fields are NULL; strings keep their spaces;
* integers are an optional minus sign and digits within range, else NULL;
  floats and decimals are a decimal number, its point optional and outer spaces
  ignored, else NULL; they are rounded to the nearest value of the type.

A charset is a name for all files, or a DataFrame (file_id, charset) with each
file's own.

Everything runs as JVM expressions, and the lines are scanned twice: one
aggregate finds each file's header line and length, the second scan parses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partnerlake.functions.text import UTF8, decode_line, is_blank_line, is_valid_utf8_bytes
from partnerlake.schemas import COMPANY_FIELDS, PARTNER_FIELDS

# One field per match, each preceded by the separator: a quoted field that ends
# at a separator or at the end of the line, else anything up to the next separator.
# Quantifiers are possessive, so fields of any length are read without recursion.
FIELD_PATTERN = ';("[^"]*+(?:""[^"]*+)*+"(?=;|\\z)|[^;]*)'
INT_PATTERN = "^-?[0-9]+\\z"
FLOAT_PATTERN = "^-?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"

# Lines of a file that one task takes at most, as they are joined with what is known of the file.
RANGE_LINES = 1 << 20
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def split_fields(text: Column) -> Column:
    """Array of raw field texts of a line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(FIELD_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """Drop wrapping double quotes (and undouble inner ones); empty becomes NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value != F.lit(""), value)


def typed_value(value: Column, data_type: T.DataType) -> Column:
    """Apply the integer and decimal-number rules; strings pass unchanged."""
    if isinstance(data_type, T.IntegerType):
        return F.when(value.rlike(INT_PATTERN), value.try_cast("int"))
    if isinstance(data_type, FRACTIONAL):
        number = F.trim(value)
        return F.when(number.rlike(FLOAT_PATTERN), number.try_cast(data_type))
    return value


def file_extents(lines: DataFrame) -> DataFrame:
    """(file_id, _header, _last): the line_no of each file's first non-blank line and of its last line."""
    written = F.when(~is_blank_line(F.col("line")), F.col("line_no"))
    return lines.groupBy("file_id").agg(F.min(written).alias("_header"), F.max("line_no").alias("_last"))


def file_charsets(lines: DataFrame) -> DataFrame:
    """(file_id, charset): ISO-8859-1 for files with any line that isn't valid UTF-8, else UTF-8."""
    valid = F.bool_and(is_valid_utf8_bytes(F.col("line")))
    return lines.groupBy("file_id").agg(F.when(valid, F.lit(UTF8)).otherwise(F.lit("ISO-8859-1")).alias("charset"))


def data_lines(
    lines: DataFrame, file_ids: DataFrame | Sequence[int] | None = None, charset: str | DataFrame = UTF8
) -> DataFrame:
    """Non-blank lines after each file's header: (file_id, line_no, line, charset).

    file_ids restricts the files: a literal list (pushed to the scan, and to
    partition pruning on a partitioned store) or a DataFrame of ids. Lines of
    large files are spread over tasks.
    """
    lines = lines.select("file_id", "line_no", "line")
    if file_ids is not None and not isinstance(file_ids, DataFrame):
        lines = lines.filter(F.col("file_id").isin([int(i) for i in file_ids]))
    files = file_extents(lines)
    if isinstance(file_ids, DataFrame):
        files = files.join(file_ids.select("file_id").distinct(), "file_id", "left_semi")
    if isinstance(charset, DataFrame):
        files = files.join(charset.select("file_id", "charset"), "file_id", "left")
    # a range of lines is joined with its file at a time, so that large files are dealt out to many tasks
    span = F.sequence(F.floor(F.col("_header") / RANGE_LINES), F.floor(F.col("_last") / RANGE_LINES))
    ranges = files.withColumn("_range", F.explode(span)).drop("_last")
    written = lines.filter(~is_blank_line(F.col("line"))).withColumn("_range", F.floor(F.col("line_no") / RANGE_LINES))
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if written.rdd.getNumPartitions() < cores:  # few large Parquet row groups: parsing is worth a shuffle
        written = written.repartition(cores, "file_id", "line_no")
    body = written.join(ranges, ["file_id", "_range"]).filter(F.col("line_no") > F.col("_header"))
    named = F.coalesce("charset", F.lit(UTF8)) if isinstance(charset, DataFrame) else F.lit(charset)
    return body.select("file_id", "line_no", "line", named.alias("charset"))


def parse_lines(
    body: DataFrame, fields: Sequence[tuple[str, T.DataType]], charset: str | DataFrame = UTF8, keep_meta: bool = True
) -> DataFrame:
    """Typed rows of data lines; keeps file_id and line_no when keep_meta."""
    text = decode_line(F.col("line"), F.col("charset") if isinstance(charset, DataFrame) else charset)
    split = body.select("file_id", "line_no", split_fields(text).alias("_f"))
    values = [
        typed_value(unquote(F.get(F.col("_f"), i)), t).cast(t).alias(name) for i, (name, t) in enumerate(fields)
    ]
    meta = ["file_id", "line_no"] if keep_meta else []
    return split.select(*meta, *values)


def company_csv_scan(
    lines: DataFrame, file_ids=None, charset: str | DataFrame = UTF8, keep_meta: bool = True, fields=COMPANY_FIELDS
) -> DataFrame:
    """Typed company rows of the given snapshot files; fields gives the columns' names and types."""
    return parse_lines(data_lines(lines, file_ids, charset), fields, charset, keep_meta)


def partner_csv_scan(
    lines: DataFrame, file_ids=None, charset: str | DataFrame = UTF8, keep_meta: bool = True, fields=PARTNER_FIELDS
) -> DataFrame:
    """Typed partner rows of the given snapshot files; fields gives the columns' names and types."""
    return parse_lines(data_lines(lines, file_ids, charset), fields, charset, keep_meta)


def checked_lines(
    lines: DataFrame, fields: Sequence[tuple[str, T.DataType]], file_ids=None, charset: str = UTF8
) -> DataFrame:
    """Every data line with its raw bytes and the first failing check as reason, NULL for a clean line.

    Checks in order: bytes are valid UTF-8; the field count equals the schema's;
    every non-empty numeric field parses by the typing rules.
    """
    body = data_lines(lines, file_ids)
    text = decode_line(F.col("line"), charset)
    split = body.select("file_id", "line_no", "line", split_fields(text).alias("_f"))
    reason = F.when(~is_valid_utf8_bytes(F.col("line")), F.lit("invalid_utf8")).when(
        F.size("_f") != len(fields), F.concat(F.lit("field_count:"), F.size("_f").cast("string"))
    )
    for i, (name, t) in enumerate(fields):
        if isinstance(t, (T.IntegerType, *FRACTIONAL)):
            v = unquote(F.get(F.col("_f"), i))
            reason = reason.when(v.isNotNull() & typed_value(v, t).isNull(), F.lit(f"bad_number:{name}"))
    return split.select("file_id", "line_no", "line", reason.alias("reason"))


def line_quarantine(
    lines: DataFrame, fields: Sequence[tuple[str, T.DataType]], file_ids=None, charset: str = UTF8
) -> DataFrame:
    """Data lines that do not parse cleanly, as checked_lines finds them."""
    return checked_lines(lines, fields, file_ids, charset).filter(F.col("reason").isNotNull())


def company_line_quarantine(lines: DataFrame, file_ids=None) -> DataFrame:
    """Company data lines set aside by line_quarantine."""
    return line_quarantine(lines, COMPANY_FIELDS, file_ids)


def partner_line_quarantine(lines: DataFrame, file_ids=None) -> DataFrame:
    """Partner data lines set aside by line_quarantine."""
    return line_quarantine(lines, PARTNER_FIELDS, file_ids)
