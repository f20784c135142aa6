"""Type inference and parsing for raw CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from trialhouse.schema import BOOLEAN, INTEGER, TEXT, TIMESTAMP

# Full-match regex for each inferable type. The patterns are mutually exclusive. Numbers with a
# leading zero are treated as codes (e.g. ZIP codes) and remain strings.
_INFERENCE_PATTERNS = {
    BOOLEAN: r"(?i:yes|no|true|false)",
    INTEGER: r"-?(?:0|[1-9][0-9]*)",
    TIMESTAMP: r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# Valid formats for each declared type. A cast alone would accept a bare year as a timestamp, drop
# a time zone, and parse 1 or n as a boolean.
_VALIDATION_PATTERNS = {
    BOOLEAN: _INFERENCE_PATTERNS[BOOLEAN],
    INTEGER: r"[-+]?[0-9]+",
    TIMESTAMP: r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6}0*)?)?)?",
}
# One bit per type, so the types found in a column can be aggregated into a bitmask.
TYPE_BITS = {
    data_type: 1 << index
    for index, data_type in enumerate([*_INFERENCE_PATTERNS, TEXT])
}


def infer_type_bit(cell: Column) -> Column:
    """Return the bit flag for a cell's inferred type, or 0 if the cell is null."""
    # Fast path: most cells are too long for a boolean and don't start with a digit, so skip regexes.
    is_plain_text = (F.octet_length(cell) > len("false")) & (cell >= "A")
    type_bit = F.when(cell.isNull(), 0).when(is_plain_text, TYPE_BITS[TEXT])
    for data_type, pattern in _INFERENCE_PATTERNS.items():
        matches_type = (
            cell.rlike(rf"\A{pattern}\z") & cell.try_cast(data_type).isNotNull()
        )
        type_bit = type_bit.when(matches_type, TYPE_BITS[data_type])
    return type_bit.otherwise(TYPE_BITS[TEXT])


def parse_cell(field: StructField, timestamp_format: str | None = None) -> Column:
    """Cast a string column to its declared type. Invalid values fail the job, ANSI mode or not.

    Booleans must be yes, no, true or false. Timestamps must be full ISO dates with an optional time
    and no time zone, or match ``timestamp_format``.
    """
    cell = F.col(field.name)
    if field.dataType == TEXT:
        return cell
    has_valid_format = cell.rlike(rf"\A *{_VALIDATION_PATTERNS[field.dataType]} *\z")
    parse_exprs = [F.when(has_valid_format, cell.try_cast(field.dataType))]
    if field.dataType == TIMESTAMP and timestamp_format:
        parse_exprs.append(F.to_timestamp_ntz(cell, F.lit(timestamp_format)))
    error_prefix = (
        f"column {field.name} expects {field.dataType.simpleString()} but holds: "
    )
    error_expr = F.raise_error(F.concat(F.lit(error_prefix), cell))
    return F.when(cell.isNotNull(), F.coalesce(*parse_exprs, error_expr)).alias(
        field.name
    )
