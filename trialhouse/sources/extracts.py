"""Read and write CSV extracts: UTF-8, a header in each file, and RFC 4180 quoting.

Cells are read as strings and cast afterwards, because Spark's own conversion would turn the ZIP
code ``02115`` into a number and ``Yes`` into null. Empty cells are read as null.
"""

import csv
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trialhouse.functions.cells import TYPE_BITS, parse_cell, infer_type_bit
from trialhouse.schema import BOOLEAN, STAGING_SCHEMAS, TEXT
from trialhouse.sources import files
from trialhouse.sources.scratch import (
    materialize,
    release,
    create_scratch_folder,
    scratch_space,
)
from trialhouse.sources.splitting import (
    describe_chunks,
    has_oversized_file,
    write_parts,
)

# Quotes inside a cell are escaped by doubling. Backslashes are literal.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
}

# The registry's name for this table is a reserved SQL keyword.
_TABLE_ALIASES = {"references": "study_references"}
# Suffixes allowed after the table name in an extract's file or folder name.
_NAME_SUFFIX_PATTERN = re.compile(
    r"(?:[-_. ]?data)?(?:[-_. ]*(?:part[-_. ]*)?\(?(?P<part>\d+)\)?)?(?:\.csv(?:\.gz|\.bz2)?)?"
)

Paths = str | Sequence[str]


class ExtractError(RuntimeError):
    """An extract is missing, is ambiguously named, or has invalid quoting or an invalid header."""


def find_extract(spark: SparkSession, folder: str, table: str) -> list[str]:
    """List the files and folders in ``folder`` that contain a table's extract.

    Entries are matched on the table name, ignoring case and separators, with an optional prefix
    and part number: ``arm_groups.csv``, ``arm_groups.02.csv``, ``Trials-ArmGroups-3.csv.gz``.
    Any other entry containing the table name, such as ``arm_groups-old.csv`` or a partial upload,
    raises ``ExtractError``, as do two entries for the same part. Names starting with a dot or
    underscore are ignored.
    """
    names_by_part: dict[int | None, str] = {}
    for name in files.list_names(spark, folder):
        matched_table, suffix = _match_table_name(name.lower(), table)
        if matched_table != table or name.startswith((".", "_")):
            continue
        if not (suffix_match := _NAME_SUFFIX_PATTERN.fullmatch(suffix)):
            raise ExtractError(
                f"cannot tell whether {folder}/{name} is part of {table}"
            )
        part = suffix_match["part"] and int(suffix_match["part"])
        if names_by_part.setdefault(part, name) != name:
            raise ExtractError(
                f"{names_by_part[part]} and {name} in {folder} are the same part of {table}"
            )
    if not names_by_part:
        raise ExtractError(f"no extract of {table} in {folder}")
    return [f"{folder}/{name}" for name in names_by_part.values()]


def read_raw_extract(
    spark: SparkSession,
    paths: Paths,
    aliases: Mapping[str, str] | None = None,
    *,
    split: bool | None = None,
    cleanup: ExitStack | None = None,
) -> DataFrame:
    """Read an extract as string columns, with header names normalized to ``lower_snake_case``.

    Stray or unclosed quotes and headers that differ between files raise ``ExtractError`` eagerly.
    A record with too few or too many cells fails the job that reads it.

    Each file is parsed by a single task. With ``split``, the files are first split into smaller
    parts; by default, this happens when it is faster than parsing the largest file whole.
    Splitting does not change the rows. The parts are deleted when ``cleanup`` closes, or otherwise
    when the application exits.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines_df = spark.read.text(paths, lineSep="\n")
    header = _read_header_line(lines_df)
    if header is None:
        raise ExtractError(f"no header in {paths}")
    if split is None:
        split = has_oversized_file(lines_df, paths)
    line_end = "\r\n" if header.endswith("\r") else "\n"
    raw_names = next(csv.reader([header.removeprefix("\ufeff")]))
    column_names = _parse_column_names(raw_names, aliases or {})

    chunks_df = describe_chunks(lines_df, header)
    chunks_df = materialize(chunks_df) if split else chunks_df
    try:
        if error_row := chunks_df.select("fault").dropna().first():
            raise ExtractError(error_row.fault)
        if split:
            scratch_folder = cleanup and cleanup.enter_context(
                scratch_space(spark, "split")
            )
            paths = [f"{scratch_folder or create_scratch_folder(spark, 'split')}/parts"]
            write_parts(lines_df, chunks_df, line_end, *paths)
    finally:
        release(chunks_df)
    reader = spark.read.schema(
        StructType([StructField(name, TEXT) for name in raw_names])
    ).options(
        **_CSV_OPTIONS,
        header=not split,
        # Spark's line ending auto-detection would also normalize line endings inside cells.
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    return reader.csv(paths).toDF(*column_names)


def apply_schema(
    cells: DataFrame, schema: StructType, timestamp_format: str | None = None
) -> DataFrame:
    """Select the schema's columns by name and cast them. Other columns are dropped."""
    missing_cols = [name for name in schema.names if name not in cells.columns]
    if missing_cols:
        raise ExtractError(f"the extract lacks the columns {missing_cols}")
    return cells.select([parse_cell(field, timestamp_format) for field in schema])


def infer_schema(cells: DataFrame) -> StructType:
    """Infer each column's type as the one shared by all its non-empty cells, defaulting to string.

    All rows are scanned in a single pass that aggregates each column into a bitmask of its types.
    """
    type_masks = cells.agg(
        *[F.bit_or(infer_type_bit(cells[name])) for name in cells.columns]
    ).first()
    type_by_bit = {bit: data_type for data_type, bit in TYPE_BITS.items()}
    return StructType(
        [
            StructField(name, type_by_bit.get(mask, TEXT))
            for name, mask in zip(cells.columns, type_masks)
        ]
    )


def write_extract(
    rows: DataFrame,
    path: str,
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    *,
    compress: bool = False,
) -> None:
    """Write rows to a new folder in the CSV format that the loaders read, with booleans as Yes/No.

    With ``compress``, the files are gzipped and small enough to load in parallel without splitting.
    """
    yes_no_cols = {
        f.name: F.when(rows[f.name], "Yes").when(~rows[f.name], "No")
        for f in rows.schema
        if f.dataType == BOOLEAN
    }
    rows.withColumns(yes_no_cols).write.options(
        **_CSV_OPTIONS,
        **(files.COMPRESSED_TEXT_OPTIONS if compress else {}),
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=timestamp_format,
    ).csv(path)


def _match_table_name(name: str, target_table: str) -> tuple[str | None, str]:
    """Return the table with the longest match in ``name``, and the suffix after the match."""
    for table in sorted(
        {target_table, *STAGING_SCHEMAS, *_TABLE_ALIASES}, key=lambda t: (-len(t), t)
    ):
        if match := re.search(table.replace("_", "[-_. ]?"), name):
            return _TABLE_ALIASES.get(table, table), name[match.end() :]
    return None, name


def _read_header_line(lines_df: DataFrame) -> str | None:
    first_row = lines_df.filter("_metadata.file_block_start = 0").first()
    return first_row.value if first_row and first_row.value.strip() else None


def _parse_column_names(header: Sequence[str], aliases: Mapping[str, str]) -> list[str]:
    names = ["_".join(re.findall(r"\w+", raw_name.lower())) for raw_name in header]
    names = [
        aliases.get(name, name) or f"column_{i}"
        for i, name in enumerate(names, start=1)
    ]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ExtractError(f"the header repeats the columns {duplicates}")
    return names
