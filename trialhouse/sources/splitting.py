"""Validate CSV quoting and split large files into parts that can be parsed in parallel.

Spark reads a multiline CSV file in a single task, since a task that starts mid-file cannot tell
whether a line break ends a record. Quotes come in pairs, however, so a line starts inside a cell
if and only if an odd number of quotes precede it. The file is therefore read as chunks of plain
lines, and a running quote count identifies the chunks that start mid-record. The same pass detects
stray quotes in files of every size, so splitting never changes which files are accepted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A file of this size takes seconds to parse.
_SMALL_FILE_BYTES = 256 * 2**20
# Approximate cost of splitting and parsing, relative to parsing alone.
_COST_FACTOR = 3
# A chunk (the "stretch" column) is up to 2**16 consecutive lines within one file block.
_CHUNK_KEY = ["file", "block", "block_bytes", "stretch"]
_CHUNK_BITS = 16

# Match the rest of a quoted cell (possibly multiline), any single cell, and the remaining cells.
_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+(?:"|\z)'
_CELL_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|[^",]*+)'
_REMAINING_CELLS_PATTERN = rf"(?:,{_CELL_PATTERN})*+\r?\z"
_RECORD_START_LINE_PATTERN = rf"\A\uFEFF?{_CELL_PATTERN}{_REMAINING_CELLS_PATTERN}"
_CONTINUATION_LINE_PATTERN = rf"\A{_QUOTED_TAIL_PATTERN}{_REMAINING_CELLS_PATTERN}"
# Bit flags for a line: malformed if it starts outside a quoted cell, malformed if it starts
# inside one, and has an odd number of quotes.
_BAD_OUTSIDE, _BAD_INSIDE, _ODD = 1, 2, 4


def should_split(largest_bytes: int, total_bytes: int, cores: int) -> bool:
    """Estimate whether a parallel split and parse is faster than parsing the largest file whole."""
    return largest_bytes > max(_SMALL_FILE_BYTES, _COST_FACTOR * total_bytes / cores)


def has_oversized_file(text: DataFrame, paths: Sequence[str]) -> bool:
    """Return whether to split the files at ``paths``, read as ``text``, using only metadata."""
    if text.filter(F.col("_metadata.file_size") > _SMALL_FILE_BYTES).isEmpty():
        return False
    spark = text.sparkSession
    files_df = spark.read.format("binaryFile").load(list(paths))
    splittable_bytes = F.when(F.col("path").endswith(".gz"), 0).otherwise(
        F.col("length")
    )
    largest_bytes, total_bytes = files_df.agg(
        F.max(splittable_bytes), F.sum("length")
    ).first()
    return should_split(
        largest_bytes, total_bytes, spark.sparkContext.defaultParallelism
    )


def describe_chunks(text: DataFrame, header: str) -> DataFrame:
    """Summarize each chunk of the CSV files read as ``text``, without shuffling the lines.

    Returns:
        One row per chunk, with the line where its own records start, the earlier chunk whose
        record it continues, and any validation error in ``fault``: a stray or unclosed quote, or
        a file whose first line does not match ``header``.
    """
    has_quotes = F.col("quotes") > 0
    line_flags = (
        F.when(F.col("value").rlike(_RECORD_START_LINE_PATTERN), 0).otherwise(
            _BAD_OUTSIDE
        )
        + F.when(F.col("value").rlike(_CONTINUATION_LINE_PATTERN), 0).otherwise(
            _BAD_INSIDE
        )
        + F.expr(f"(quotes & 1) * {_ODD} + shiftleft(line % {1 << _CHUNK_BITS}, 3)")
    )
    # Fold the line flags into the same three flags for the chunk. While the running quote count
    # is odd, a line's inside and outside flags are swapped.
    chunk_flags_sql = f"""aggregate(
        sort_array(collect_list(notes)), 0,
        (sum, line) -> (sum | if(sum < {_ODD}, line & 3, (line & 1) << 1 | (line & 2) >> 1))
            ^ (line & {_ODD})
    )"""
    chunks_df = (
        _number_lines(text)
        .withColumn(
            "quotes", F.expr("octet_length(value) - octet_length(replace(value, '\"'))")
        )
        .withColumn("notes", F.when(has_quotes, line_flags.cast("int")))
        .groupBy(_CHUNK_KEY)
        .agg(
            F.expr(f"{chunk_flags_sql} AS notes"),
            F.expr("min(line) AS first"),
            F.expr("max(line) AS last"),
            F.expr("min(if(quotes & 1 = 1, line, NULL)) AS first_odd"),
            F.min(F.when(F.col("value") == header, F.col("line"))).alias("header_line"),
        )
    )
    file_window = Window.partitionBy("file").orderBy("block", "stretch")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    annotated_df = chunks_df.withColumns(
        {
            "inside": F.count_if(F.col("notes") >= _ODD).over(preceding_window) % 2
            == 1,
            "opens_file": F.lag("first").over(file_window).isNull(),
            "ends_file": F.lead("first").over(file_window).isNull(),
        }
    )
    error_sql = f"""CASE
        WHEN opens_file AND NOT header_line <=> first THEN 'the header differs'
        WHEN notes & if(inside, {_BAD_INSIDE}, {_BAD_OUTSIDE}) > 0 THEN 'there is a stray quote'
        WHEN ends_file AND inside != (notes >= {_ODD}) THEN 'a quote is never closed'
    END || ' in ' || file"""
    # A record continued from an earlier chunk ends at the first line with an odd quote count, if any.
    first_record_line = F.expr("if(inside, first_odd + 1, first)")
    return annotated_df.withColumns(
        {
            "fault": F.expr(error_sql),
            "own_from": first_record_line,
            "continues": F.last(
                F.when(first_record_line.isNotNull(), F.col("first")), True
            ).over(preceding_window),
        }
    )


def write_parts(
    text: DataFrame, chunks_df: DataFrame, line_end: str, folder: str
) -> None:
    """Split validated CSV files, read as ``text``, on record boundaries into headerless parts."""
    is_header_sql = """CASE
        WHEN first IS NULL OR line NOT BETWEEN first AND last
        THEN raise_error(file || ' changed, or was cut differently, while it was read') IS NULL
        ELSE opens_file AND line = first
    END"""
    value = F.col("value")
    if line_end == "\r\n":
        # A file may lack a final line ending, which would merge its last record with the next one.
        is_unterminated = F.expr("ends_file AND line = last") & ~value.endswith("\r")
        value = F.when(is_unterminated, F.concat(value, F.lit("\r"))).otherwise(value)
    (
        _number_lines(text)
        .join(chunks_df, _CHUNK_KEY, "left")
        .filter(~F.expr(is_header_sql))
        .select(
            "file",
            "block",
            "line",
            value.alias("value"),
            "own_from",
            "first",
            "continues",
        )
        .repartition(F.expr("if(line >= own_from, first, continues)"))
        .sortWithinPartitions("file", "block", "line")
        .select("value")
        .write.text(folder, lineSep="\n")
    )


def _number_lines(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_bytes",
        "monotonically_increasing_id() AS line",
        "value",
    ).withColumn("stretch", F.shiftright("line", _CHUNK_BITS))
