"""Parse each study's free-form eligibility text into individual criteria."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.operators.ranking import keep_first_per_key
from trialhouse.schema import SERIAL_ID, STUDIES, STUDY_KEY
from trialhouse.sources.scratch import materialize, release
from trialhouse.sources.tables import Source, open_tables
from trialhouse.sources.warehouse import CURATED, Target, open_warehouse

CRITERIA_TABLE = "eligibility_criteria"

_HEADING_PATTERN = r"(?i)\A(in|ex)clusion criteria:?\z"
# Split lines never contain a newline, so these are safe section and criterion delimiters.
_NEW_SECTION, _NEW_CRITERION = "\nS", "\nC"


def parse_eligibility_criteria(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Create or replace the curated criteria table from each study's first record by serial ID.

    A criterion spans consecutive lines up to a blank line, a heading or the next "- " bullet.

    Returns:
        The stored table, with one row per criterion: ``nct_number``; the 1-based ``position`` in
        the text; the ``section`` (``inclusion`` or ``exclusion``, or null before any heading); the
        ``criterion`` as a single line; and ``studies_using``, the number of distinct studies with
        the same wording in the same section.
    """
    versions_df = (
        open_tables(spark, source)
        .staging(STUDIES)
        .select(STUDY_KEY, CRITERIA_TABLE, SERIAL_ID)
    )
    studies_df = keep_first_per_key(versions_df, [STUDY_KEY], [F.asc(SERIAL_ID)])
    lines = F.transform(
        F.split(CRITERIA_TABLE, "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    # Use an outer explode, or Spark parses each text twice more to filter out null or empty arrays.
    criteria_df = materialize(
        studies_df.withColumn("lines", lines)
        .select(
            STUDY_KEY,
            F.posexplode_outer(_extract_criteria(F.col("lines"))).alias(
                "index", "rule"
            ),
        )
        .filter(F.isnotnull("index"))
    )
    usage_df = criteria_df.groupBy("rule").agg(
        F.count_distinct(STUDY_KEY).alias("studies_using")
    )
    position = (F.col("index").cast("long") + 1).alias("position")
    result_df = adaptive_skew_join(criteria_df, usage_df, ["rule"]).select(
        STUDY_KEY, position, "rule.*", "studies_using"
    )
    stored_df = open_warehouse(spark, target).replace(
        CURATED, CRITERIA_TABLE, result_df, result_df.schema
    )
    release(criteria_df)
    return stored_df


def _extract_criteria(lines: Column) -> Column:
    """Parse trimmed lines into an array of (``section``, ``criterion``) structs."""

    def add_delimiter(line: Column, index: Column) -> Column:
        previous = F.coalesce(F.get(lines, index - 1), F.lit(""))
        is_start = (
            line.startswith("- ") | (previous == "") | previous.rlike(_HEADING_PATTERN)
        )
        section = F.lower(F.substring_index(line, " ", 1))
        return (
            F.when(line == "", "")
            .when(line.rlike(_HEADING_PATTERN), F.concat(F.lit(_NEW_SECTION), section))
            .otherwise(F.concat(F.when(is_start, _NEW_CRITERION).otherwise(" "), line))
        )

    def parse_section(parts: Column) -> Column:
        section = F.when(parts[0] != "", parts[0]).alias("section")
        return F.transform(
            F.slice(parts, 2, F.size(parts)),
            lambda text: F.struct(
                section, F.regexp_replace(text, r"\A- +", "").alias("criterion")
            ),
        )

    sections = F.split(
        F.array_join(F.transform(lines, add_delimiter), ""), _NEW_SECTION
    )
    parts = F.transform(sections, lambda section: F.split(section, _NEW_CRITERION))
    return F.flatten(F.transform(parts, parse_section))
