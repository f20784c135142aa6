"""Low-cost approximate aggregations for routine checks.

Each task summarises its rows in a fixed-size sketch, and only the sketches are merged. Raw values
are never shuffled, so data skew is not a concern.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.operators.stacking import union_with_label
from trialhouse.plans.cohorts import cohort_label, studies_with_pharma_flag
from trialhouse.schema import CORE_TABLES, STUDIES, STUDY_KEY
from trialhouse.sources.tables import Source, open_tables

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The frequent-items sketch tracks this many values per reportable value, which keeps its error
# below a tenth of the reporting threshold.
_TRACKED_ITEMS_FACTOR = 25

SKEW_PRONE_COLUMNS = {
    "locations": (STUDY_KEY, "facility_city"),
    STUDIES: ("lead_sponsor_agency", "condition"),
    "interventions": ("intervention_name",),
}


def approx_key_counts(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Count rows exactly and estimate distinct study keys, per staging table and for ``all``."""
    registry = open_tables(spark, source)
    agg_exprs = [
        F.count("*").alias("rows"),
        F.hll_sketch_agg(STUDY_KEY, _HLL_BITS).alias("keys"),
    ]
    sketches = union_with_label(
        {table: registry.staging(table).agg(*agg_exprs) for table in tables}
    )
    return (
        sketches.withColumn(
            "table_name", F.explode(F.array("table_name", F.lit("all")))
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
        )
    )


def approx_enrollment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate enrollment quartiles and p95 by cohort and phase. Outliers do not need capping."""
    quantiles = F.percentile_approx(
        "enrollment", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        studies_with_pharma_flag(open_tables(spark, source), "phase", "enrollment")
        .filter(F.isnotnull("enrollment"))
        .groupBy(cohort_label(), "phase")
        .agg(
            F.count("*").alias("studies"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_frequent_values(
    spark: SparkSession,
    source: Source,
    *,
    columns: Mapping[str, Sequence[str]] = SKEW_PRONE_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Find values that occur in more than ``share`` of a staging column's non-null rows.

    There are no false negatives, and any false positive has a frequency of at least ``share / 2``.
    """
    registry = open_tables(spark, source)
    return union_with_label(
        {
            t: _approx_frequent_values(registry.staging(t), names, share)
            for t, names in columns.items()
        }
    )


def _approx_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    threshold = 0.75 * share
    # The maximum number of values that can reach the threshold, plus one for null.
    top_k = int(1 / threshold) + 1
    sketch_args = F.lit(top_k), F.lit(top_k * _TRACKED_ITEMS_FACTOR)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled_rows"),
            F.call_function(
                "approx_top_k", F.col(name).cast("string"), *sketch_args
            ).alias("leaders"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select(
            "column_name",
            "filled_rows",
            F.inline("leaders").alias("value", "approx_rows"),
        )
        .filter(
            F.isnotnull("value")
            & (F.col("approx_rows") >= threshold * F.col("filled_rows"))
        )
        .select("column_name", "value", "filled_rows", "approx_rows")
    )
