"""Metrics for drug phase progression, time to trial end and results disclosure."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialhouse.functions.measures import COMPLETED, TERMINATED, status_counts
from trialhouse.functions.text import normalize_name, has_text
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.operators.ranking import keep_first_per_key
from trialhouse.plans.cohorts import cohort_label, pharma_keys, studies_with_pharma_flag
from trialhouse.plans.innovation import tested_drugs
from trialhouse.schema import SERIAL_ID, STUDIES, STUDY_KEY
from trialhouse.sources.tables import Source, open_tables

PHASES = ("Phase 1", "Phase 2", "Phase 3", "Phase 4")


def drug_phase_progression(spark: SparkSession, source: Source) -> DataFrame:
    """Compute drug advancement rates and median days to the next phase, by phase and cohort.

    A drug enters a phase with its earliest studies in that phase, and is in the pharma cohort if
    any of those is a pharma trial. It advances if any sponsor starts a next-phase study of it on a
    later date.

    Studies are pre-aggregated to one row per drug, phase and day, so even the most tested drug's
    row count is bounded by the date range.
    """
    tables = open_tables(spark, source)
    studies = studies_with_pharma_flag(tables, "phase", "start_date")
    studies = studies.filter(F.col("phase").isin(*PHASES) & F.isnotnull("start_date"))
    stage = F.array_position(F.lit(list(PHASES)), F.col("phase"))
    day = F.unix_date("start_date")
    daily_starts = (
        adaptive_skew_join(tested_drugs(tables), studies, [STUDY_KEY])
        .groupBy("drug", stage.alias("stage"), day.alias("day"))
        .agg(F.bool_or("is_pharma").alias("is_pharma"))
    )
    # Emit each row twice: for its own phase, and as a candidate transition from the previous phase.
    stacked_stages = F.stack(
        F.lit(2), "stage", F.lit(True), F.col("stage") - 1, F.lit(False)
    )
    is_own_phase = F.col("is_own")
    day = F.col("day")
    entry_day = F.col("entered")
    phase_entries = (
        daily_starts.select(
            "drug", "day", "is_pharma", stacked_stages.alias("stage", "is_own")
        )
        .filter(F.col("stage").between(1, len(PHASES) - 1))
        .withColumn(
            "entered",
            F.min(F.when(is_own_phase, day)).over(Window.partitionBy("drug", "stage")),
        )
        .filter(day >= entry_day)
        .groupBy("drug", "stage")
        .agg(
            F.bool_or(is_own_phase & (day == entry_day) & F.col("is_pharma")).alias(
                "is_pharma"
            ),
            F.min(F.when(~is_own_phase & (day > entry_day), day - entry_day)).alias(
                "days"
            ),
        )
    )
    phase = F.element_at(F.lit(list(PHASES)), F.col("stage").cast("int"))
    # The median's aggregation buffer holds one count per distinct value of ``days``.
    return phase_entries.groupBy(phase.alias("phase"), cohort_label()).agg(
        F.count("*").alias("drugs"),
        F.count("days").alias("advanced"),
        (F.count("days") / F.count("*")).alias("advance_rate"),
        F.median("days").alias("median_days"),
    )


def time_to_trial_end(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate running, completed and terminated shares by cohort and months since study start.

    Uses the Aalen-Johansen estimator: a study that has not ended counts as ``at_risk`` until its
    last record update, and is then ``censored``. Withdrawn studies never started and are excluded,
    as are studies with missing or reversed dates. Each window partition has one row per month.
    """
    tables = open_tables(spark, source)
    status = F.col("overall_status")
    months = F.col("months")

    def to_month_index(date_col: Column) -> Column:
        return F.year(date_col).cast("long") * 12 + F.month(date_col)

    has_ended = status.isin(COMPLETED, TERMINATED)
    observation_end = F.when(has_ended, F.col("completion_date")).otherwise(
        F.col("last_changed_date")
    )
    duration = to_month_index(observation_end) - to_month_index(F.col("start_date"))
    versions = tables.staging(STUDIES).select(
        STUDY_KEY, SERIAL_ID, status, duration.alias("months")
    )
    monthly_counts = (
        keep_first_per_key(versions, [STUDY_KEY], [F.asc(SERIAL_ID)])
        .filter(~status.eqNullSafe("Withdrawn") & (months >= 0))
        .join(pharma_keys(tables), STUDY_KEY, "left")
        .groupBy(cohort_label(), "months")
        .agg(*status_counts())
    )
    asc_window = Window.partitionBy("cohort").orderBy("months")
    desc_window = Window.partitionBy("cohort").orderBy(F.desc("months"))
    at_risk = F.col("at_risk")
    ended_count = F.col("completed") + F.col("terminated")

    def cumulative_incidence(outcome: str) -> Column:
        return F.sum(F.col("running_before") * F.col(outcome) / at_risk).over(
            asc_window
        )

    return (
        monthly_counts.withColumn("at_risk", F.sum("studies").over(desc_window))
        .withColumn(
            "running_share", F.product(1 - ended_count / at_risk).over(asc_window)
        )
        .withColumn("running_before", F.lag("running_share", 1, 1.0).over(asc_window))
        .select(
            *["cohort", "months", "at_risk", "completed", "terminated"],
            (F.col("studies") - ended_count).alias("censored"),
            "running_share",
            cumulative_incidence("completed").alias("completed_share"),
            cumulative_incidence("terminated").alias("terminated_share"),
        )
    )


def results_disclosure_by_sponsor(spark: SparkSession, source: Source) -> DataFrame:
    """Count each sponsor's completed and terminated studies with no posted or published results.

    ``undisclosed_enrollment`` is the total enrollment of those studies. ``publications`` counts
    distinct papers per sponsor and status. Sponsors are identified by case-folded name.
    """
    tables = open_tables(spark, source)
    group_keys = ["sponsor", "overall_status"]
    ended_studies = (
        tables.curated(STUDIES, "lead_sponsor_agency", "overall_status", "enrollment")
        .filter(F.col("overall_status").isin(COMPLETED, TERMINATED))
        .filter(has_text("lead_sponsor_agency"))
        .withColumn("sponsor", normalize_name("lead_sponsor_agency"))
    )
    papers = tables.staging("results_reference").select(STUDY_KEY, "pmid").distinct()
    posted = tables.keys("clinical_results").withColumn("posted", F.lit(True))
    published = papers.select(STUDY_KEY).distinct().withColumn("published", F.lit(True))
    is_undisclosed = F.isnull("posted") & F.isnull("published")
    disclosure = (
        ended_studies.join(posted, STUDY_KEY, "left")
        .join(published, STUDY_KEY, "left")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("studies"),
            F.count("posted").alias("posted"),
            F.count("published").alias("published"),
            F.count_if(is_undisclosed).alias("undisclosed"),
            (F.count_if(is_undisclosed) / F.count("*")).alias("undisclosed_share"),
            F.sum(F.when(is_undisclosed, F.col("enrollment"))).alias(
                "undisclosed_enrollment"
            ),
        )
    )
    publication_counts = (
        adaptive_skew_join(papers, ended_studies, [STUDY_KEY])
        .groupBy(group_keys)
        .agg(F.count_distinct("pmid").alias("publications"))
    )
    return disclosure.join(publication_counts, group_keys, "left").fillna(0)
