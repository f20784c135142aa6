"""Analyze whether large pharma companies target novel or well-studied conditions and drugs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialhouse.functions.measures import COMPLETED
from trialhouse.functions.text import normalize_name, has_text
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.plans.cohorts import cohort_label, studies_with_pharma_flag
from trialhouse.schema import PHARMA_TRIALS, STUDY_KEY
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, Tables, open_tables

LATE_PHASES = ("Phase 3", "Phase 4")


def condition_crowding(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the pharma share of studies for each condition.

    ``crowding`` is that share divided by the pharma share of all studies with a condition. A value
    above 1 means pharma companies are overrepresented in the condition.
    """
    condition_counts = (
        studies_with_pharma_flag(open_tables(spark, source), "condition")
        .filter(has_text("condition"))
        .groupBy(normalize_name("condition").alias("condition"))
        .agg(
            F.count("*").alias("studies"),
            F.count_if("is_pharma").alias("pharma_studies"),
        )
    )
    overall_share = condition_counts.agg(
        F.sum("pharma_studies") / F.sum("studies")
    ).scalar()
    share = F.col("pharma_studies") / F.col("studies")
    return condition_counts.select(
        "*",
        share.alias("pharma_share"),
        F.try_divide(share, overall_share).alias("crowding"),
    )


def entry_into_treated_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of drug studies that have a precedent, by start year and cohort.

    A precedent is another late-phase drug study of the same condition that was completed before
    the study's start date.

    To avoid a self-join, start and completion events are aggregated by condition and day, and
    precedents are counted with a running total. Even the most studied condition therefore has only
    a few rows per day.
    """
    tables = open_tables(spark, source)
    columns = ["condition", "phase", "overall_status", "start_date", "completion_date"]
    is_precedent = F.col("phase").isin(*LATE_PHASES) & (
        F.col("overall_status") == COMPLETED
    )
    studies = (
        studies_with_pharma_flag(tables, *columns)
        .filter(F.isnotnull("start_date") & has_text("condition"))
        .join(_get_drug_interventions(tables).select(STUDY_KEY).distinct(), STUDY_KEY)
        .select(
            normalize_name("condition").alias("condition"),
            cohort_label(),
            "start_date",
            F.when(is_precedent, F.date_add("completion_date", 1)).alias(
                "precedent_from"
            ),
        )
    )
    # A study whose completion date precedes its start date would count as its own precedent.
    is_own_precedent = F.coalesce(
        F.col("precedent_from") <= F.col("start_date"), F.lit(False)
    )
    start_event = [F.col("start_date"), F.col("cohort"), is_own_precedent.cast("int")]
    completion_event = [F.col("precedent_from"), F.lit(None), F.lit(0)]
    events = F.stack(F.lit(2), *start_event, *completion_event).alias(
        "day", "cohort", "own"
    )
    daily_counts = (
        studies.select("condition", events)
        .filter(F.isnotnull("day"))
        .groupBy("condition", "day", "cohort", "own")
        .agg(F.count("*").alias("events"))
    )
    is_start = F.isnotnull("cohort")
    event_count = F.col("events")
    running_window = Window.partitionBy("condition").orderBy("day")
    cumulative_completions = F.sum(F.when(is_start, 0).otherwise(event_count)).over(
        running_window
    )
    treated_count = F.sum(F.when(F.col("precedents") > 0, event_count).otherwise(0))
    total_precedents = F.sum(F.col("precedents").cast("double") * event_count)
    return (
        daily_counts.withColumn("precedents", cumulative_completions - F.col("own"))
        .filter(is_start)
        .groupBy(_start_year("day"), "cohort")
        .agg(
            F.sum(event_count).alias("studies"),
            treated_count.alias("treated_studies"),
            (treated_count / F.sum(event_count)).alias("treated_share"),
            (total_precedents / F.sum(event_count)).alias("avg_precedents"),
        )
    )


def untreated_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize pharma activity in conditions that have no completed late-phase drug study.

    ``entered`` is true if the pharma trial list includes a drug study of the condition, and
    ``entered_share`` is its mean over these conditions. Conditions are case-folded but not split.
    """
    tables = open_tables(spark, source)
    drug_studies = (
        _get_drug_interventions(tables)
        .select(STUDY_KEY)
        .distinct()
        .withColumn("is_drug", F.lit(True))
    )
    studies = (
        studies_with_pharma_flag(tables, "condition", "phase", "overall_status")
        .filter(has_text("condition"))
        .withColumn("condition", normalize_name("condition"))
        .join(drug_studies, STUDY_KEY, "left")
    )
    is_drug = F.col("is_drug")
    is_late_phase = F.col("phase").isin(*LATE_PHASES)
    is_treatment = is_drug & is_late_phase & (F.col("overall_status") == COMPLETED)
    untreated = materialize(
        studies.groupBy("condition")
        .agg(
            F.count("*").alias("studies"),
            F.count_if(is_drug).alias("drug_studies"),
            F.count_if(is_drug & F.col("is_pharma")).alias("pharma_drug_studies"),
            F.count_if(is_treatment).alias("treatments"),
        )
        .filter(F.col("treatments") == 0)
        .drop("treatments")
    )
    sponsors = tables.modeled(PHARMA_TRIALS).select(STUDY_KEY, "sponsor").distinct()
    sponsor_counts = (
        adaptive_skew_join(studies.filter(is_drug), sponsors, [STUDY_KEY])
        .groupBy("condition")
        .agg(F.count_distinct("sponsor").alias("firms"))
    )
    has_pharma_study = F.col("pharma_drug_studies") > 0
    entered_share = untreated.agg(F.avg(has_pharma_study.cast("int"))).scalar()
    conditions = untreated.join(sponsor_counts, "condition", "left").fillna(
        {"firms": 0}
    )
    return conditions.withColumns(
        {"entered": has_pharma_study, "entered_share": entered_share}
    )


def new_drug_share_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of drug studies that are first to test a drug, by start year and cohort.

    Drugs are identified by case-folded name, and placebo is excluded. All studies tied for a
    drug's earliest start date count as first.
    """
    tables = open_tables(spark, source)
    studies = studies_with_pharma_flag(tables, "start_date").filter(
        F.isnotnull("start_date")
    )
    trials = materialize(adaptive_skew_join(tested_drugs(tables), studies, [STUDY_KEY]))
    first_starts = trials.groupBy("drug").agg(F.min("start_date").alias("start_date"))
    return (
        adaptive_skew_join(
            trials,
            first_starts.withColumn("debut", F.lit(True)),
            ["drug", "start_date"],
            "left",
        )
        .groupBy(STUDY_KEY, "start_date", "is_pharma")
        .agg(F.bool_or("debut").alias("is_novel"))
        .groupBy(_start_year("start_date"), cohort_label())
        .agg(
            F.count("*").alias("studies"), F.count_if("is_novel").alias("novel_studies")
        )
        .withColumn("novel_share", F.col("novel_studies") / F.col("studies"))
    )


def sponsor_concentration_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sponsor concentration among industry-sponsored studies, by start year.

    ``concentration`` is the Herfindahl index: the sum of all sponsors' squared shares.
    """
    columns = ["lead_sponsor_agency", "lead_sponsor_agency_class", "start_date"]
    # Group sponsors by size (study count) to keep the ranking window small: n studies yield at
    # most sqrt(2n) distinct sizes.
    size_histogram = (
        studies_with_pharma_flag(open_tables(spark, source), *columns)
        .filter(F.col("lead_sponsor_agency_class") == "Industry")
        .filter(F.isnotnull("start_date") & has_text("lead_sponsor_agency"))
        .groupBy(_start_year("start_date"), normalize_name("lead_sponsor_agency"))
        .agg(
            F.count("*").alias("size"), F.count_if("is_pharma").alias("pharma_studies")
        )
        .groupBy("start_year", "size")
        .agg(
            F.count("*").alias("sponsors"),
            F.sum("pharma_studies").alias("pharma_studies"),
        )
    )
    size = F.col("size")
    sponsor_count = F.col("sponsors")
    larger_sponsor_count = (
        F.sum(sponsor_count).over(Window.partitionBy("start_year").orderBy(size.desc()))
        - sponsor_count
    )
    total_studies = F.sum(size * sponsor_count)
    return (
        size_histogram.withColumn(
            "in_top_ten",
            F.greatest(F.least(sponsor_count, 10 - larger_sponsor_count), F.lit(0)),
        )
        .groupBy("start_year")
        .agg(
            total_studies.alias("studies"),
            F.sum(sponsor_count).alias("sponsors"),
            (F.sum(size * F.col("in_top_ten")) / total_studies).alias("top_ten_share"),
            (F.sum(size**2 * sponsor_count) / total_studies**2).alias("concentration"),
            (F.sum("pharma_studies") / total_studies).alias("pharma_share"),
        )
    )


def tested_drugs(tables: Tables) -> DataFrame:
    """Return distinct pairs of study key and case-folded ``drug`` name, excluding placebo."""
    drugs = _get_drug_interventions(tables).select(
        STUDY_KEY, normalize_name("intervention_name").alias("drug")
    )
    return drugs.filter(F.col("drug") != "placebo").distinct()


def _start_year(date_col: str) -> Column:
    return F.year(date_col).cast("long").alias("start_year")


def _get_drug_interventions(tables: Tables) -> DataFrame:
    return tables.modeled("interventions").filter(F.col("intervention_type") == "Drug")
