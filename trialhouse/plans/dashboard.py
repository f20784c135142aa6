"""The six dashboard reports.

Catalog views require SQL text, so these reports are written in Spark SQL. Each report shares its
statement with the view that ``trialhouse.jobs.views`` publishes, which keeps the two in sync.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialhouse.functions.measures import COMPLETED, TERMINATED
from trialhouse.schema import PHARMA_TRIALS, STUDIES
from trialhouse.sources.tables import Source, open_tables

# Dataset labels for the comparison reports, as SQL literals.
_REGISTRY_LABEL = "'clinical studies main'"
_PHARMA_LABEL = r"'aero bird\'s eye'"

# Comparison report defaults: the enrollment outlier threshold, the percentage of studies above
# which a status is common, and the number of conditions shown.
ENROLLMENT_CAP = 75_000
COMMON_STATUS_PERCENT = 2.0
TOP_CONDITIONS = 10

# Fixed denominators for percentages: (registry total, pharma total).
Totals = tuple[int, int]


@dataclass(frozen=True)
class SqlStatement:
    """A Spark SQL query over curated tables.

    Attributes:
        text: The query, with a ``{table}`` placeholder for each table reference.
        reads: The columns required from each table, in addition to the study key.
    """

    text: str
    reads: Mapping[str, Sequence[str]]

    def run(self, spark: SparkSession, source: Source) -> DataFrame:
        tables = open_tables(spark, source)
        input_dfs = {
            table: tables.curated(table, *columns) if columns else tables.keys(table)
            for table, columns in self.reads.items()
        }
        return spark.sql(self.text, **input_dfs)


def completed_by_collaborator_class(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed studies by the class of their first-listed collaborator, highest first."""
    return _collaborator_class_breakdown(COMPLETED).run(spark, source)


def terminated_by_collaborator_class(spark: SparkSession, source: Source) -> DataFrame:
    """Count terminated studies by the class of their first-listed collaborator, highest first."""
    return _collaborator_class_breakdown(TERMINATED).run(spark, source)


def gender_by_sponsor_class(spark: SparkSession, source: Source) -> DataFrame:
    """Count male-only, female-only and all-gender studies for each main sponsor class."""
    return _gender_crosstab().run(spark, source)


def enrollment_comparison(
    spark: SparkSession, source: Source, *, cap: int = ENROLLMENT_CAP
) -> DataFrame:
    """Compare min, max and mean enrollment between pharma sponsors and all other sponsors.

    Pharma sponsors are matched by name, and their studies with enrollment above ``cap`` are
    excluded. Any other sponsor with such a study is excluded entirely. Nulls follow SQL ``NOT IN``
    semantics: if an excluded sponsor has a null name, the statistics for other sponsors are null.
    """
    return _enrollment_comparison(cap).run(spark, source)


def status_comparison(
    spark: SparkSession,
    source: Source,
    *,
    min_percent: float = COMMON_STATUS_PERCENT,
    totals: Totals | None = None,
) -> DataFrame:
    """Compare the share of each common status between all studies and pharma trials.

    A status is common if more than ``min_percent`` of all studies have it. Percentages are relative
    to each dataset's row count, unless ``totals`` overrides the two denominators.
    """
    return _status_comparison(min_percent, totals).run(spark, source)


def condition_comparison(
    spark: SparkSession,
    source: Source,
    *,
    top: int = TOP_CONDITIONS,
    totals: Totals | None = None,
) -> DataFrame:
    """Compare the share of the ``top`` pharma conditions between pharma trials and the registry.

    Percentages are relative to each dataset's row count, unless ``totals`` overrides the two
    denominators.
    """
    return _condition_comparison(top, totals).run(spark, source)


def dashboard_statements() -> dict[str, SqlStatement]:
    """Return each report's statement with default parameters, keyed by view name."""
    return {
        "v_completed_cases": _collaborator_class_breakdown(COMPLETED),
        "v_terminated_cases": _collaborator_class_breakdown(TERMINATED),
        "v_eligibility_gender_count": _gender_crosstab(),
        "v_avg_enrollment": _enrollment_comparison(ENROLLMENT_CAP),
        "v_status": _status_comparison(COMMON_STATUS_PERCENT, None),
        "v_conditions": _condition_comparison(TOP_CONDITIONS, None),
    }


def _collaborator_class_breakdown(status: str) -> SqlStatement:
    query = f"""
        SELECT collaborator_agency_class, count(*) AS `{status.lower()}`
        FROM {{clinical_studies_main}} JOIN {{collaborators}} USING (nct_number)
        WHERE overall_status = '{status}'
        GROUP BY collaborator_agency_class
        ORDER BY `{status.lower()}` DESC, collaborator_agency_class
    """
    input_columns = {
        STUDIES: ["overall_status"],
        "collaborators": ["collaborator_agency_class"],
    }
    return SqlStatement(query, input_columns)


def _gender_crosstab() -> SqlStatement:
    query = """
        SELECT lead_sponsor_agency_class,
               count_if(eligibility_gender = 'Male') AS males_count,
               count_if(eligibility_gender = 'Female') AS females_count,
               count_if(eligibility_gender = 'All') AS all_count
        FROM {clinical_studies_main} JOIN {eligibility} USING (nct_number)
        WHERE lead_sponsor_agency_class IN ('Industry', 'NIH', 'U.S. Fed', 'Other')
        GROUP BY lead_sponsor_agency_class
    """
    input_columns = {
        STUDIES: ["lead_sponsor_agency_class"],
        "eligibility": ["eligibility_gender"],
    }
    return SqlStatement(query, input_columns)


def _enrollment_comparison(cap: int) -> SqlStatement:
    # Spark broadcasts a NOT IN subquery regardless of its size. Flagging sponsors in a single
    # aggregation gives the same result with no join and one scan of the studies.
    def build_stats_sql(predicate: str) -> str:
        return f"""named_struct(
            'min_enrollment', min(smallest) FILTER (WHERE {predicate}),
            'max_enrollment', max(largest) FILTER (WHERE {predicate}),
            'avg_enrollment', try_divide(sum(people) FILTER (WHERE {predicate}),
                                         sum(studies) FILTER (WHERE {predicate})))"""

    query = f"""
        WITH mentions AS (
            SELECT lead_sponsor_agency AS sponsor,
                   CASE WHEN enrollment <= {cap:d} THEN enrollment END AS enrollment,
                   coalesce(enrollment > {cap:d}, false) AS is_excluded,
                   false AS is_firm
            FROM {{clinical_studies_main}}
            UNION ALL
            SELECT sponsor, NULL, true, true FROM {{birds_eye}}
        ),
        sponsors AS (
            SELECT sponsor, bool_or(is_excluded) AS is_excluded, bool_or(is_firm) AS is_firm,
                   min(enrollment) AS smallest, max(enrollment) AS largest,
                   sum(double(enrollment)) AS people, count(enrollment) AS studies
            FROM mentions
            GROUP BY sponsor
        ),
        summary AS (
            SELECT {build_stats_sql("is_firm AND sponsor IS NOT NULL")} AS firms,
                   {build_stats_sql("NOT is_excluded AND sponsor IS NOT NULL")} AS named_others,
                   {build_stats_sql("true")} AS everyone,
                   bool_or(is_excluded) AS excludes_any,
                   bool_or(is_excluded AND sponsor IS NULL) AS excludes_unnamed
            FROM sponsors
        )
        SELECT dataset, figures.*
        FROM summary
        LATERAL VIEW stack(2,
            {_REGISTRY_LABEL}, CASE WHEN excludes_unnamed THEN NULL
                              WHEN excludes_any THEN named_others
                              ELSE everyone END,
            {_PHARMA_LABEL}, firms
        ) AS dataset, figures
    """
    input_columns = {
        STUDIES: ["lead_sponsor_agency", "enrollment"],
        PHARMA_TRIALS: ["sponsor"],
    }
    return SqlStatement(query, input_columns)


def _status_comparison(min_percent: float, totals: Totals | None) -> SqlStatement:
    if totals:
        totals_sql = (
            f"named_struct('studies', {totals[0]:d}L, 'trials', {totals[1]:d}L)"
        )
    else:
        totals_sql = "(SELECT named_struct('studies', sum(studies), 'trials', sum(trials)) FROM counts)"
    query = f"""
        WITH counts AS (
            SELECT overall_status, count(*) AS studies, count(trial.nct_number) AS trials
            FROM {{clinical_studies_main}} AS study
            LEFT JOIN {{birds_eye}} AS trial ON trial.nct_number = study.nct_number
            GROUP BY overall_status
        )
        SELECT dataset, overall_status, count, try_divide(count, whole) * 100 AS percent
        FROM (SELECT *, {totals_sql} AS sizes FROM counts)
        LATERAL VIEW stack(2,
            {_REGISTRY_LABEL}, studies, sizes.studies,
            {_PHARMA_LABEL}, nvl2(overall_status, trials, 0), sizes.trials
        ) AS dataset, count, whole
        WHERE studies * 100 > {float(min_percent)} * sizes.studies AND count > 0
    """
    return SqlStatement(query, {STUDIES: ["overall_status"], PHARMA_TRIALS: []})


def _condition_comparison(top: int, totals: Totals | None) -> SqlStatement:
    study_total_sql = (
        f"{totals[0]:d}" if totals else "(SELECT sum(count + others) FROM study_counts)"
    )
    trial_total_sql = (
        f"{totals[1]:d}" if totals else "(SELECT sum(count) FROM trial_counts)"
    )
    query = f"""
        WITH trial_counts AS (
            SELECT condition, count(*) AS count FROM {{birds_eye}} GROUP BY condition
        ),
        favourites AS (
            SELECT * FROM trial_counts ORDER BY count DESC, condition LIMIT {top:d}
        ),
        study_counts AS (
            SELECT /*+ BROADCAST(favourites) */
                   favourites.condition,
                   count(favourites.condition) AS count,
                   count_if(favourites.condition IS NULL) AS others
            FROM {{clinical_studies_main}} AS study
            LEFT JOIN favourites ON favourites.condition = study.condition
            GROUP BY favourites.condition
        )
        SELECT {_REGISTRY_LABEL} AS dataset, condition, count,
               try_divide(count, {study_total_sql}) * 100 AS percent
        FROM study_counts
        WHERE others = 0
        UNION ALL
        SELECT {_PHARMA_LABEL}, condition, count, try_divide(count, {trial_total_sql}) * 100
        FROM favourites
    """
    return SqlStatement(query, {STUDIES: ["condition"], PHARMA_TRIALS: ["condition"]})
