"""Graph analyses of collaborations between organisations and links between follow-up studies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.text import normalize_name
from trialhouse.operators.components import connected_components
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.operators.pagerank import pagerank
from trialhouse.plans.success import study_collaborators
from trialhouse.schema import STUDIES, STUDY_KEY
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, Tables, open_tables


def collaboration_components(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each organisation to its connected component in the collaboration graph.

    Edges link a study's lead sponsor to each of its collaborators. Names are case-folded, and each
    component is labelled with its alphabetically first member.
    """
    tables = open_tables(spark, source)
    edges = materialize(_build_partnership_edges(tables))
    organisations = (
        _lead_sponsors(tables)
        .select(F.col("sponsor").alias("node"))
        .union(edges.select("dst"))
        .dropna()
        .distinct()
    )
    components = _label_components(organisations, edges)
    return components.toDF("organisation", "component", "component_size")


def collaboration_influence(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each linked organisation's partner count and PageRank, weighted by shared studies."""
    edges = _build_partnership_edges(open_tables(spark, source))
    return pagerank(edges, iterations, damping).toDF(
        "organisation", "partners", "influence"
    )


def study_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group each original study and its follow-ups into a family identified by its minimum key.

    A study is a follow-up if its secondary ID matches the protocol ID of another study with the
    same sponsor.
    """
    columns = ["lead_sponsor_agency", "org_study_id", "secondary_id"]
    studies = materialize(open_tables(spark, source).curated(STUDIES, *columns))
    join_keys = ["lead_sponsor_agency", "protocol_id"]
    stacked_ids = F.stack(
        F.lit(2), "org_study_id", F.lit(True), "secondary_id", F.lit(False)
    )
    protocol_refs = studies.select(
        STUDY_KEY, "lead_sponsor_agency", stacked_ids.alias("protocol_id", "is_own")
    ).filter((F.col("lead_sponsor_agency") != "") & (F.col("protocol_id") != ""))
    # If an ID appears as both a protocol ID and a secondary ID, all its studies are connected.
    # Linking each to one representative takes one edge per study instead of one per pair.
    representatives = (
        protocol_refs.groupBy(*join_keys)
        .agg(
            F.min(STUDY_KEY).alias("dst"),
            (F.bool_or("is_own") & ~F.bool_and("is_own")).alias("links"),
        )
        .filter("links")
    )
    edges = adaptive_skew_join(protocol_refs, representatives, join_keys).select(
        F.col(STUDY_KEY).alias("src"), "dst"
    )
    components = _label_components(
        studies.select(F.col(STUDY_KEY).alias("node")), materialize(edges)
    )
    return components.toDF(STUDY_KEY, "family_id", "family_size")


def _lead_sponsors(tables: Tables) -> DataFrame:
    studies = tables.curated(STUDIES, "lead_sponsor_agency")
    return studies.select(
        STUDY_KEY, normalize_name("lead_sponsor_agency").alias("sponsor")
    )


def _build_partnership_edges(tables: Tables) -> DataFrame:
    """Build edges from sponsor (null if missing) to collaborator, weighted by study count."""
    return (
        adaptive_skew_join(
            study_collaborators(tables), _lead_sponsors(tables), [STUDY_KEY]
        )
        .groupBy(F.col("sponsor").alias("src"), F.col("agency").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def _label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's component and component size; isolated nodes are singleton components."""
    return nodes.join(connected_components(edges), "node", "left").select(
        "node", F.coalesce("component", "node"), F.coalesce("size", F.lit(1))
    )
