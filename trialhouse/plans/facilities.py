"""Entity resolution for trial sites: map spelling variants to canonical facilities.

A facility is identified by name, city, state and country. Variants are merged by three match rules:

``name``
    The variants are equal after normalizing case, accents, punctuation, abbreviations and stop words.
``inferred_place``
    A variant has missing location fields, and only one facility with that name matches the rest.
``misspelling``
    A variant is one edit away from a name at the same location, and the differing word is far rarer
    than its counterpart or occurs only in manually entered sites. Distinct facilities can also be
    one edit apart, so similarity alone is not enough. Corrections are applied transitively.

All rules operate on distinct variants by grouping. Two variants are compared only if they share a
blocking key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions import place_names
from trialhouse.functions.measures import completion_rate, status_counts
from trialhouse.functions.text import normalize_name
from trialhouse.layers import to_curated
from trialhouse.operators.joins import salted_join, adaptive_skew_join
from trialhouse.operators.stacking import union_all
from trialhouse.schema import (
    FACILITY_COLUMNS,
    SERIAL_ID,
    STUDIES,
    STUDY_KEY,
    SUBMITTED_SITES,
)
from trialhouse.sources.scratch import materialize, release
from trialhouse.sources.tables import Source, open_tables

# How many times more studies must use a word before a similar word counts as its misspelling. The
# threshold is higher for words found in several cities, which are more likely to be valid names.
MISSPELLING_RATIO = 10
WIDESPREAD_MISSPELLING_RATIO = 200

# Enough pointer-jumping iterations to flatten any correction chain; only a cycle hits the limit.
_MAX_POINTER_JUMPS = 64
# Names per salt value when splitting a skewed bucket of similar names. Does not affect results.
_NAMES_PER_SALT = 2_000
_FACILITY_KEY = ["name", "city", "state", "country"]
_RESOLVED_COLUMNS = ["resolved_name", "resolved_city", "resolved_country"]


def resolve_facilities(spark: SparkSession, source: Source) -> DataFrame:
    """Map every spelling variant of a site to its canonical facility.

    Returns:
        One row per distinct combination of the five facility columns, with ``studies`` (the number
        of studies using it); ``facility_id`` (the lowest serial id of any site at the facility);
        the facility's most frequent ``resolved_name``, ``resolved_city`` and ``resolved_country``;
        and the match rule in ``matched_by``. A site with a missing or placeholder name is marked
        ``unnamed`` and has no facility.
    """
    sites_df = to_curated(
        open_tables(spark, source).modeled("locations"), "locations", grain="record"
    )
    return _resolve_sites(sites_df.withColumn("is_registered", F.lit(True))).drop(
        "is_registered"
    )


def match_submitted_sites(spark: SparkSession, source: Source) -> DataFrame:
    """Match manually entered sites against registry facilities and against each other.

    Returns:
        One row per submitted record, with its facility's ``resolved_name``, ``resolved_city`` and
        ``resolved_country``, and the match rule in ``matched_by``. ``facility_id`` is the
        facility's lowest serial id in ``locations``; it is null if the facility is not in the
        registry (``is_new``) or the site has no name.
    """
    tables = open_tables(spark, source)
    submitted_df = tables.staging(SUBMITTED_SITES).distinct()
    sites_df = union_all(
        to_curated(df, "locations", grain="record").withColumn(
            "is_registered", F.lit(is_registered)
        )
        for df, is_registered in (
            (tables.modeled("locations"), True),
            (submitted_df, False),
        )
    )
    variant_key = F.struct(*FACILITY_COLUMNS).alias("spelling")
    match_columns = [
        "facility_id",
        *_RESOLVED_COLUMNS,
        "matched_by",
        (~F.col("is_registered")).alias("is_new"),
    ]
    crosswalk_df = _resolve_sites(sites_df).select(variant_key, *match_columns)
    return adaptive_skew_join(
        submitted_df.select("*", variant_key), crosswalk_df, ["spelling"]
    ).drop("spelling")


def facility_success_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute status counts and the completion rate of registered studies per resolved facility."""
    tables = open_tables(spark, source)
    variant_key = F.struct(*FACILITY_COLUMNS).alias("spelling")
    group_columns = ["facility_id", *_RESOLVED_COLUMNS]
    crosswalk_df = resolve_facilities(spark, tables).filter(F.isnotnull("facility_id"))
    sites_df = tables.modeled("locations").select(STUDY_KEY, variant_key).distinct()
    resolved_df = adaptive_skew_join(
        sites_df, crosswalk_df.select(variant_key, *group_columns), ["spelling"]
    )
    studies_df = tables.curated(STUDIES, "overall_status")
    return (
        adaptive_skew_join(
            resolved_df.drop("spelling").distinct(), studies_df, [STUDY_KEY]
        )
        .groupBy(*group_columns)
        .agg(*status_counts())
        .select("*", completion_rate())
    )


def _resolve_sites(sites_df: DataFrame) -> DataFrame:
    """Resolve distinct study sites to facilities. Facility ids come from registered sites only."""
    variants_df = materialize(_aggregate_spellings(sites_df))
    is_named = F.coalesce(~place_names.is_placeholder(F.col("name")), F.lit(False))
    imputed_df = materialize(
        _infer_states(_infer_city_and_country(variants_df.filter(is_named)))
    )
    matched_df = materialize(
        _correct_misspellings(imputed_df, _find_misspellings(imputed_df))
    )
    release(imputed_df)

    trimmed_columns = [
        F.trim(name) for name in ["facility_name", "facility_city", "facility_country"]
    ]
    canonical_variant = F.min(
        F.struct(
            F.col("matched_by") == "misspelling",
            F.isnull(normalize_name("facility_city"))
            | F.isnull(normalize_name("facility_country")),
            -F.col("studies"),
            *[
                column.alias(name)
                for column, name in zip(trimmed_columns, _RESOLVED_COLUMNS)
            ],
        )
    )
    facilities_df = matched_df.groupBy("facility").agg(
        F.min(SERIAL_ID).alias("facility_id"),
        (F.count(SERIAL_ID) > 0).alias("is_registered"),
        *[canonical_variant[name].alias(name) for name in _RESOLVED_COLUMNS],
    )
    unnamed_df = variants_df.filter(~is_named).withColumn(
        "matched_by", F.lit("unnamed")
    )
    return (
        adaptive_skew_join(matched_df, facilities_df, ["facility"])
        .unionByName(unnamed_df, allowMissingColumns=True)
        .select(
            *FACILITY_COLUMNS,
            "studies",
            "facility_id",
            *_RESOLVED_COLUMNS,
            "matched_by",
            "is_registered",
        )
    )


def _aggregate_spellings(sites_df: DataFrame) -> DataFrame:
    min_registered_id = F.min(F.when(F.col("is_registered"), F.col(SERIAL_ID)))
    return (
        sites_df.groupBy(*FACILITY_COLUMNS)
        .agg(F.count(STUDY_KEY).alias("studies"), min_registered_id.alias(SERIAL_ID))
        .withColumns(
            {
                field: place_names.normalize_place_name(f"facility_{field}")
                for field in _FACILITY_KEY
            }
        )
        .withColumn("zip", normalize_name("facility_zip"))
    )


def _has_city_and_country() -> Column:
    return F.isnotnull("city") & F.isnotnull("country")


def _infer_city_and_country(variants_df: DataFrame) -> DataFrame:
    """Impute a missing city or country when the remaining fields match exactly one location."""

    def build_join_key(*key_fields: str) -> Column:
        fields = ["city", "country", "zip"]
        return F.array(
            "name",
            *[F.col(field) if field in key_fields else F.lit(None) for field in fields],
        )

    lookup_keys = F.array(
        build_join_key("city"),
        build_join_key("country", "zip"),
        build_join_key("country"),
        build_join_key("zip"),
    )
    location = F.struct("city", "country")
    complete_df = variants_df.filter(_has_city_and_country())
    incomplete_df = variants_df.filter(~_has_city_and_country())
    lookup_df = (
        adaptive_skew_join(
            complete_df, incomplete_df.select("name").distinct(), ["name"]
        )
        .withColumn("clue", F.explode(lookup_keys))
        .filter(F.col("clue") != build_join_key())
        .groupBy("clue")
        .agg(
            F.min(location).alias("place"),
            F.max(location).alias("other_place"),
            *_state_range(),
        )
        .filter(F.col("place") == F.col("other_place"))
    )
    join_key = F.when(F.isnotnull("city"), build_join_key("city")).otherwise(
        build_join_key("country", "zip")
    )
    joined_df = adaptive_skew_join(
        incomplete_df.withColumn("clue", join_key), lookup_df, ["clue"], "left"
    )
    has_state_conflict = ~F.col("state").isin(
        F.col("least_state"), F.col("greatest_state")
    )
    joined_df = joined_df.withColumn(
        "place", F.when(has_state_conflict, None).otherwise(F.col("place"))
    )
    imputed_df = joined_df.withColumns(
        {
            "city": F.coalesce("city", "place.city"),
            "country": F.coalesce("country", "place.country"),
            "matched_by": F.when(F.isnotnull("place"), "inferred_place").otherwise(
                "name"
            ),
        }
    )
    complete_df = complete_df.withColumn("matched_by", F.lit("name"))
    return complete_df.unionByName(imputed_df.select(complete_df.columns))


def _state_range() -> list[Column]:
    return [F.min("state").alias("least_state"), F.max("state").alias("greatest_state")]


def _infer_states(variants_df: DataFrame) -> DataFrame:
    """Impute a missing state when the name, city and country match exactly one state.

    The lookup first includes the postal code, then falls back to matching without it.
    """

    def build_join_key(zip_code: Column) -> Column:
        return F.array("name", "city", "country", zip_code)

    variants_df = materialize(variants_df)
    known_state_df = variants_df.filter(F.isnotnull("state"))
    missing_state_df = variants_df.filter(F.isnull("state"))
    lookup_keys = [build_join_key(F.col("zip")), build_join_key(F.lit(None))]
    lookup_df = (
        known_state_df.withColumn("clue", F.explode(F.array(*lookup_keys)))
        .groupBy("clue")
        .agg(*_state_range())
        .filter(F.col("least_state") == F.col("greatest_state"))
    )
    matched_by = F.when(F.isnotnull("least_state"), "inferred_place").otherwise(
        F.col("matched_by")
    )
    imputed_columns = {
        "state": F.coalesce("state", "least_state"),
        "matched_by": matched_by,
    }
    for join_key in lookup_keys:
        joined_df = adaptive_skew_join(
            missing_state_df.withColumn("clue", join_key), lookup_df, ["clue"], "left"
        )
        missing_state_df = joined_df.withColumns(imputed_columns).select(
            variants_df.columns
        )
    return known_state_df.unionByName(missing_state_df)


def _find_misspellings(variants_df: DataFrame) -> DataFrame:
    """Map each misspelled ``facility`` to its final correction, ``intended``."""
    most_common_zip = F.max(F.when(F.isnotnull("zip"), F.struct("studies", "zip")))[
        "zip"
    ]
    exact_tokens = place_names.exact_match_tokens(F.col("name"))
    facilities_df = materialize(
        variants_df.filter(_has_city_and_country())
        .groupBy(*_FACILITY_KEY)
        .agg(
            F.greatest(F.sum("studies"), F.lit(1)).alias("studies"),
            F.min(SERIAL_ID).alias(SERIAL_ID),
            most_common_zip.alias("zip"),
        )
        .withColumn("area", F.array("city", "country", exact_tokens))
        .withColumn("id", F.xxhash64(F.to_json(F.struct(*_FACILITY_KEY))))
    )
    word_stats = F.struct(
        F.sum("studies").alias("uses"),
        (F.count(SERIAL_ID) > 0).alias("is_registered"),
        (F.min(F.xxhash64("city")) != F.max(F.xxhash64("city"))).alias("is_widespread"),
    )
    word_stats_df = (
        facilities_df.withColumn(
            "word", F.explode(F.array_distinct(F.split("name", " ")))
        )
        .groupBy("word")
        .agg(word_stats)
    )

    def get_differing_word(left: str, right: str) -> Column:
        return F.get(
            F.array_except(F.split(f"{left}.name", " "), F.split(f"{right}.name", " ")),
            0,
        )

    def build_facility_key(facility: Column) -> Column:
        return F.struct(*[facility[field].alias(field) for field in _FACILITY_KEY])

    buckets_df = materialize(_build_candidate_buckets(facilities_df))
    pairs_df = _find_single_edit_pairs(facilities_df, buckets_df)
    for stats_column, sides in {
        "typed": ("rare", "common"),
        "meant": ("common", "rare"),
    }.items():
        pairs_df = pairs_df.withColumn("word", get_differing_word(*sides))
        pairs_df = adaptive_skew_join(
            pairs_df, word_stats_df.toDF("word", stats_column), ["word"]
        )
    is_misspelling = f"""CASE
        WHEN typed.is_registered != meant.is_registered THEN meant.is_registered
        WHEN typed.is_widespread THEN meant.uses >= {WIDESPREAD_MISSPELLING_RATIO} * typed.uses
        ELSE meant.uses >= {MISSPELLING_RATIO} * typed.uses
    END"""
    corrections_df = materialize(
        pairs_df.filter(is_misspelling)
        .groupBy(build_facility_key(F.col("rare")).alias("facility"))
        .agg(
            build_facility_key(F.max("common")).alias("intended"),
            F.min("common.state")
            .eqNullSafe(F.max("common.state"))
            .alias("in_one_state"),
        )
        .filter("in_one_state")
        .drop("in_one_state")
    )
    release(facilities_df, buckets_df)
    return _resolve_correction_chains(corrections_df)


def _build_candidate_buckets(facilities_df: DataFrame) -> DataFrame:
    """Return ``bucket`` and facility ``id`` rows for the buckets shared by multiple facilities.

    A bucket is a blocking key: the hash of an area and a deletion signature of the name.
    """
    signature = F.explode(place_names.deletion_signatures(F.col("name"))).alias(
        "signature"
    )
    # Each name explodes to one signature per character, so carry only numeric hashes in these rows.
    signatures_df = facilities_df.select(
        "id", F.xxhash64("area").alias("area"), signature
    )
    buckets_df = signatures_df.select(
        F.xxhash64("area", "signature").alias("bucket"), "id"
    )
    shared_buckets_df = (
        buckets_df.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    # Hint a sort-merge join: Spark estimates size from the pre-explode rows and might broadcast.
    return adaptive_skew_join(buckets_df.hint("merge"), shared_buckets_df, ["bucket"])


def _find_single_edit_pairs(
    facilities_df: DataFrame, buckets_df: DataFrame
) -> DataFrame:
    """Find facility pairs whose names are one edit apart and whose locations do not conflict.

    Each pair is returned in both directions, as ``rare`` and ``common``. All names in a bucket are
    compared pairwise, since the most frequent name is not necessarily the right correction.
    """
    right_df = buckets_df.withColumnRenamed("id", "other_id")
    candidate_pairs_df = (
        salted_join(buckets_df, right_df, "bucket", rows_per_slice=_NAMES_PER_SALT)
        .filter(F.col("id") < F.col("other_id"))
        .select("id", "other_id")
        .distinct()
    )
    attributes_df = facilities_df.select(
        "id", F.struct("studies", *_FACILITY_KEY, "zip", "area")
    )
    left, right = F.col("one"), F.col("other")
    return (
        candidate_pairs_df.join(attributes_df.toDF("id", "one"), "id")
        .join(attributes_df.toDF("other_id", "other"), "other_id")
        .filter(left["area"] == right["area"])
        .filter("coalesce(one.state = other.state AND one.zip = other.zip, true)")
        .filter(place_names.is_one_edit_apart(left["name"], right["name"]))
        .select(F.stack(F.lit(2), left, right, right, left).alias("rare", "common"))
    )


def _resolve_correction_chains(corrections_df: DataFrame) -> DataFrame:
    """Resolve transitive corrections by pointer jumping. Each iteration halves every chain."""
    for _ in range(_MAX_POINTER_JUMPS):
        next_hop_df = corrections_df.toDF("intended", "next")
        joined_df = adaptive_skew_join(
            corrections_df, next_hop_df, ["intended"], "left"
        )
        if joined_df.filter(F.col("next") != F.col("intended")).isEmpty():
            return corrections_df
        updated_df = joined_df.select(
            "facility", F.coalesce("next", "intended").alias("intended")
        )
        previous_df = corrections_df
        corrections_df = materialize(updated_df)
        release(previous_df)
    raise RuntimeError("some facility names are taken for misspellings of each other")


def _correct_misspellings(
    variants_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Add the ``facility`` key to each variant, applying any spelling correction."""
    is_misspelled = F.isnotnull("intended")
    corrected_columns = {
        "facility": F.coalesce("intended", "facility"),
        "matched_by": F.when(is_misspelled, "misspelling").otherwise(
            F.col("matched_by")
        ),
    }
    variants_df = variants_df.withColumn("facility", F.struct(*_FACILITY_KEY))
    return adaptive_skew_join(
        variants_df, corrections_df, ["facility"], "left"
    ).withColumns(corrected_columns)
