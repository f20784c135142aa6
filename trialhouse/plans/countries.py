"""Study participation and withdrawals by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.functions.place_names import split_countries
from trialhouse.operators.stacking import union_with_label
from trialhouse.schema import COUNTRIES, REMOVED_COUNTRIES, STUDY_KEY
from trialhouse.sources.tables import Source, open_tables


def country_withdrawals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the studies that list, have removed, or have withdrawn from each country.

    A study that removed a country but still lists it has not withdrawn. ``withdrawal_rate`` is the
    number of withdrawn studies divided by all studies that ever listed the country. Unregistered
    studies are included.
    """
    tables = open_tables(spark, source)
    countries_df = union_with_label(
        {table: tables.staging(table) for table in (COUNTRIES, REMOVED_COUNTRIES)}
    )
    is_current = F.col("table_name") == COUNTRIES
    return (
        countries_df.filter(F.isnotnull(STUDY_KEY))
        .withColumn("country", F.explode(split_countries("country")))
        .groupBy("country", STUDY_KEY)
        .agg(
            F.bool_or(is_current).alias("listed"),
            F.bool_or(~is_current).alias("removed"),
        )
        .groupBy("country")
        .agg(
            F.count_if("listed").alias("listed_studies"),
            F.count_if("removed").alias("removed_studies"),
            F.count_if(~F.col("listed")).alias("withdrawn_studies"),
            (F.count_if(~F.col("listed")) / F.count("*")).alias("withdrawal_rate"),
        )
    )
