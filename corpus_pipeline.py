"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, and all accept an empty DataFrame. Each
result is materialized before the next stage starts, so a failure loses only one stage's work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.credentials import learn_formats, redact_secrets
from trialhouse.llm.decontamination import find_contamination
from trialhouse.llm.jaccard import drop_near_duplicates
from trialhouse.llm.language import (
    predict_language,
    train_language_model,
    with_language_likelihoods,
)
from trialhouse.llm.packing import pack_documents
from trialhouse.llm.queries import read_table
from trialhouse.sources.scratch import materialize, release

END_OF_DOCUMENT = 2


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Rows whose text is null or has no letters are dropped. ``lang`` and ``source`` may be null.
    """
    model = train_language_model(docs)
    metadata_cols = {
        "host": F.col("document.source"),
        "declared": F.lit(None).cast("string"),
    }
    likelihoods_df = with_language_likelihoods(
        _wrap_documents(docs).withColumns(metadata_cols), model
    )
    return (
        predict_language(likelihoods_df, model).filter("accepted").select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ``doc_id`` per near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Rows with null or empty text are kept."""
    contamination_df = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter(~F.col("contaminated")).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Other rows are unchanged."""
    redacted_df = redact_secrets(_wrap_documents(docs), learn_formats(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return the chunks with token IDs and checksums."""
    return pack_documents(docs, END_OF_DOCUMENT).withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct next to ``text`` so input columns aren't overwritten."""
    return docs.select(F.struct("*").alias("document"), "text")
