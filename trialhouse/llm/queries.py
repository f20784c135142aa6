"""Queries that run each corpus operator on a full table, replacing large outputs with digests.

Every function reads ``<folder>/<table>.parquet``. The digests let two runs be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialhouse.llm.credentials import INFERRED_KIND, RULES, find_secrets, learn_formats
from trialhouse.llm.decontamination import find_contamination
from trialhouse.llm.embeddings import group_near_duplicate_vectors
from trialhouse.llm.extraction import extract_main_text
from trialhouse.llm.jaccard import group_near_duplicates
from trialhouse.llm.language import (
    predict_language,
    train_language_model,
    with_language_likelihoods,
    with_host_and_declared_language,
)
from trialhouse.llm.packing import pack_documents
from trialhouse.llm.sharding import assign_shards, assign_slots
from trialhouse.llm.token_files import write_token_files
from trialhouse.llm.toxicity import score_toxicity
from trialhouse.sources.scratch import materialize, create_scratch_folder


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and its cluster at Jaccard similarity 0.75."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages_df = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one more shard.

    ``size`` is the text length in bytes plus one for a separator. ``law`` names the sharding
    strategy: assignment depends only on the key.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(
        assign_slots(assign_shards(docs_df, shards)), shards + 1, name="grown_shard"
    )


def token_file_digests(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write documents to token files with end token id 1, then read them back and checksum them."""
    target = target or create_scratch_folder(spark, "tokens")
    stored_df = write_token_files(
        read_table(spark, folder, "documents"), target, end_id=1
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every page and document; each row has a ``page_id`` or a ``doc_id``.

    Document labels are used only to train the text model, not as features. Pages are classified by
    main text, markup and URL; documents by their text, with their source used as the host.
    """
    docs_df = read_table(spark, folder, "documents")
    model = train_language_model(docs_df)
    pages_df = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    texts_df = docs_df.select(
        "doc_id", F.col("source").alias("host"), "text"
    ).unionByName(
        with_host_and_declared_language(pages_df).select(
            "page_id", "host", "declared", "text"
        ),
        allowMissingColumns=True,
    )
    predictions_df = predict_language(
        materialize(with_language_likelihoods(texts_df, model).drop("text")), model
    )
    return predictions_df.select(
        "doc_id", "page_id", *predictions_df.drop("doc_id", "page_id").columns
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by rule, a digest of rule-matched spans, and all spans.

    A span covers the whole match, so for an assignment it starts at the variable name.
    """
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        span = F.concat_ws(":", kind, start, secret["end"]).alias("span")
        return F.struct(
            start, F.array_position(F.lit([*RULES, INFERRED_KIND]), kind), span
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return find_secrets(docs_df, learn_formats(docs_df)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(INFERRED_KIND)).cast("long").alias("n_inferred"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences with end token id 2 and return piece positions."""
    pieces_df = pack_documents(read_table(spark, folder, "documents"), end_id=2)
    digest = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and digest the matched items."""
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs_df, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at cosine similarity 0.93."""
    return group_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 20% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    train_labels_df = read_table(spark, folder, "labels").filter(~is_held_out)
    return score_toxicity(
        read_table(spark, folder, "documents"), train_labels_df
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("markers", ",").alias("markers"),
        F.get("neighbours", 0)["cosine"].alias("nearest_cosine"),
    )
