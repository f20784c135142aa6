"""Tests for the table-level queries and the corpus pipeline."""

import hashlib
import html
import re
import shutil
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, create_df, prose, with_extra_columns
from tests.support import assert_same_rows, collect_tuples
from trialhouse.definitions import load_sql_definitions
from trialhouse.llm import queries
from trialhouse.sources.scratch import materialize

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
DEFINITIONS = load_sql_definitions("trialhouse.llm")


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def no_rows(small, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no_rows")
    for name in (f"{table}.parquet" for table in TABLES):
        pq.write_table(pq.read_schema(f"{small}/{name}").empty_table(), folder / name)
    return str(folder)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, medium, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{medium}/{table}.parquet").create_view(table)
    expected = connection.sql(DEFINITIONS[name]).fetchall()
    assert_same_rows(collect_tuples(getattr(queries, name)(spark, medium)), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.token_file_digests,
        queries.corpus_languages,
        queries.near_duplicate_embeddings,
        queries.document_toxicity,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_page_texts_extracts_article_text(spark, medium):
    expected = []
    for page in read_rows(medium, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(collect_tuples(queries.page_texts(spark, medium)), expected)


def test_document_shards_reports_size_checksum_and_shard(spark, small):
    bytes_by_id = {
        row["doc_id"]: row["text"].encode() for row in read_rows(small, "documents")
    }
    for row in queries.document_shards(spark, small).collect():
        text_bytes = bytes_by_id.pop(row.doc_id)
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)
    assert not bytes_by_id


def test_document_secrets_flags_only_documents_with_credentials(spark, medium):
    text_by_id = {row["doc_id"]: row["text"] for row in read_rows(medium, "documents")}
    for row in queries.document_secrets(spark, medium).collect():
        matches = list(re.finditer("[0-9a-fA-F]{24,}", text_by_id[row.doc_id]))
        expected = [
            f"hex:{match.start()}:{match.end()}"
            for match in matches
            if match[0].islower()
        ]
        assert bool(row.spans) == bool(matches)
        assert re.findall(r"hex:\d+:\d+", row.spans) == expected and row.n_hex == len(
            expected
        )


def test_assignment_spans_and_digest_include_variable_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        (None, ""),
        ("token=short", ""),
        ('😀 {"API_Key" : "abc123"}', "assign:4:22"),
        (f"secret={'ab12' * 8}", "assign:0:39,hex:7:39"),
        (
            f"{'0' * 24}apikey=AKIA{'Z' * 16}",
            "hex:0:25,format:0:31,assign:24:51,access:31:51",
        ),
    ]
    docs = pa.table({"doc_id": range(len(cases)), "text": [text for text, _ in cases]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    actual = queries.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (_, spans) in zip(actual, cases, strict=True):
        rule_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("format")
        )
        assert row.spans == spans
        assert row.base_sha256 == hashlib.sha256(rule_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_each_pipeline_stage_affects_only_targeted_documents(spark, small, tmp_path):
    shutil.copy(f"{small}/benchmark.parquet", tmp_path)
    passage = read_rows(small, "benchmark")[0]["text"]
    texts = {doc_id: " ".join(prose(doc_id, 120)) for doc_id in range(30)}
    texts |= {
        30: " ".join(prose(30, 20_000)),
        40: texts[1],
        41: f"{texts[2]} with more",
        50: f"{' '.join(prose(50, 120))} {passage}",
        # This password is fake test data.
        60: f"{' '.join(prose(60, 120))} password: letmein99 end",
        **dict(enumerate([*EDGE_CASE_TEXTS[:3], "12 34 !!"], start=70)),
    }
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id % 7 else None,
            "web" if doc_id % 5 else None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    colliding = (
        "document",
        "host",
        "language",
        "accepted",
        "spans",
        "contaminated",
        "secrets",
    )
    docs_df = input_df = with_extra_columns(
        create_df(spark, [*rows, rows[3]], schema), *colliding
    )

    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        filters, [range(70, 74), (40, 41), (50,), ()], strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected_ids -= set(dropped_ids)
        assert docs_df.dtypes == input_df.dtypes
        assert {
            doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")
        } == expected_ids

    texts[60] = texts[60].replace("letmein99", "[REDACTED]")
    expected = [
        (n, texts[n], len(texts[n]), *["extra"] * len(colliding)) for n in expected_ids
    ]
    assert_same_rows(
        collect_tuples(docs_df, "doc_id", "text", "n_chars", *colliding), expected
    )
    assert {
        row.doc_id for row in pack(spark, docs_df, str(tmp_path)).collect()
    } == expected_ids
