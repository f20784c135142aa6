"""CLI tests in which each command reads the previous command's output."""

import pytest

from tests.llm.support import documents, create_df, prose
from tests.support import assert_same_rows, collect_tuples
from trialhouse.llm.cli import main


@pytest.fixture
def store(tmp_path):
    def write_parquet(name: str, df) -> str:
        df.write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(tmp_path):
    def run_command(command: str, input_path: str, *options: str) -> str:
        assert main([command, input_path, str(tmp_path / command), *options]) == 0
        return str(tmp_path / command)

    return run_command


def test_converts_pages_to_clean_training_sequences(spark, store, run):
    texts = {doc_id: " ".join(prose(doc_id, 60)) for doc_id in range(4)}
    benchmark_text = " ".join(prose(9, 12))
    # The password is fake.
    raw_texts = texts | {
        1: f"{texts[1]} {benchmark_text}",
        2: f"{texts[2]} password: letmein99",
        4: texts[0],
    }
    pages = [
        (
            n,
            f"https://a.example/{n}",
            f"<html lang=en><nav>Home</nav><article>{text}</article>",
        )
        for n, text in raw_texts.items()
    ]
    examples = create_df(
        spark, [(text, "en") for text in texts.values()], "text string, lang string"
    )
    benchmark = create_df(spark, [(1, benchmark_text)], "item_id long, text string")

    path = store(
        "pages", create_df(spark, pages, "doc_id long, url string, html string")
    )
    path = run(
        "languages", run("extract", path), "--examples", store("examples", examples)
    )
    path = run(
        "decontaminate",
        run("dedup", path),
        "--benchmark",
        store("benchmark", benchmark),
    )
    path = run("shard", run("redact", path), "--shards", "2")
    clean_texts = texts | {1: f"{texts[1]} ", 2: f"{texts[2]} password: [REDACTED]"}
    assert_same_rows(
        collect_tuples(spark.read.parquet(path), "doc_id", "text", "language"),
        [(n, text, "en") for n, text in clean_texts.items()],
    )

    run("tokenize", path, "--end-id", "1")
    packed_path = run(
        "pack", path, "--end-id", "2", "--pad-id", "0", "--capacity", "2000"
    )
    [(doc_ids, input_ids)] = collect_tuples(
        spark.read.parquet(packed_path), "doc_ids", "input_ids"
    )
    assert (
        sorted(doc_ids) == list(clean_texts)
        and input_ids.count(2) == len(clean_texts)
        and len(input_ids) == 2000
    )


def test_groups_vectors_at_given_threshold(spark, store, run):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 0.3], 0)]
    vectors = create_df(spark, rows, "vec_id long, embedding array<double>, label int")
    groups_path = run("group-vectors", store("vectors", vectors), "--threshold", "0.99")
    assert dict(
        collect_tuples(spark.read.parquet(groups_path), "vec_id", "component_id")
    ) == {1: 1, 2: 1, 3: 3}


def test_toxicity_scores_include_unlabelled_documents(spark, store, run):
    docs_path = store("docs", documents(spark, [(1, "some words"), (2, None)]))
    labels_path = store("labels", create_df(spark, [(1, 0)], "doc_id long, toxic int"))
    scores_df = spark.read.parquet(run("toxicity", docs_path, "--labels", labels_path))
    assert_same_rows(
        collect_tuples(scores_df, "doc_id", "score"), [(1, 0.05), (2, 0.05)]
    )


def test_refuses_to_overwrite_existing_output(spark, store, capsys):
    docs_path = store("docs", documents(spark, [(1, "a"), (2, "a")]))
    assert main(["dedup", docs_path, docs_path]) == 1
    assert (
        "already exists" in capsys.readouterr().err
        and spark.read.parquet(docs_path).count() == 2
    )
