"""Apply one corpus operator to a Parquet table and write the result to a new directory."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trialhouse.llm.credentials import learn_formats, redact_secrets
from trialhouse.llm.decontamination import find_contamination, remove_spans
from trialhouse.llm.embeddings import group_near_duplicate_vectors
from trialhouse.llm.extraction import extract_main_text
from trialhouse.llm.jaccard import drop_near_duplicates
from trialhouse.llm.language import (
    predict_language,
    train_language_model,
    with_language_likelihoods,
    with_host_and_declared_language,
)
from trialhouse.llm.packing import assemble_sequences, pack_documents
from trialhouse.llm.sharding import write_shards
from trialhouse.llm.token_files import write_token_files
from trialhouse.llm.toxicity import score_toxicity
from trialhouse.session import build_session
from trialhouse.sources import files


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Fail early if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        print(f"{args.output} already exists", file=sys.stderr)
        return 1
    args.run(spark.read.parquet(args.input), args)
    return 0


def _extract(pages: DataFrame, args: Namespace) -> None:
    """Replace each page's HTML with its main text, host and declared language."""
    with_host_and_declared_language(extract_main_text(pages)).drop(
        "html"
    ).write.parquet(args.output)


def _identify_languages(pages: DataFrame, args: Namespace) -> None:
    """Predict the language of each extracted page."""
    model = train_language_model(pages.sparkSession.read.parquet(args.examples))
    predict_language(with_language_likelihoods(pages, model), model).write.parquet(
        args.output
    )


def _deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    drop_near_duplicates(docs, args.threshold).write.parquet(args.output)


def _group_vectors(vectors: DataFrame, args: Namespace) -> None:
    """Group near-duplicate vectors and flag the one to keep in each group."""
    group_near_duplicate_vectors(vectors, args.threshold).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Remove benchmark passages from the documents and record the removed spans."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    remove_spans(find_contamination(docs, benchmark, args.width)).write.parquet(
        args.output
    )


def _redact(docs: DataFrame, args: Namespace) -> None:
    """Redact secrets in the documents and record their offsets."""
    examples = docs.sparkSession.read.parquet(args.examples) if args.examples else None
    redact_secrets(docs, learn_formats(docs, examples)).write.parquet(args.output)


def _score_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Score the toxicity of every document using a labelled subset."""
    score_toxicity(docs, docs.sparkSession.read.parquet(args.labels)).write.parquet(
        args.output
    )


def _shard(rows: DataFrame, args: Namespace) -> None:
    """Partition the rows into stable shards, with one directory per shard."""
    write_shards(rows, args.output, args.shards, args.key)


def _tokenize(docs: DataFrame, args: Namespace) -> None:
    """Write the documents as searchable token files."""
    write_token_files(docs, args.output, end_id=args.end_id, tokenizer=args.tokenizer)


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Pack the documents into padded training sequences."""
    segments = pack_documents(
        docs, args.end_id, args.capacity, tokenizer=args.tokenizer
    )
    assemble_sequences(segments, args.pad_id, args.capacity).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m trialhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, columns: str = "doc_id and text"
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help=f"a Parquet table with {columns}")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _extract, "url and html")
    languages = add_command("languages", _identify_languages, "text, host and declared")
    languages.add_argument(
        "--examples", required=True, help="a table with text and lang"
    )
    dedup = add_command("dedup", _deduplicate)
    dedup.add_argument(
        "--threshold", type=float, default=0.75, help="the least Jaccard similarity"
    )
    vectors = add_command(
        "group-vectors", _group_vectors, "vec_id, embedding and label"
    )
    vectors.add_argument(
        "--threshold", type=float, default=0.93, help="the least cosine"
    )
    decontaminate = add_command("decontaminate", _decontaminate, "text")
    decontaminate.add_argument(
        "--benchmark", required=True, help="a table with item_id and text"
    )
    decontaminate.add_argument(
        "--width", type=int, default=10, help="the words in a window"
    )
    redact = add_command("redact", _redact, "text")
    redact.add_argument(
        "--examples", help="a table with the kind and value of known credentials"
    )
    toxicity = add_command("toxicity", _score_toxicity)
    toxicity.add_argument(
        "--labels", required=True, help="a table with doc_id and toxic"
    )
    shard = add_command("shard", _shard, "the key")
    shard.add_argument("--shards", type=int, required=True, help="how many there are")
    shard.add_argument(
        "--key", default="doc_id", help="the column that decides a row's shard"
    )
    tokenize = add_command("tokenize", _tokenize)
    pack = add_command("pack", _pack)
    for token_parser in (tokenize, pack):
        token_parser.add_argument(
            "--tokenizer", help="a file of the tokenizers library"
        )
        token_parser.add_argument(
            "--end-id", type=int, required=True, help="ends each document"
        )
    pack.add_argument("--pad-id", type=int, required=True, help="fills up a sequence")
    pack.add_argument(
        "--capacity", type=int, default=4096, help="the ids in a sequence"
    )
    return parser
