"""Tests for language identification: held-out accuracy and the effect of each metadata signal."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, with_extra_columns
from tests.support import collect_tuples
from trialhouse.llm.language import (
    predict_language,
    train_language_model,
    with_language_likelihoods,
    with_host_and_declared_language,
)
from trialhouse.llm.queries import read_table

# Two synthetic languages with the same structure but different letters, plus one shared word.
FRENCH = "lamo mola"
GERMAN = "riku kuri"
BOTH = "test"


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    examples = [
        ("fr", f"{FRENCH} {BOTH}"),
        ("de", f"{GERMAN} {BOTH}"),
        (None, "x"),
        ("it", None),
    ]
    model = train_language_model(
        create_df(spark, examples * 50, "lang string, text string")
    )
    assert model.languages == ["de", "fr"]
    background_rows = [
        ("a.paris.org", None, FRENCH),
        ("a.berlin.org", None, GERMAN),
        ("a.shop.quebec", "en", FRENCH),
        ("a.shop.wien", None, GERMAN),
    ]
    cases = {
        "tie": (None, None, BOTH),
        "host": ("a.paris.org", None, BOTH),
        "other host": ("a.berlin.org", None, BOTH),
        "domain": ("new.paris.org", None, BOTH),
        "learnt suffix": ("new.quebec", None, BOTH),
        "country suffix": ("new.fr", None, BOTH),
        "other country": ("new.at", None, BOTH),
        "declared": ("", "FR", BOTH),
        "habitually misdeclared": (None, "en", BOTH),
        "clear text": ("a.paris.org", "fr", f"{GERMAN} " * 30_000),
        "foreign": ("a.paris.org", "fr", "это совсем другой язык"),
        "null": ("a.paris.org", "fr", None),
        "empty": ("a.paris.org", "fr", ""),
        "no letters": ("a.paris.org", "fr", "12 + 34 !!"),
    }
    rows = [(None, *row) for row in background_rows * 40] + [
        (name, *row) for name, row in cases.items()
    ]
    docs = create_df(
        spark, rows, "name string, host string, declared string, text string"
    )
    docs = with_extra_columns(docs, "language", "likelihoods", "prior", "row", "suffix")
    predictions = predict_language(
        with_language_likelihoods(docs, model), model
    ).collect()
    assert len(predictions) == len(rows) and {row.prior for row in predictions} == {
        "extra"
    }
    return {row.name: row for row in predictions}


@pytest.mark.parametrize(
    ("case", "language"),
    [
        ("host", "fr"),
        ("other host", "de"),
        ("domain", "fr"),
        ("learnt suffix", "fr"),
        ("country suffix", "fr"),
        ("other country", "de"),
        ("declared", "fr"),
        ("habitually misdeclared", "fr"),
        ("clear text", "de"),
    ],
)
def test_metadata_determines_language_only_for_ambiguous_text(verdicts, case, language):
    assert (verdicts[case].language, verdicts[case].accepted) == (language, True)


@pytest.mark.parametrize("case", ["foreign", "null", "empty", "no letters"])
def test_rejects_unidentifiable_text_regardless_of_metadata(verdicts, case):
    assert (verdicts[case].language, verdicts[case].accepted) == ("und", False)


def test_rejects_tied_prediction(verdicts):
    assert verdicts["tie"].confidence == pytest.approx(0.5, abs=0.02)
    assert not verdicts["tie"].accepted


def test_predictions_match_held_out_labels(spark, medium):
    docs = read_table(spark, medium, "documents")
    model = train_language_model(docs.filter("doc_id % 3 > 0"))
    metadata_cols = {"host": docs.source, "declared": F.lit("")}
    held_out_df = with_language_likelihoods(
        docs.filter("doc_id % 3 = 0").withColumns(metadata_cols), model
    )
    predictions = predict_language(held_out_df, model).collect()
    assert sum(
        row.lang == row.language and row.accepted for row in predictions
    ) > 0.97 * len(predictions)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(docs, max_languages=3)


def test_extracts_host_and_declared_language(spark):
    pages = [
        (
            "HTTPS://user@Www.Site.de.:8080/a?b",
            "<!doctype html><HTML data-lang=x LANG='de-AT'>",
        ),
        (
            "site.fr/page",
            '<meta content="fr" http-equiv="Content-Language"><p lang="it">',
        ),
        (None, None),
    ]
    metadata_df = with_host_and_declared_language(
        create_df(spark, pages, "url string, html string")
    )
    expected = [("www.site.de", "de"), ("site.fr", "fr"), ("", None)]
    assert collect_tuples(metadata_df, "host", "declared") == expected
