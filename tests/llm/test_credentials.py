"""Tests for rule-based secret detection, format inference and redaction. All credentials are fake."""

import random
import string

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, prose
from tests.support import assert_same_rows, collect_tuples
from trialhouse.llm.automata import Automaton
from trialhouse.llm.credentials import (
    find_secrets,
    learn_formats,
    redact_secrets,
    find_rule_matches,
)

BASE62 = string.ascii_letters + string.digits
HEX = "0123456789abcdef"


def fake_credential(
    seed: int, prefix: str = "demo_", alphabet: str = BASE62, length: int = 30
) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def spans(secrets_df) -> list[tuple]:
    return [
        (row.text, [tuple(secret[:3]) for secret in row.secrets])
        for row in secrets_df.collect()
    ]


def test_state_merging_preserves_prefix_and_collapses_random_suffix():
    examples = [fake_credential(seed, "key-", HEX) for seed in range(300)]
    automaton = Automaton(examples)
    unseen_key = fake_credential(-1_000, "key-", HEX)
    log_prob = automaton.log2_probability(unseen_key)
    assert len(automaton) == len("key-") + 1
    assert log_prob == pytest.approx(-30 * 4, abs=10)
    assert log_prob == Automaton(reversed(examples)).log2_probability(unseen_key)
    for invalid_key in (
        unseen_key.replace("key-", "yek-"),
        fake_credential(0, "key-", BASE62),
    ):
        assert automaton.log2_probability(invalid_key) < log_prob - 50


def test_rules_return_exact_spans(spark):
    long_text = " ".join(prose(0, 40_000))
    cases = [
        *((text, []) for text in EDGE_CASE_TEXTS[:-1]),
        ("😀 {\"API_Key\" : 'abc123'}", [("assign", 16, 22)]),
        ("password=short, paſſword=abcdefgh, token\t= abcdefgh", []),
        ("token=token: abcdefgh", []),
        (f"AKIA{'Z' * 15} xAKIA{'Z' * 16}z", [("access", 21, 41)]),
        (f"{'f' * 23} {'F' * 30} g{'0' * 24}", [("hex", 56, 80)]),
        (f"secret={'ab12' * 8}", [("assign", 7, 39), ("hex", 7, 39)]),
        *[
            (
                f"{long_text} passwd:qwerty",
                [("assign", len(long_text) + 8, len(long_text) + 14)],
            )
        ]
        * 2,
    ]
    docs = documents(
        spark, [(None, text) for text, _ in cases], "secrets", "kind", "value"
    )
    empty_model = learn_formats(docs, create_df(spark, [], "kind string, value string"))
    assert_same_rows(spans(find_secrets(docs, empty_model)), cases)


def test_format_learned_from_assignments_detects_bare_keys(spark):
    bare_key = fake_credential(-1_000)
    benign_texts = [
        "w" + "eatonirslu" * 4,
        "4000123412341234",
        "docs/setup/first_steps/getting_ready",
    ]
    texts = [
        f"{' '.join(prose(seed, 200))} token = {fake_credential(seed)}"
        for seed in range(60)
    ]
    docs = documents(spark, enumerate([*texts, f"use {bare_key}.", *benign_texts]))
    spans_by_text = dict(spans(find_secrets(docs, learn_formats(docs))))
    assert spans_by_text[f"use {bare_key}."] == [("format", 4, 39)]
    assert all(spans_by_text[text] == [] for text in benign_texts)
    assert all(
        [kind for kind, *_ in spans_by_text[text]] == ["assign"] for text in texts
    )


@pytest.mark.parametrize(
    "key",
    [
        lambda seed: fake_credential(seed, "k_", length=10),
        lambda seed: fake_credential(seed, "Z9", string.digits, 4),
        lambda seed: fake_credential(seed, "v1.", length=18)
        + fake_credential(seed + 5_000, ".", length=18),
        lambda seed: fake_credential(seed, "id=", length=20) + "==",
    ],
    ids=["short", "shortest", "dotted", "padded"],
)
def test_fully_redacts_bare_keys_of_any_learned_length_and_alphabet(spark, key):
    # The keys are fake.
    prefixes = [f"{' '.join(prose(seed, 200))} token=" for seed in range(60)]
    benign_text = "plain wording, www.example.org, version 1.2.3 and settings.py"
    cases = [
        *(
            (prefix + key(seed), prefix + "[REDACTED]")
            for seed, prefix in enumerate(prefixes)
        ),
        (f"é {key(1_000)}. Or ({key(2_000)})", "é [REDACTED]. Or ([REDACTED])"),
        (benign_text, benign_text),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    background_docs = documents(spark, [(0, " ".join(prose(0, 5_000)))])
    redacted_df = redact_secrets(
        docs, learn_formats(background_docs, find_rule_matches(docs))
    )
    assert sorted(collect_tuples(redacted_df, "doc_id", "text")) == list(
        enumerate(t for _, t in cases)
    )


def test_classifies_and_redacts_labelled_formats(spark):
    labelled_rows = [("demo", fake_credential(seed)) for seed in range(200)]
    labelled_rows += [
        ("pin", fake_credential(seed, "PIN-", string.digits, 14)) for seed in range(200)
    ]
    credentials = create_df(
        spark, [*labelled_rows, (None, "x"), ("pin", None)], "kind string, value string"
    )
    rows = [
        (
            1,
            f"é {fake_credential(-500)} and {fake_credential(-600, 'PIN-', string.digits, 14)}!",
        ),
        (2, f'token = "{"ab12" * 8}" stays'),
        (3, "nothing here"),
        (4, None),
    ]
    background_docs = documents(spark, [(0, " ".join(prose(0, 5_000)))])
    model = learn_formats(background_docs, credentials, max_examples=150)
    redacted_df = redact_secrets(documents(spark, rows), model)
    assert sorted(collect_tuples(redacted_df, "doc_id", "text", "secrets.format")) == [
        (1, "é [REDACTED] and [REDACTED]!", ["demo", "pin"]),
        (2, 'token = "[REDACTED]" stays', [None, None]),
        (3, "nothing here", []),
        (4, None, []),
    ]
    with pytest.raises(ValueError, match="kinds"):
        learn_formats(background_docs, credentials, max_kinds=1)
