"""Secret scanning with regex rules and formats inferred from labelled credentials.

The rules match assignments to sensitive names, access keys and long hexadecimal strings. A
probabilistic automaton is also fitted to each kind of credential, by default from the rule matches.
Every corpus token at least as long as a format's shortest example is then scored, including tokens
that contain dots or other special characters seen in the examples. A token is a secret if it fits
some format about as well as that format's examples do, and far better than it fits a background
model of ordinary text. This detects keys that appear without an identifying variable name.
"""

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trialhouse.llm.arrays import from_binary, to_struct
from trialhouse.llm.automata import Automaton
from trialhouse.llm.frames import with_struct_fields
from trialhouse.llm.words import iter_chunk_slices


class _Rule(NamedTuple):
    """A regex whose last group captures the credential, and the credential's minimum length."""

    pattern: str
    min_length: int


RULES = {
    "assign": _Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": _Rule(r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": _Rule(r"([0-9a-f]{24,})", 24),
}
# Kind assigned to secrets detected only by an inferred format.
INFERRED_KIND = "format"

# Base token characters and trailing padding. Each format adds its examples' special characters.
_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_PADDING = "="
# Words repeat, so cache the results for this many character runs.
_RUN_CACHE_SIZE = 1 << 17
# Longer credentials are still detected, but are excluded from training.
_MAX_EXAMPLE_LENGTH = 256
# How far a candidate may score below a poorly fitting example, in bits per character.
_SLACK_BITS = 1.0
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "format": pa.string(),
            "log_odds": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)


class _Alphabet(NamedTuple):
    """A token's character set, and the special characters that cannot start or end a token."""

    characters: str
    token: re.Pattern
    never_first: str
    never_last: str

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.token.finditer(text):
            stripped = match[0].lstrip(self.never_first)
            start = match.end() - len(stripped)
            yield start, start + len(stripped.rstrip(self.never_last))


class _Format(NamedTuple):
    automaton: Automaton
    min_length: int
    min_bits_per_character: float
    alphabet: _Alphabet


class CredentialModel(NamedTuple):
    """One format per credential kind, plus a byte-level Markov model of ordinary text."""

    formats: dict[str, _Format]
    ordinary: np.ndarray

    def best_format(self, value: str) -> tuple[str | None, float | None]:
        """Return the best-fitting format's kind and its log2 odds against ordinary text."""
        scores = {}
        for kind, (automaton, min_length, min_bits, _) in self.formats.items():
            if len(value) >= min_length:
                if (log_prob := automaton.log2_probability(value)) >= min_bits * len(
                    value
                ):
                    scores[kind] = log_prob
        if not scores:
            return None, None
        kind = max(scores, key=scores.get)
        codes = np.frombuffer(f" {value} ".encode(), np.uint8)
        return kind, scores[kind] - float(self.ordinary[codes[:-1], codes[1:]].sum())


def find_rule_matches(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of credentials in ``text`` that match the regex rules."""

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, rule in RULES.items():
                values = list(
                    {
                        _credential_value(match)
                        for _, match in _iter_matches(batch["text"], rule)
                    }
                )
                kinds = pa.repeat(kind, len(values))
                yield pa.record_batch(
                    {"kind": kinds, "value": pa.array(values, pa.string())}
                )

    return _select_non_null_texts(docs).mapInArrow(
        extract_matches, "kind string, value string"
    )


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    max_examples: int = 1_000,
    max_kinds: int = 100,
) -> CredentialModel:
    """Fit the background model on all of ``docs``, and the formats on a sample of credentials.

    Args:
        docs: The corpus, with a ``text`` column.
        credentials: Labelled examples with ``kind`` and ``value`` columns. Defaults to the output
            of ``find_rule_matches``. Nulls and duplicates are ignored. With no examples, only the
            regex rules detect secrets.
        max_examples: Maximum number of examples per kind, sampled by hash.
        max_kinds: Maximum number of kinds; exceeding it raises ``ValueError``. Together with
            ``max_examples``, this bounds the data collected to the driver.
    """
    credentials = find_rule_matches(docs) if credentials is None else credentials
    # Keep one value per kind and hash bucket, so no task has to process all credentials of a kind.
    sample = (
        credentials.select(F.col("kind").cast("string"), "value")
        .where(F.isnotnull("kind") & F.length("value").between(1, _MAX_EXAMPLE_LENGTH))
        .groupBy("kind", F.pmod(F.hash("value"), F.lit(max_examples)))
        .agg(F.min_by("value", F.xxhash64("value")).alias("value"))
        .groupBy("kind")
        .agg(F.collect_list("value"))
        .orderBy("kind")
        .take(max_kinds + 1)
    )
    if len(sample) > max_kinds:
        raise ValueError(f"the credentials are of more than {max_kinds} kinds")
    return CredentialModel(
        {kind: _fit_format(values) for kind, values in sample}, _fit_markov_chain(docs)
    )


def find_secrets(
    docs: DataFrame, model: CredentialModel, min_log_odds: float = 20.0
) -> DataFrame:
    """Add a ``secrets`` array for each ``text``. The array is empty for null or empty text.

    Each secret has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the
    best-fitting ``format`` with its ``log_odds`` (both null if none fits). A rule's matches are
    leftmost, non-overlapping and always reported. For assignments, the value begins at ``start``
    and the name at ``match_start``; for other kinds the two are equal. A token not covered by a
    rule's secret is reported as ``INFERRED_KIND`` if it scores at least ``min_log_odds`` bits.
    Secrets are sorted by start, then by kind in ``RULES`` order.
    """

    @F.arrow_udf(from_arrow_type(_SECRETS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts, model, min_log_odds), _SECRETS_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each downstream filter.
    return docs.withColumn(
        "secrets", scan.asNondeterministic()(F.col("text").cast("string"))
    )


def redact_secrets(
    docs: DataFrame,
    model: CredentialModel,
    min_log_odds: float = 20.0,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Add ``secrets`` as in ``find_secrets``, and replace them in ``text`` with a placeholder.

    Overlapping secrets share one placeholder. Offsets refer to the original text.
    """

    @F.arrow_udf(
        from_arrow_type(pa.struct({"secrets": _SECRETS_TYPE, "text": pa.string()}))
    )
    def redact(texts: pa.Array) -> pa.Array:
        findings = _scan(texts, model, min_log_odds)
        redacted = [
            _redact_text(text.as_py(), secrets, placeholder) if secrets else None
            for text, secrets in zip(texts, findings)
        ]
        text = pc.coalesce(pa.array(redacted, texts.type), texts)
        return to_struct(secrets=pa.array(findings, _SECRETS_TYPE), text=text)

    return with_struct_fields(
        docs, redact.asNondeterministic()(F.col("text").cast("string"))
    )


def _redact_text(text: str, secrets: list[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _select_non_null_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string")).dropna()


def _credential_value(match: re.Match) -> str:
    return match[match.lastindex]


def _iter_matches(texts: pa.Array, rule: _Rule) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs for a rule. A much cheaper Arrow prefilter skips most rows."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, rule.pattern))
    for row in rows.to_pylist():
        for match in re.finditer(rule.pattern, texts[row].as_py(), re.ASCII):
            if len(_credential_value(match)) >= rule.min_length:
                yield row, match


def _fit_format(values: list[str]) -> _Format:
    automaton = Automaton(values)
    p05_score = np.quantile(
        [automaton.log2_probability(v) / len(v) for v in values], 0.05
    )
    min_bits = float(p05_score) - _SLACK_BITS
    return _Format(automaton, min(map(len, values)), min_bits, _infer_alphabet(values))


def _infer_alphabet(values: list[str]) -> _Alphabet:
    extra_chars = set("".join(value.rstrip(_PADDING) for value in values)) - set(
        _TOKEN_CHARACTERS
    )
    characters = _TOKEN_CHARACTERS + "".join(sorted(extra_chars))
    token_pattern = re.compile(f"[{re.escape(characters)}]+{_PADDING}{{0,2}}")
    strip_chars = (
        "".join(sorted(extra_chars - {value[i] for value in values})) for i in (0, -1)
    )
    return _Alphabet(characters, token_pattern, *strip_chars)


def _fit_markov_chain(docs: DataFrame) -> np.ndarray:
    """Estimate byte-to-byte log2 transition probabilities over the whole corpus."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256 * 256, np.int64)
        for texts in (
            b["text"][rows] for b in batches for rows in iter_chunk_slices(b["text"])
        ):
            data, _ = from_binary(texts, np.uint8)
            bigrams = data[:-1].astype(np.uint16) << 8 | data[1:]
            counts += np.bincount(bigrams, minlength=len(counts))
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = _select_non_null_texts(docs).mapInArrow(
        count_bigrams, "pair long, count long"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    counts = np.ones((256, 256))
    counts.flat[totals["pair"].to_numpy()] += totals["count"].to_numpy()
    return np.log2(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _scan(
    texts: pa.Array, model: CredentialModel, min_log_odds: float
) -> list[list[tuple]]:
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, rule in RULES.items():
        for row, match in _iter_matches(texts, rule):
            best_fit = model.best_format(_credential_value(match))
            findings[row].append(
                (kind, *match.span(match.lastindex), *best_fit, match.start())
            )
    if model.formats:
        for secrets, inferred in zip(
            findings, _infer_secrets(texts, findings, model, min_log_odds)
        ):
            secrets += inferred
    return [list(_drop_covered_secrets(secrets)) for secrets in findings]


def _infer_secrets(
    texts: pa.Array,
    rule_matches: list[list[tuple]],
    model: CredentialModel,
    min_log_odds: float,
) -> Iterator[list[tuple]]:
    """Yield the tokens in each text that match a format, sorted by start, then longest first."""
    formats = model.formats.values()
    # Include the base alphabet, since a special character may also join a key to an adjacent word.
    alphabets = {_infer_alphabet([]), *(fmt.alphabet for fmt in formats)}
    characters = "".join(
        sorted(set(_PADDING).union(*(a.characters for a in alphabets)))
    )
    run_pattern = re.compile(
        f"[{re.escape(characters)}]{{{min(fmt.min_length for fmt in formats)},}}"
    )

    @lru_cache(maxsize=_RUN_CACHE_SIZE)
    def scan_run(run: str) -> tuple[tuple, ...]:
        spans = {span for alphabet in alphabets for span in alphabet.spans(run)}
        secrets = []
        for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            format_kind, log_odds = model.best_format(run[start:end])
            if log_odds is not None and log_odds >= min_log_odds:
                secrets.append((start, end, format_kind, log_odds))
        return tuple(secrets)

    for text, matches in zip(texts, rule_matches):
        text = text.as_py() or ""
        # Split at assigned values so that a name and its value never form one token.
        boundaries = [
            0,
            *(start for kind, start, *_ in matches if kind == "assign"),
            len(text),
        ]
        yield [
            (
                INFERRED_KIND,
                run.start() + start,
                run.start() + end,
                *best_fit,
                run.start() + start,
            )
            for segment in pairwise(boundaries)
            for run in run_pattern.finditer(text, *segment)
            for start, end, *best_fit in scan_run(run[0])
        ]


def _drop_covered_secrets(secrets: list[tuple]) -> Iterator[tuple]:
    """Yield secrets in start order, dropping inferred ones contained in an earlier secret."""
    max_end = 0
    for secret in sorted(secrets, key=lambda secret: secret[1]):
        kind, _, end, *_ = secret
        if kind != INFERRED_KIND or end > max_end:
            yield secret
        max_end = max(max_end, end)
