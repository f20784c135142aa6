"""Normalization and fuzzy matching for facility and city names."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialhouse.functions.text import casefold, split_words

# Maps abbreviations and regional spellings to their canonical form.
ABBREVIATIONS = {
    "assoc": "associates",
    "centre": "center",
    "clin": "clinic",
    "cntr": "center",
    "coll": "college",
    "ctr": "center",
    "dept": "department",
    "fdn": "foundation",
    "ft": "fort",
    "gen": "general",
    "hlth": "health",
    "hosp": "hospital",
    "inst": "institute",
    "intl": "international",
    "med": "medical",
    "mem": "memorial",
    "mt": "mount",
    "natl": "national",
    "res": "research",
    "st": "saint",
    "univ": "university",
}
# Articles, connectives and legal suffixes that don't affect which entity a name refers to.
STOP_WORDS = ("the", "of", "and", "at", "for", "gmbh", "inc", "llc", "ltd", "pllc")
# Placeholders that sponsors use instead of a facility name, with an optional site number. The
# least ambiguous ones also match after a prefix, such as the sponsor's name.
_PLACEHOLDER_PATTERN = (
    r"(\A((clinical|investigational|investigative|investigator|local|research|study|trial) )*"
    r"(site|institution|facility)| (investigational|investigative|investigator|study|trial) site)"
    r"( (no|number|id))?( [0-9]+)*\z"
)
# Maps accented Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def normalize_place_name(name: str | Column) -> Column:
    """Normalize a place name into a match key, or null if the result is empty.

    Folds case, strips accents and punctuation, removes stop words and expands abbreviations.
    """
    accented = "".join(_UNACCENTED_LETTERS)
    unaccented = "".join(_UNACCENTED_LETTERS.values())
    # Apostrophes have no replacement in ``unaccented``, so they are removed and don't split words.
    normalized = F.translate(casefold(name), accented + "'’", unaccented)
    abbreviation_map = F.create_map(
        *map(F.lit, chain.from_iterable(ABBREVIATIONS.items()))
    )
    tokens = F.filter(split_words(normalized), lambda word: ~word.isin(*STOP_WORDS))
    expanded_tokens = F.transform(
        tokens, lambda word: F.coalesce(abbreviation_map[word], word)
    )
    return F.nullif(F.array_join(expanded_tokens, " "), F.lit(""))


def split_countries(column: str | Column) -> Column:
    """Split a comma-separated list of countries into an array.

    A part ending in "of" or "of the" is merged into the previous name, e.g. "Korea, Republic of".
    """

    def merge_part(countries: Column, part: Column) -> Column:
        count = F.size(countries)
        is_continuation = (count > 0) & (
            part.endswith(" of") | part.endswith(" of the")
        )
        full_name = F.concat_ws(", ", F.element_at(countries, -1), part)
        merged = F.array_append(F.slice(countries, 1, count - 1), full_name)
        return F.when(is_continuation, merged).otherwise(
            F.array_append(countries, part)
        )

    parts = F.array_remove(
        F.transform(F.split(column, ","), lambda part: F.trim(part)), ""
    )
    return F.aggregate(parts, F.array().cast("array<string>"), merge_part)


def is_placeholder(key: Column) -> Column:
    """Check whether a facility key is a generic placeholder, such as "study site 12"."""
    return key.rlike(_PLACEHOLDER_PATTERN)


def exact_match_tokens(key: Column) -> Column:
    """Concatenate a key's numbers and short words, where a one-character change is not a typo."""
    return F.regexp_replace(key, r"[\p{L}\p{M}]{4,}| ", "")


def deletion_signatures(key: Column) -> Column:
    """Hash a key and each of its single-character deletions. Keys one edit apart share a hash."""
    positions = F.sequence(F.lit(1), F.length(key) + 1)
    hashes = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(key, F.lit(""), pos, 1))
    )
    return F.array_distinct(hashes)


def is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check whether two keys differ by one inserted, deleted, substituted or moved character.

    Assumes that the keys share a deletion signature.
    """
    is_anagram = F.sort_array(F.split(a, "")) == F.sort_array(F.split(b, ""))
    return (F.levenshtein(a, b, 1) == 1) | is_anagram
