"""Parse tuple-formatted text snapshot lines: ``('key', [('id', 0.5), ('id', -6.1e-05)])``.

The lines look like Python literals, but they are parsed with regexes and never evaluated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrays_overlap,
    arrays_zip,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

# The line format. Every quantifier is possessive, so matching takes linear time and constant
# stack space regardless of line length.
_NAME = r"[^'\\]++"
_PAIR = rf"\('{_NAME}', SCORE\)"
_LINE = rf"\A[ \t]*+\('{_NAME}', \[(?:{_PAIR}(?:, {_PAIR})*+)?+\]\)[ \t]*+\z"
_ANY_NUMBER = r"-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
# Numbers that cannot overflow. Lines containing only these can be validated without casting.
_BOUNDED_NUMBER = r"-?+[0-9]{1,99}+(?:\.[0-9]++)?+(?:e-[0-9]++)?+"

_KEY_AND_PAIRS = r"(?s)\('([^']++)', \[(.*)\]\)"
_ID_AND_SCORE = r"\('([^']++)', ([^)]++)\)"


def is_well_formed(line: Column) -> Column:
    """Return whether a line matches the format exactly and no score overflows a double."""
    has_overflow = arrays_overlap(
        _extract_scores(extract_pairs(line)), lit([float("inf"), float("-inf")])
    )
    return (
        when(line.rlike(_LINE.replace("SCORE", _BOUNDED_NUMBER)), True)
        .when(line.rlike(_LINE.replace("SCORE", _ANY_NUMBER)), ~has_overflow)
        .otherwise(False)
    )


def extract_key(line: Column) -> Column:
    """Extract the store key from a well-formed line."""
    return regexp_extract(line, r"'([^']++)'", 1)


def extract_pairs(line: Column) -> Column:
    """Extract the text between the list brackets, or an empty string for an empty list."""
    return regexp_extract(line, _KEY_AND_PAIRS, 2)


def parse_members(pairs: Column) -> Column:
    """Parse the pairs into an array of (candidate_id, score), sorted by descending score.

    Duplicate ids keep their highest score. Ties are broken by id.
    """
    ids = regexp_extract_all(pairs, lit(_ID_AND_SCORE), 1)
    by_id = sort_array(
        arrays_zip(ids.alias("id"), _extract_scores(pairs).alias("score")), asc=False
    )
    # Bind the array to a lambda variable so it can be referenced twice but evaluated once.
    deduplicated = transform(array(by_id), _deduplicate_by_id)[0]
    return transform(
        sort_array(deduplicated),
        lambda pair: struct(
            pair["id"].alias("candidate_id"), (-pair["cost"]).alias("score")
        ),
    )


def _extract_scores(pairs: Column) -> Column:
    return regexp_extract_all(pairs, lit(_ID_AND_SCORE), 2).try_cast("array<double>")


def _deduplicate_by_id(by_id: Column) -> Column:
    """Keep the first pair per id in an id-sorted array, as (negated score, id) structs."""

    def to_sort_key_if_first(pair: Column, previous_id: Column) -> Column:
        sort_key = struct((-pair["score"]).alias("cost"), pair["id"].alias("id"))
        return when(pair["id"] != previous_id, sort_key)

    return array_compact(
        zip_with(by_id, array_prepend(by_id["id"], ""), to_sort_key_if_first)
    )
