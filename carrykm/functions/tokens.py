"""Column expressions that turn a raw text line into tokens and coordinates.

Everything here is a built-in Spark expression, so it runs inside the JVM and
whole-stage code generation; no Python touches the rows.

Rules:

* strip leading and trailing ASCII white space (space, tab, carriage return);
* split on runs of spaces or tabs;
* in feeds whose lines end with a producer code, drop that last token;
* a token is a number when it is a finite decimal: optional sign, digits with
  an optional point, optional exponent. Commas, hex, ``NaN``, infinities and
  non-ASCII signs are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that may stand before the first and after the last token.
EDGE_WHITESPACE = " \t\r"
# Separator between tokens: a run of spaces or tabs.
TOKEN_SEPARATOR = r"[ \t]+"
# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Reasons a line is not a point, in the order they are tested.
REASON_EMPTY = "empty"
REASON_NOT_NUMERIC = "not_numeric"
REASON_WRONG_COUNT = "wrong_count"


def raw_tokens(value: Column) -> Column:
    """All tokens of a line, before any producer code is dropped."""
    trimmed = F.trim(value, F.lit(EDGE_WHITESPACE))
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, TOKEN_SEPARATOR)
    )


def coordinate_tokens(tokens: Column, label_token: Column) -> Column:
    """Tokens that can be coordinates: the last one is dropped in labelled feeds."""
    n = F.size(tokens)
    return F.when(label_token & (n > 0), F.slice(tokens, F.lit(1), n - 1)).otherwise(tokens)


def _parsed(token: Column) -> Column:
    return F.when(token.rlike(DECIMAL_NUMBER), token.try_cast("double"))


def _finite(number: Column) -> Column:
    """NULL for an infinity, which a decimal with a large exponent is read as."""
    return F.when(F.abs(number) != F.lit(float("inf")), number)


def token_number(token: Column) -> Column:
    """A token read as a finite double, else NULL."""
    return _finite(_parsed(token))


def numbers(tokens: Column) -> Column:
    """Every token read once as a finite double (NULL where it is not a number).

    The second pass is over numbers: a condition on a token's number in the same
    pass would parse the token once for each mention.
    """
    return F.transform(F.transform(tokens, _parsed), _finite)


def all_numbers(nums: Column) -> Column:
    """True when there is at least one token and every one is a finite decimal."""
    return (F.size(nums) > 0) & F.forall(nums, lambda x: x.isNotNull())


def coordinates(nums: Column, dim: Column) -> Column:
    """A ``dim``-element vector: token i's number, NULL when missing or bad.

    NULL when ``dim`` is unknown. Tokens beyond ``dim`` are ignored.
    """
    return F.when(
        dim.isNotNull() & (dim > 0),
        F.transform(F.sequence(F.lit(0), dim - 1), lambda i: F.get(nums, i)),
    )


def line_reason(n_raw_tokens: Column, nums: Column, dim: Column) -> Column:
    """Why a line is not a point, or NULL when it is one.

    The first that applies: no tokens at all, a coordinate token that is not a
    finite decimal, or a token count other than the feed's dimension.
    """
    return (
        F.when(n_raw_tokens == 0, F.lit(REASON_EMPTY))
        .when(~F.forall(nums, lambda x: x.isNotNull()), F.lit(REASON_NOT_NUMERIC))
        .when(dim.isNull() | (F.size(nums) != dim), F.lit(REASON_WRONG_COUNT))
    )


def reference_piece_count(value: Column) -> Column:
    """Pieces from splitting on single spaces, keeping a trailing empty piece."""
    return F.size(F.split(value, " ", -1))
