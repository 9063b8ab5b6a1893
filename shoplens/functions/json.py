"""Strict JSON object parsing on top of ``from_json``.

One parse per message: the text is read as the only element of an array, so
anything but exactly one JSON object (malformed or truncated text, single
quotes, text after the object, a second object, an array, a scalar) gives NULL
in the same pass that extracts the fields. Only a text that holds a ``]``, which
may close that array early, is parsed a second time with an element after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import AMOUNT_TYPE

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

DIGITS = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_record(text: Column, schema: T.DataType) -> Column:
    """Parse text that is one JSON object; NULL for any other text."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _OPTIONS)
    followed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<struct<_: string>>", _OPTIONS)
    return F.when(~F.contains(text, F.lit("]")) | (F.size(followed) == 2),
                  F.get(F.get(F.filter(F.array(items), lambda x: F.size(x) == 1), 0), 0))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns (a JSON parse) that are computed exactly once per row.

    The optimizer pushes filters below projections by copying the projected
    expression into every reference, so a filter on three fields of a parsed
    record would parse the text three more times. Exploding a one-element
    array is a generator, and predicates on a generator's output stay above
    it: the parse runs once and everything downstream reads its result.
    """
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    once = df.select("*", F.explode(F.array(packed)).alias("_once"))
    return once.select(*[F.col(f"`{c}`") for c in df.columns], *[F.col(f"_once.`{n}`").alias(n) for n in columns])


def is_object(record: Column) -> Column:
    """True when the parsed text was a JSON object."""
    return record.isNotNull()


def text_reject_reason(text: Column, record: Column) -> Column:
    """Reason a message text is not a JSON object, or NULL when it is one."""
    return (F.when(text.isNull(), F.lit("null value"))
            .when(text == "", F.lit("empty value"))
            .when(~is_object(record), F.lit("not a JSON object")))


INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_KINDS = [*INTEGER_KINDS, "DECIMAL"]
# The farthest epoch milliseconds that a timestamp can hold (microseconds in 64 bits).
MAX_EPOCH_MS = 9223372036854775
# An amount that a message gives as a JSON number without an exponent.
PLAIN_AMOUNT = r'"totalAmount"\s*:\s*-?[0-9]+(\.[0-9]+)?\s*[,}]'


def is_json_null(value: Column) -> Column:
    """True for an absent field or a JSON null held in a VARIANT field."""
    return value.isNull() | F.is_variant_null(value)


def variant_kind(value: Column) -> Column:
    """The kind of a JSON value: STRING, BIGINT, DECIMAL, DOUBLE, VOID, OBJECT..., without its parameters."""
    return F.substring_index(F.substring_index(F.schema_of_variant(value), "(", 1), "<", 1)


def variant_text(value: Column) -> Column:
    """A JSON value as text: strings as they are, numbers as their digits."""
    return F.try_variant_get(value, "$", "string")


def is_json_integer(value: Column) -> Column:
    """True for a JSON integer of any sign, or a string of digits only."""
    kind = variant_kind(value)
    return kind.isin(*INTEGER_KINDS) | ((kind == "STRING") & variant_text(value).rlike(DIGITS))


def epoch_millis(ts: Column) -> Column:
    """BIGINT from a VARIANT holding a JSON integer or a string of digits; NULL otherwise.

    Every time that a timestamp can hold is accepted, so a value in
    microseconds becomes a date in the far future and is not lost.
    """
    value = F.when(is_json_integer(ts), variant_text(ts).try_cast("bigint"))
    return F.when(value.between(F.lit(-MAX_EPOCH_MS), F.lit(MAX_EPOCH_MS)), value)


def decimal_amount(value: Column) -> Column:
    """The exact amount in a VARIANT: a decimal number, as a string or JSON number.

    NULL for anything else, and for numbers with more digits than the type holds.
    """
    text = F.when(variant_kind(value) == "STRING", variant_text(value))
    number = F.when(variant_kind(value).isin(*NUMBER_KINDS),
                    F.try_variant_get(value, "$", AMOUNT_TYPE.simpleString()))
    return F.coalesce(number, F.when(text.rlike(DECIMAL_TEXT), text.try_cast(AMOUNT_TYPE)))


def is_decimal(value: Column, message: Column) -> Column:
    """True for a VARIANT with a decimal number of any length, as a string or JSON number.

    JSON numbers with an exponent are none. They are read as a DOUBLE, as are
    those whose digits fit no decimal, so the message tells the two apart.
    """
    kind, text = variant_kind(value), variant_text(value)
    return (kind.isin(*NUMBER_KINDS) | ((kind == "STRING") & text.rlike(DECIMAL_TEXT))
            | ((kind == "DOUBLE") & message.rlike(PLAIN_AMOUNT)))


def large_amount(value: Column, message: Column) -> Column:
    """An amount with more digits than the exact type holds, as the nearest DOUBLE; NULL for all others."""
    return F.when(is_decimal(value, message) & decimal_amount(value).isNull(), variant_text(value).try_cast("double"))


def amount_reject_reason(value: Column, message: Column) -> Column:
    """Why a VARIANT that holds something holds no usable amount; NULL for none, '' and amounts."""
    nothing = is_json_null(value) | ((variant_kind(value) == "STRING") & (variant_text(value) == ""))
    return (F.when(nothing, F.lit(None).cast("string"))
            .when(~is_decimal(value, message), F.lit("totalAmount is not a decimal number")))
