"""Validation, normalization and parsing of JSON bodies.

Strings and numbers may have any length. Two parser limits cannot be configured: Spark rejects keys longer than
50,000 characters, and Python fails at a nesting depth of several thousand.
"""

import hashlib
import json
import math
import sys
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(body: Column | str, schema: str, **options: str) -> Column:
    """Parse `body` with `from_json`, lifting the default limits on string length, number length and nesting depth."""
    return F.from_json(body, schema, _UNLIMITED_JSON_OPTIONS | options)


def is_json(body: Column) -> Column:
    """Check whether `body` consists of exactly one valid JSON value. Return false for null.

    Spark's parsers ignore content after the first value, so the body's hash is appended as a sentinel that the parser
    reaches only if the body is valid. Only a single value parses when wrapped in both an object and an array.
    """
    sentinel = F.xxhash64(body)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(prefix),
            body,
            F.lit(f'{suffix}, "end": '),
            sentinel.cast("string"),
            F.lit("}"),
        )
        return parse_json(wrapped, "end bigint", **_STRICT_JSON_OPTIONS)[
            "end"
        ].eqNullSafe(sentinel)

    return parses_when_wrapped('{"body": ', "") & parses_when_wrapped('{"body": [', "]")


def get_typed_value(variant: Column, sql_type: str) -> Column:
    """Return the variant's value if its type is exactly `sql_type`, else null. The string "true" is not a boolean."""
    return F.when(
        F.schema_of_variant(variant) == sql_type.upper(), variant.try_cast(sql_type)
    )


def get_text_unless_exponent(variant: Column) -> Column:
    """Cast a variant to a string, returning null for an unquoted number in scientific notation."""
    return F.when(F.schema_of_variant(variant) != "DOUBLE", variant.cast("string"))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so that downstream filters and projections cannot re-evaluate it."""
    return F.explode(F.array(expr))


def json_spellings(body: Column) -> Column:
    """Normalize `body` to standard spacing and ASCII escapes, keeping key order and the last value of duplicate keys.

    The `canonical` field, used for payload hashes, serializes floats as doubles and is null for invalid JSON.
    The `exact` field preserves the original float literals and is null if there are none.
    This step runs in Python because Spark's JSON functions either sort keys or keep duplicates.
    """

    def normalize_batch(bodies: pa.Array) -> pa.Array:
        sys.set_int_max_str_digits(0)
        result_type = pa.struct({"canonical": bodies.type, "exact": bodies.type})
        return pa.array(
            (_normalize_json(text.as_py() or "") for text in bodies), result_type
        )

    return F.arrow_udf(normalize_batch, "canonical string, exact string")(body)


def _normalize_json(body: str) -> tuple[str | None, str | None]:
    float_literals = []

    def encode_float(literal: bytes) -> float | str:
        float_literals.append(literal)
        return _parse_finite_float_or_text(literal.decode())

    try:
        # Keep float literals as bytes, which the encoder cannot serialize and so passes to `default`.
        document = json.loads(
            body, parse_constant=_reject_json_constant, parse_float=str.encode
        )
        canonical = json.dumps(document, default=encode_float)
    except (ValueError, RecursionError):
        return None, None
    if not float_literals:
        return canonical, None
    # The encoder quotes the literals. Mark those quotes for removal with the document's hash, which it won't contain.
    sentinel = hashlib.sha256(canonical.encode()).hexdigest()
    marked_json = json.dumps(
        document, default=lambda literal: f"{sentinel}{literal.decode()}{sentinel}"
    )
    return canonical, marked_json.replace(f'"{sentinel}', "").replace(
        f'{sentinel}"', ""
    )


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def _parse_finite_float_or_text(text: str) -> float | str:
    """Parse a float, returning the original text on overflow because JSON cannot represent infinity."""
    number = float(text)
    return number if math.isfinite(number) else text
