"""JSON body parsing for feed deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cinestat.schema import RECORD_SCHEMA

_WHITESPACE = " \t\r\n"

# Why a delivery yields no usable film record.
EMPTY = "empty"
MALFORMED = "malformed"
NO_ID = "no_id"


def parse_body(body: Column, schema: StructType = RECORD_SCHEMA) -> Column:
    """The JSON values of the body, read as records of the declared ``schema``.

    The body is read as the inside of a list that another field follows, so
    text after an object, a second one, or an end that comes too early shows:
    see ``one_object``.  A field whose value does not fit its type is null on
    its own; the other fields are kept.
    """
    whole = StructType([StructField("record", ArrayType(schema)), StructField("end_of_body", IntegerType())])
    return F.from_json(F.concat(F.lit('{"record":['), body, F.lit('],"end_of_body":1}')), whole,
                       {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})


def one_object(parsed: Column) -> Column:
    """The record if the parsed body is exactly one JSON object, else null."""
    return F.when((parsed["end_of_body"] == 1) & (F.size(parsed["record"]) == 1), parsed["record"][0])


def is_blank(body: Column) -> Column:
    return body.isNull() | (F.btrim(body, F.lit(_WHITESPACE)) == "")


def rejection_reason(body: Column, parsed: Column) -> Column:
    """'empty', 'malformed' or 'no_id' for an unusable body, else null."""
    record = one_object(parsed)
    return (
        F.when(is_blank(body), F.lit(EMPTY))
        .when(record.isNull(), F.lit(MALFORMED))
        .when(record["id"].isNull(), F.lit(NO_ID))
    )


def present(value: Column) -> Column:
    """Generator: one row holding ``value`` when it is not null, none when it
    is.  Used instead of a filter on an expensive expression: the optimizer
    pushes a filter below the projection that computes its column, so the
    expression (a JSON parse, say) would run twice; a generator is not
    crossed, and the expression runs once."""
    return F.explode(F.array_compact(F.array(value)))
