"""Typed access to semi-structured JSON documents through Spark's Variant type.

A field can be absent, an explicit JSON null, or a value of any JSON type, and the
same field may hold different types in different documents. Every accessor here keeps
those cases apart and is two-valued: a comparison on an absent, null or differently
typed field is false, never unknown, so it cannot hide a sibling condition of an OR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
INTEGER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def parse_doc(text: Column) -> Column:
    """Variant of a JSON text; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def path_of(name: str) -> str:
    """JSON path of a (possibly nested, dot-separated) field, quoted per segment."""
    return "$" + "".join("['" + part.replace("'", "\\'") + "']" for part in name.split("."))


def field(doc: Column, name: str) -> Column:
    """The field as a Variant: SQL null when absent, a Variant null for JSON null."""
    return F.try_variant_get(doc, path_of(name), "variant")


def kind(value: Column) -> Column:
    """Type name of a Variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; null when the field is absent."""
    return F.schema_of_variant(value)


def present(doc: Column, name: str) -> Column:
    """True when the field exists, even with a JSON null value."""
    return field(doc, name).isNotNull()


def is_string(doc: Column, name: str) -> Column:
    return F.coalesce(kind(field(doc, name)) == "STRING", F.lit(False))


def is_number(doc: Column, name: str) -> Column:
    return F.coalesce(kind(field(doc, name)).rlike(NUMBER_KINDS), F.lit(False))


def is_integer(doc: Column, name: str) -> Column:
    return F.coalesce(kind(field(doc, name)).rlike(INTEGER_KINDS), F.lit(False))


def is_object(value: Column) -> Column:
    return F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))


def string_value(doc: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(is_string(doc, name), F.try_variant_get(doc, path_of(name), "string"))


def number_value(doc: Column, name: str) -> Column:
    """The field as a double when it is a JSON number (integer or fractional), else null."""
    return F.when(is_number(doc, name), F.try_variant_get(doc, path_of(name), "double"))


def value_kind(doc: Column, name: str) -> Column:
    """'number', 'string', 'null', 'absent' or the Variant type name of other values."""
    k = kind(field(doc, name))
    return (F.when(k.isNull(), F.lit("absent"))
            .when(k == "VOID", F.lit("null"))
            .when(k == "STRING", F.lit("string"))
            .when(k.rlike(NUMBER_KINDS), F.lit("number"))
            .otherwise(F.lower(F.regexp_extract(k, r"^([A-Z]+)", 1))))


def number_equals(doc: Column, name: str, value: float) -> Column:
    return F.coalesce(number_value(doc, name) == F.lit(float(value)), F.lit(False))


def string_equals(doc: Column, name: str, value: str) -> Column:
    return F.coalesce(string_value(doc, name) == F.lit(value), F.lit(False))


def truthy(cond: Column) -> Column:
    """Two-valued condition: unknown becomes false."""
    return F.coalesce(cond, F.lit(False))


def as_field_map(text: Column) -> Column:
    """A JSON object text as ``map<string, variant>``: top-level fields with their typed
    values; a JSON null value stays a (non-SQL-null) Variant null."""
    return F.from_json(text, "map<string,variant>")
