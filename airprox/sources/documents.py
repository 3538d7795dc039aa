"""Strict JSON parsing.

Spark's parsers accept single quotes, NaN and trailing content after the first value. To validate in one pass,
the text is parsed as the first element of an array whose second element is an end marker. The marker is in
the expected position only if the text is exactly one well-formed value. Spark also continues after an error within
a field, whether a type mismatch or a syntax error. Only those documents are parsed again to distinguish the two.

For duplicate keys, the last value is used. Spark rejects the whole document unless duplicate keys are allowed
in the session config, so the readers enable that setting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from airprox.operators.staging import with_columns_evaluated_once

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_END_MARKER = "airprox_end_of_text"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def with_json_object(
    rows: DataFrame, json_expr: str, fields: str, output_col: str
) -> DataFrame:
    """Add a struct column with the declared `fields`, null unless the input is a single well-formed JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    data_type = f"struct<{fields}, {_END_MARKER} boolean>"
    return _with_json(
        rows,
        json_expr,
        data_type,
        f'{{"{_END_MARKER}":true}}',
        f"get({output_col}.items, 1).{_END_MARKER}",
        output_col,
    )


def with_json_array(rows: DataFrame, json_expr: str, output_col: str) -> DataFrame:
    """Add a variant array column, null unless the input is a single well-formed JSON array."""
    has_marker = (
        f"try_cast(get(get({output_col}.items, 1), 0) AS string) = '{_END_MARKER}'"
    )
    return _with_json(
        rows, json_expr, "array<variant>", f'["{_END_MARKER}"]', has_marker, output_col
    )


def _with_json(
    rows: DataFrame,
    json_expr: str,
    data_type: str,
    marker: str,
    has_marker: str,
    output_col: str,
) -> DataFrame:
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    items = f"concat('[', {json_expr}, ',{marker}]')"
    wrapped = f"""concat('{{"items":', {items}, '}}')"""
    parsed = with_columns_evaluated_once(
        rows,
        f"from_json({wrapped}, 'items array<{data_type}>, fault string', {_JSON_OPTIONS}) AS {output_col}",
    )
    is_well_formed = f"{has_marker} AND IF({output_col}.fault IS NULL, size({output_col}.items), json_array_length({items})) = 2"
    return with_columns_evaluated_once(
        parsed, f"IF({is_well_formed}, {output_col}.items[0], NULL) AS checked"
    ).selectExpr(*rows.columns, f"checked AS {output_col}")


def quote_json_numbers(json_expr: str, keys: Iterable[str]) -> str:
    """Return SQL that quotes the JSON numbers under `keys`, so Spark does not reformat them (e.g. 4e2 as 400.0)."""
    member_pattern = rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])'
    return f"""regexp_replace({json_expr}, r'{member_pattern}', '$1"$2"')"""


def extract_fields(variant: str, keys: Iterable[str]) -> str:
    """Return SQL that extracts `keys` from a JSON object as a struct of variants, or null if the value is not an object."""
    return (
        f"try_cast({variant} AS struct<{', '.join(f'{key}: variant' for key in keys)}>)"
    )


def as_text(variant: str) -> str:
    """Return SQL for a variant's value if it is a JSON string, else null. Only strings can be cast to binary."""
    return f"string(try_cast({variant} AS binary))"


def as_number(variant: str) -> str:
    """Return SQL for a variant's value if it is a JSON number, else null. A plain cast would accept "1" and true."""
    return f"try_cast(to_json({variant}) AS double)"
