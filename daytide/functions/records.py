"""Strict parsing of raw JSON and CSV lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from daytide.functions.times import iso_instant
from daytide.session import quoted

_STRING_LITERAL = r"""(")([^"\\]*+(?:\\.[^"\\]*+)*+")|(')([^'\\]*+(?:\\.[^'\\]*+)*+')"""
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_NEXT_NUMBER = rf"""\G(?<before>(?:[^"'0-9-]++|{_STRING_LITERAL})*+)(?<number>-?[0-9][-+.0-9eE]*+)"""
# Matches Spark's string form of an array, an object, or a number that may have been reformatted.
_NON_STRING_VALUE_PATTERN = (
    r"""\A(?:[\[{]|(?:-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?|0|"-?Infinity")\z)"""
)
_NUMBER_MARKER = "\ue000"
_CORRUPT_RECORD_COLUMN = "_misfit"


def is_blank(line: Column) -> Column:
    """Check for an empty or whitespace-only line. Testing the first character skips the regex for most lines."""
    return (F.ascii(line) <= ord(" ")) & line.rlike(r"\A\s*+\z")


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def parse_integer(text: Column, data_type: str = "long") -> Column:
    """Parse an optionally signed string of digits; return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def normalize_address(address: Column | str) -> Column:
    """Trim and lowercase a network address for comparison; return null if empty."""
    return null_if_empty(F.lower(F.trim(address)))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _parse_with_sentinel(
    line: Column, schema: DataType, options: Mapping[str, str] | None = None
) -> Column:
    """Parse the line as the first element of a two-element array, in a wrapper that ends with a sentinel.

    Without the wrapper, Spark's parser ignores content after the first value and unwraps arrays.
    """
    required_options = {
        "mode": "PERMISSIVE",
        "columnnameofcorruptrecord": _CORRUPT_RECORD_COLUMN,
    }
    wrapper_schema = (
        StructType()
        .add("_pair", ArrayType(schema))
        .add("_end", "boolean")
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    wrapped_json = F.concat(F.lit('{"_pair":['), line, F.lit(',{}],"_end":true}'))
    parsed = F.from_json(
        wrapped_json,
        wrapper_schema,
        {"allownonnumericnumbers": "false", **(options or {}), **required_options},
    )
    return F.when(line.startswith("{") | line.rlike(r"\A\s*+\{"), parsed)


def _is_single_object(line: Column, wrapper: Column) -> Column:
    """Return the parsed record if the line is exactly one JSON object, otherwise null.

    Spark reports nested syntax errors like type mismatches, so the syntax is checked separately,
    but only for lines that did not parse cleanly.
    """
    is_clean = (
        wrapper[_CORRUPT_RECORD_COLUMN].isNull()
        & wrapper["_end"]
        & (F.size(wrapper["_pair"]) == 2)
    )
    is_well_formed = F.json_array_length(F.concat(F.lit("["), line, F.lit(",{}]"))) == 2
    return F.when(is_clean | is_well_formed, F.get(wrapper["_pair"], 0))


def parse_json_object(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line as exactly one JSON object, or return null. Numbers in string fields may be reformatted."""
    return F.transform(
        F.array(_parse_with_sentinel(line, schema)),
        lambda wrapper: _is_single_object(line, wrapper),
    )[0]


def with_json_record(
    lines_df: DataFrame, schema: StructType, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``record`` struct, which is null unless ``line`` is exactly one JSON object (single quotes allowed).

    A type mismatch nulls only the affected field. String fields hold non-string values as JSON and
    preserve number formatting, so 12.50 gives "12.50". Only lines that may have been reformatted
    are parsed twice. Top-level timestamps remain strings; :func:`json_columns` converts them.
    """
    line = F.col("line")
    parse_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.dataType == TimestampType()
                else field
            )
            for field in schema
        ]
    )
    parsed_df = lines_df.withColumn(
        "_own", _parse_with_sentinel(line, parse_schema, options)
    )
    parsed_df = parsed_df.withColumn("_own", _is_single_object(line, F.col("_own")))
    if needs_reparse_sql := _may_be_reformatted_sql("_own", schema):
        # Spark reformats numbers read into string fields, so quote them to preserve the original text.
        quoted_line = F.regexp_replace(
            line,
            _NEXT_NUMBER,
            f'${{before}}"{_NUMBER_MARKER}${{number}}{_NUMBER_MARKER}"',
        )
        marked_record = F.when(
            F.expr(needs_reparse_sql),
            F.get(_parse_with_sentinel(quoted_line, parse_schema, options)["_pair"], 0),
        )
        restored_record = F.expr(
            f"if(_marked IS NULL, _own, {_restore_strings_sql('_own', '_marked', schema)})"
        )
        parsed_df = parsed_df.withColumn("_marked", marked_record).withColumn(
            "_own", restored_record
        )
    return with_column_evaluated_once(parsed_df, "record", F.col("_own")).drop(
        "_own", "_marked"
    )


def _may_be_reformatted_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL predicate for whether any string in ``expr`` may come from a number, array or object.

    Return an empty string if the type contains no string values.
    """
    if isinstance(data_type, StructType):
        predicates = (
            _may_be_reformatted_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " OR ".join(filter(None, predicates))
    if isinstance(data_type, MapType):
        return _may_be_reformatted_sql(
            f"map_values({expr})", ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return (
            predicate := _may_be_reformatted_sql("own", data_type.elementType)
        ) and f"exists({expr}, own -> {predicate})"
    first_char_check = (
        f"(ascii({expr}) <= {ord('9')} OR ascii({expr}) IN ({ord('[')}, {ord('{')}))"
    )
    return (
        f"({first_char_check} AND {expr} RLIKE r'{_NON_STRING_VALUE_PATTERN}')"
        if isinstance(data_type, StringType)
        else ""
    )


def _restore_strings_sql(expr: str, marked_expr: str, data_type: DataType) -> str:
    """Build SQL that restores the original number formatting in the strings of ``expr``.

    The strings come from ``marked_expr``, the same value parsed with its numbers quoted and marked.
    """
    if not _may_be_reformatted_sql(expr, data_type):
        return expr
    if isinstance(data_type, StringType):
        return f"""regexp_replace({marked_expr}, '"?{_NUMBER_MARKER}([-+.0-9eE]+){_NUMBER_MARKER}"?', '$1')"""
    if isinstance(data_type, MapType):
        return f"map_zip_with({expr}, {marked_expr}, (key, own, marked) -> {_restore_strings_sql('own', 'marked', data_type.valueType)})"
    if isinstance(data_type, ArrayType):
        return f"zip_with({expr}, {marked_expr}, (own, marked) -> {_restore_strings_sql('own', 'marked', data_type.elementType)})"
    field_types = {quoted(field.name): field.dataType for field in data_type}
    fields_sql = ", ".join(
        f"{_restore_strings_sql(f'{expr}.{name}', f'{marked_expr}.{name}', field_types[name])} AS {name}"
        for name in field_types
    )
    return f"if({expr} IS NULL, NULL, struct({fields_sql}))"


def json_columns(record: Column, schema: StructType) -> list[Column]:
    """Expand a :func:`with_json_record` struct into typed columns. Timestamps must include ``Z`` or an offset."""
    columns = {field.name: record[field.name] for field in schema}
    columns |= {
        field.name: iso_instant(columns[field.name])
        for field in schema
        if field.dataType == TimestampType()
    }
    return [column.alias(name) for name, column in columns.items()]


def json_field_types(line: Column) -> Column:
    """Return ``(field, json_type)`` for each top-level key of a JSON object. Duplicate keys use the last value."""
    # "1" and 1 are indistinguishable once parsed as strings, so prefix every string literal with "s" first.
    marked_line = F.regexp_replace(line, _STRING_LITERAL, "$1$3s$2$4")
    entries = F.map_entries(
        parse_json_object(marked_line, MapType(StringType(), StringType()))
    )
    type_lookup = F.create_map(
        *[F.lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair]
    )

    def infer_field_type(entry: Column) -> Column:
        json_type = F.coalesce(
            F.try_element_at(type_lookup, F.substring(entry["value"], 1, 1)),
            F.lit("number"),
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            F.when(entry["value"].isNull(), "null")
            .otherwise(json_type)
            .alias("json_type"),
        )

    def deduplicate_keys(raw_entries: Column) -> Column:
        keys = raw_entries["key"]

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            )

        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), raw_entries
        ).otherwise(F.filter(raw_entries, is_last_occurrence))

    return F.transform(
        F.transform(F.array(entries), deduplicate_keys)[0], infer_field_type
    )


def parse_csv_records(
    lines_df: DataFrame, field_names: Sequence[str], options: Mapping[str, str]
) -> DataFrame:
    """Parse ``line`` as CSV into string columns, keeping only lines with exactly ``len(field_names)`` fields."""
    schema = ", ".join(
        f"`{name}` string" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    options = {
        **options,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    non_blank_df = lines_df.filter(~is_blank(F.col("line")))
    parsed_df = with_column_evaluated_once(
        non_blank_df, "record", F.from_csv("line", F.lit(schema), options)
    )
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    fields = [F.col("record")[name].alias(name) for name in field_names]
    return parsed_df.filter(F.col("record")[_CORRUPT_RECORD_COLUMN].isNull()).select(
        *passthrough_columns, *fields
    )
