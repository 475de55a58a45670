"""Strict JSON parsing that accepts only well-formed objects and does not coerce field types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerwatch import schemas
from ledgerwatch.functions.costly import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def with_parsed_object(
    df: DataFrame, json_col: str, schema_ddl: str, output_col: str
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into the struct column ``output_col`` using ``schema_ddl``.

    The struct is null unless the input is exactly one well-formed object. A type
    mismatch nulls only the affected field. Typical rows are parsed once; the extra
    checks run only for rows with a parse error or more than one closing brace.
    """
    parsed = F.from_json(json_col, f"{schema_ddl}, _error string", _STRICT_JSON_OPTIONS)
    syntax_check = F.from_json(
        json_col, "_none string, _error string", _STRICT_JSON_OPTIONS
    )
    is_well_formed = F.isnull("_parsed._error") | F.isnull(syntax_check["_error"])
    # The parser ignores anything after the first value. Input that parses as a single
    # entry when wrapped in an array and in an object has no trailing content.
    is_single_value = F.expr(f"""
        endswith({json_col}, '}}') AND NOT contains(string(substr(binary({json_col}), 1, octet_length({json_col}) - 1)), '}}')
        OR json_array_length(concat('[', {json_col}, ']')) = 1
            AND array_size(json_object_keys(concat('{{"value":', {json_col}, '}}'))) = 1
    """)
    validated_struct = F.when(is_well_formed & is_single_value, F.col("_parsed"))
    return with_pushdown_barrier(
        df.withColumn("_parsed", parsed), output_col, validated_struct
    ).drop("_parsed")


def as_text(field: Column | str) -> Column:
    """Return the value of variant ``field`` if it is a JSON string, otherwise null."""
    return _cast_variant(field, "STRING", schemas.TEXT)


def as_integer(field: Column | str) -> Column:
    """Return the value of variant ``field`` if it is a JSON integer, otherwise null."""
    return _cast_variant(field, "BIGINT", schemas.LONG)


def as_number(field: Column | str, numeric_type: DataType) -> Column:
    """Cast variant ``field`` to ``numeric_type``, returning null if it is not a JSON number or overflows."""
    return _cast_variant(field, "BIGINT|DECIMAL|DOUBLE", numeric_type)


def _cast_variant(
    field: Column | str, type_pattern: str, target_type: DataType
) -> Column:
    has_expected_type = F.schema_of_variant(field).rlike(f"^({type_pattern})")
    return F.when(
        has_expected_type, F.try_variant_get(field, "$", target_type.simpleString())
    )
