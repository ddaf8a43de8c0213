"""Strict parsers for numbers, JSON objects and CSV lines. Malformed input yields null and never raises.

These take and return Spark SQL strings instead of columns. A request decoder nests a few thousand
expressions, and building those one Python call at a time took longer than running them.
"""

from pyspark.sql.types import DataType, IntegralType, StructType

from stockcast.schemas import TEXT, extend_schema

# Spark's own cast would also accept "12f", "0x1p3" and "Infinity".
_DECIMAL_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_PLAIN_INTEGER = r"\A-?+\d++(?:\.0*+)?+\z"

# A JSON array element that may lose precision as a double: it has an exponent or at least 16 characters.
_PRECISION_SENSITIVE_NUMBER = r"(?=[\d.-]{16}|[\d.-]++[eE])-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?=\s*+[,\]])"

# From the previous match, skip strings and other numbers until a precision-sensitive number or unquoted infinity.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SAFE_JSON = rf'(?:[^"I:\d-]++|(?!{_PRECISION_SENSITIVE_NUMBER})[\d-][\d.eE+-]*+|{_JSON_STRING}|:\s*+[\d.eE+-]*+)*+'
_NEXT_TO_QUOTE = rf"(?s)\G({_SAFE_JSON})({_PRECISION_SENSITIVE_NUMBER}|I(?=[nN]))"

# One CSV field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_FIELD = r'[ \t]*+"[^"]*+(?:""[^"]*+)*+"[ \t]*+'
_PLAIN_FIELD = r'(?:[^,"]++(?:"[^,"]*+"[^,"]*+)*+)?+'
_NEXT_FIELD = rf"\G({_QUOTED_FIELD}|{_PLAIN_FIELD}),"


def let_expr(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating it once; Spark doesn't guarantee that in array functions."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_double(text: str) -> str:
    """Parse a decimal number with an optional exponent as a double."""
    return f"if({text} RLIKE r'{_DECIMAL_NUMBER}', try_cast({text} AS DOUBLE), NULL)"


def to_integer(text: str, data_type: DataType, truncate: bool = False) -> str:
    """Parse an integer that fits ``data_type``, e.g. 2020.0 as 2020. With ``truncate``, round toward zero.

    Parsing operates on the digit string, so it is exact for any number of digits.
    """
    mantissa = rf"regexp_extract({text}, r'[\d.]+', 0)"
    exponent = (
        rf"coalesce(try_cast(regexp_extract({text}, r'[eE](.+)', 1) AS DOUBLE), 0)"
    )
    decimal_places = rf"length(regexp_extract({text}, r'\.(\d+)', 1))"
    # n_whole is the number of digits before the decimal point, excluding leading zeros.
    is_integral = (
        "true" if truncate else "n_whole >= length(trim(TRAILING '0' FROM digits))"
    )
    integer_text = f"if(startswith({text}, '-'), '-0', '0') || rpad(digits, CAST(greatest(n_whole, 0) AS INT), '0')"
    case_expr = f"CASE WHEN digits = '' THEN '0' WHEN n_whole <= 19 AND {is_integral} THEN {integer_text} END"
    scaled_expr = let_expr(
        "n_whole", f"length(digits) - {decimal_places} + {exponent}", case_expr
    )
    general_expr = let_expr(
        "digits", f"trim(LEADING '0' FROM replace({mantissa}, '.', ''))", scaled_expr
    )
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_PLAIN_INTEGER}' THEN substring_index({text}, '.', 1)
        WHEN {text} RLIKE r'{_DECIMAL_NUMBER}' THEN {general_expr} END AS {data_type.simpleString()})"""


def to_declared_type(text: str, data_type: DataType) -> str:
    """Parse a value as its column's declared type: string, integer or double."""
    if data_type == TEXT:
        return text
    return (
        to_integer(text, data_type)
        if isinstance(data_type, IntegralType)
        else to_double(text)
    )


def is_missing_number(text: str) -> str:
    """Check whether a JSON value read as a string was null or NaN. Spark adds quotes to an unquoted NaN."""
    return f"""coalesce({text} IN ('NaN', '"NaN"'), true)"""


def parse_json_object(text: str, schema: StructType) -> str:
    """Parse ``text`` if it is exactly one JSON object matching ``schema``. Unquoted NaN is accepted.

    ``from_json`` stops after the first value and ignores the rest. The text is therefore parsed as the first
    element of an array, followed by a sentinel holding the text's hash. Truncated input or trailing content
    prevents the parser from finding the sentinel at the expected position.

    ``from_json`` also reads long numbers as doubles and accepts Infinity along with NaN. Long numbers in arrays
    are quoted to preserve their precision, and the I of an unquoted infinity is quoted to make parsing fail.
    """
    strict_json = f"""regexp_replace({text}, r'{_NEXT_TO_QUOTE}', '$1"$2"')"""
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    parsed = f"""from_json(
        concat('{{"items":[', {strict_json}, ',{{"_seal":"', {sentinel}, '"}}]}}'),
        'items ARRAY<{extend_schema(schema, _seal=TEXT).simpleString()}>, _misfit STRING',
        map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '_misfit'))"""
    is_valid = f"parsed._misfit IS NULL AND get(parsed.items, 1)._seal = {sentinel}"
    return let_expr("parsed", parsed, f"if({is_valid}, parsed.items[0], NULL)")


def split_csv_line(line: str) -> str:
    """Split a CSV line into fields, preserving their quotes. An unclosed quote yields null."""
    matches = f"regexp_extract_all({line} || ',', r'{_NEXT_FIELD}', 1)"
    quoted_fields = let_expr(
        "found", matches, f"if(array_join(found, ',') = {line}, found, NULL)"
    )
    return f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ','))"""


def unquoted(field: str) -> str:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes. An empty field yields null."""
    is_quoted = rf"""contains({field}, '"') AND {field} RLIKE r'\A{_QUOTED_FIELD}\z'"""
    unescaped = (
        f"""replace(substr({_trim(field)}, 2, length({_trim(field)}) - 2), '""', '"')"""
    )
    return let_expr(
        "content",
        f"if({is_quoted}, {unescaped}, {field})",
        "if(content = '', NULL, content)",
    )


def bare(field: str) -> str:
    """Strip surrounding spaces, tabs and quotes from a CSV field that holds a number or column name."""
    return _trim(unquoted(_trim(field)))


def _trim(text: str) -> str:
    return rf"btrim({text}, ' \t')"
