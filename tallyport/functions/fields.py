"""SQL expressions for splitting lines into fields and casting them to their declared types.

These are SQL fragments rather than Columns because a parser combines dozens of them into one
expression. Spark's casts are too permissive for ingestion: they accept ``'2014'`` as a date and
``' 7'`` as a number. Each field's format is therefore validated before casting.
"""

from tallyport.functions.quoting import string_literal
from tallyport.settings import TextFormat

# Validation regex for each non-string type.
TYPE_PATTERNS = {
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "int": r"\A[+-]?[0-9]+\z",
}


def _parsed_null_marker(text_format: TextFormat) -> str:
    """Return the SQL literal that represents a null field after splitting.

    A quoted null marker is literal text, so formats with quoting use a newline as the sentinel,
    since it cannot occur within a line.
    """
    return (
        string_literal(text_format.null_marker)
        if text_format.quote is None
        else r"'\n'"
    )


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else "\\" + char for char in text)


def remove_bom(text: str, text_format: TextFormat) -> str:
    if not text_format.strip_bom:
        return text
    return rf"if(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"


def split_line(line: str, text_format: TextFormat) -> str:
    """Split a line into an array of fields. An empty line has one; a trailing delimiter adds one.

    A field is quoted if it starts with the quote character. The result is null if a quoted field
    is unterminated or has characters after its closing quote.
    """
    line = remove_bom(line, text_format)
    delimiter = _escape_regex(text_format.delimiter)
    if text_format.quote is None:
        return f"split({line}, {string_literal(delimiter)}, -1)"
    quote_sql = string_literal(text_format.quote)
    quote = _escape_regex(text_format.quote)
    field_pattern = f"(?>({quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|(?!{quote}).*?){delimiter})"
    terminated_line = f"{line} || {string_literal(text_format.delimiter)}"
    value = f"""CASE
        WHEN startswith(piece, {quote_sql})
            THEN replace(substring(piece, 2, length(piece) - 2), {quote_sql} || {quote_sql}, {quote_sql})
        WHEN piece = {string_literal(text_format.null_marker)} THEN {_parsed_null_marker(text_format)}
        ELSE piece END"""
    is_well_formed = f"{terminated_line} RLIKE " + string_literal(
        rf"(?s)\A{field_pattern}*+\z"
    )
    raw_fields = f"regexp_extract_all({terminated_line}, {string_literal(f'(?s){field_pattern}')})"
    return f"if({is_well_formed}, transform({raw_fields}, piece -> {value}), NULL)"


def cast_field(field: str, sql_type: str, text_format: TextFormat) -> str:
    """Cast a field to its type, yielding null for the null marker or an invalid date or int."""
    null_marker = _parsed_null_marker(text_format)
    if sql_type not in TYPE_PATTERNS:
        return f"if({field} = {null_marker}, NULL, {field})"
    matches_pattern = f"{field} != {null_marker} AND {field} RLIKE {string_literal(TYPE_PATTERNS[sql_type])}"
    return f"if({matches_pattern}, try_cast({field} AS {sql_type}), NULL)"


def is_misfit(
    field: str, spark_type: str, max_length: int | str, text_format: TextFormat
) -> str:
    """Check whether a field violates the column's type or length limit. Null is always valid."""
    value = cast_field(field, spark_type, text_format)
    null_marker = _parsed_null_marker(text_format)
    if spark_type in TYPE_PATTERNS:
        return f"({value} IS NULL AND {field} NOT IN ('', {null_marker}))"
    length_fn = "octet_length" if text_format.count_bytes else "length"
    return f"({length_fn}({field}) > {max_length} AND {field} != {null_marker})"


def canonicalize_field(field: str, spark_type: str, text_format: TextFormat) -> str:
    """Normalize a valid field to its canonical form: ``+7`` and ``007`` both become ``7``."""
    if spark_type not in TYPE_PATTERNS:
        return field
    normalized = (
        f"string(try_cast({field} AS int))"
        if spark_type == "int"
        else f"nullif({field}, '')"
    )
    return f"coalesce({normalized}, {_parsed_null_marker(text_format)})"
