"""Quoting for supplier-provided names and values used in SQL or paths."""


def identifier(name: str) -> str:
    """Quote a column or table name so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped because Spark substitutes ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literal(value: str | int | list | None) -> str:
    """Build a SQL literal from a string, an integer, None or a list of these."""
    if isinstance(value, list):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, str):
        return string_literal(value)
    return "NULL" if value is None else str(int(value))
