"""Serialize string columns into a single column and back, to reduce shuffle and state size.

Spark stores an eight-byte offset and length for each string in a row and pads the data to a
multiple of eight bytes. For short strings, this overhead exceeds the content.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from tallyport.functions.quoting import identifier


def serialize_columns(columns: Sequence[str]) -> Column:
    """Concatenate the columns with ``|``. Two results are equal only if all their values are.

    Literal ``%`` and ``|`` characters are percent-encoded, and a bare ``%`` represents null.
    """
    escaped = (
        f"replace(replace({identifier(name)}, '%', '%25'), '|', '%7C')"
        for name in columns
    )
    return concat_ws("|", *(F.expr(f"coalesce({expr}, '%')") for expr in escaped))


def deserialize_columns(
    serialized_col: str, columns: Sequence[str]
) -> dict[str, Column]:
    """Invert ``serialize_columns(columns)``, returning the original columns keyed by name."""

    def extract_field(position: int) -> Column:
        escaped = f"substring_index(substring_index({identifier(serialized_col)}, '|', {position}), '|', -1)"
        return F.expr(
            f"replace(replace(nullif({escaped}, '%'), '%7C', '|'), '%25', '%')"
        )

    return {
        name: extract_field(position) for position, name in enumerate(columns, start=1)
    }
