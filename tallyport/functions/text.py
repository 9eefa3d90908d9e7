"""Text normalization for case-insensitive comparison."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
