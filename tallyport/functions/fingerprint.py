"""128-bit fingerprints that replace wide values when only equality comparisons are needed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint(columns: Sequence[Column | str]) -> list[Column]:
    """Compute the ``FINGERPRINT_COLUMNS``, each from one half of the values' SHA-256 digest.

    Values are length-prefixed and nulls are encoded as a dash, so the encoding is unambiguous.
    Across a trillion distinct keys, the probability of any collision on both columns is below
    1 in 10**14, and constructing a collision takes about 2**64 attempts.
    """
    strings = (
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in columns
    )
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in strings
    )
    digest = sha2(concat_ws("", *(coalesce(part, lit("-")) for part in prefixed)), 256)
    halves = (digest.substr(1, 32), digest.substr(33, 32))
    return [
        xxhash64(half).alias(name) for half, name in zip(halves, FINGERPRINT_COLUMNS)
    ]
