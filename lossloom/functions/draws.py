"""Deterministic pseudo-random numbers derived from the claim id.

Unlike ``rand`` or ``randomSplit``, they do not depend on row order or file layout. Duplicates of a
claim get the same value without a shuffle, and task retries produce the same result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53

# Modulus, multiplier and range of the portable hash.
_PORTABLE_MODULUS = 1_000_003
_PORTABLE_MULTIPLIER = 7919
_PORTABLE_RANGE = 1000


def uniform_draw(salt: str, seed: int, key: str = "id") -> Column:
    """Hash each key to a uniform value in [0, 1), independent across salts and seeds."""
    key_hash = F.xxhash64(
        F.col(key).cast("bigint"), F.lit(seed).cast("bigint"), F.lit(salt)
    )
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )


def portable_hash(key: str = "id") -> Column:
    """Hash each key to a value from 0 to 999, reproducible in any system with integer arithmetic.

    The hash is systematic rather than random, so periodic ids can skew its distribution.
    """
    remainder = F.pmod(F.col(key).cast("bigint"), F.lit(_PORTABLE_MODULUS))
    return F.pmod(remainder * _PORTABLE_MULTIPLIER, F.lit(_PORTABLE_RANGE)).cast("int")
