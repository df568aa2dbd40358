"""Numeric predicates and hash functions."""

import math
from itertools import accumulate, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnan, length, lit, pmod, when

_MAX_INT64_CHARS = len(str(-(2**63)))
_MAX_HASH_BITS = 29


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Uses a range check to allow Parquet filter pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_above(value: Column, threshold: float) -> Column:
    """Return ``value > threshold``, but false for NaN, which Spark orders above every number."""
    return (value > threshold) & ~isnan(value)


def decimal_hash(column: str, base: int, num_bits: int) -> Column:
    """Compute the polynomial hash of a 64-bit integer's decimal string, modulo ``2 ** num_bits``.

    The character ``i`` places from the right has weight ``base ** i``. Its digit is
    ``n div 10**i - 10 * (n div 10**(i + 1))``, so the digits contribute a weighted sum of those
    quotients, with no loop over the string. The remaining terms depend only on length and sign.
    """
    if num_bits > _MAX_HASH_BITS:
        raise ValueError(f"a hash of more than {_MAX_HASH_BITS} bits could overflow")
    modulus, number = 2**num_bits, col(column)
    weights = [pow(base, place, modulus) for place in range(_MAX_INT64_CHARS)]
    quotient_terms = (
        f"((`{column}` div {10**place}L) & {modulus - 1}) * {(weight - 10 * prev_weight) % modulus}"
        for place, (prev_weight, weight) in enumerate(pairwise([0, *weights[:-1]]))
    )
    weighted_sum = expr(" + ".join(quotient_terms)) * when(number < 0, -1).otherwise(1)
    leading_place = length(number.cast("string")) - 1
    ascii_offset = lit([ord("0") * total % modulus for total in accumulate(weights)])[
        leading_place
    ]
    sign_offset = lit([(ord("-") - ord("0")) * weight % modulus for weight in weights])[
        leading_place
    ]
    return pmod(
        weighted_sum + ascii_offset + when(number < 0, sign_offset).otherwise(0),
        lit(modulus),
    )
