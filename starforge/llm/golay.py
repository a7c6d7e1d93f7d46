"""Fuzzy hashing with the binary Golay code, implemented as a join against a decoding table.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. A word's hash keys are the 12-bit indices of the codewords that it and its 23 neighbors
decode to: six keys for most words, one for the rest. Words within Hamming distance 2 share a
neighbor, and therefore a key. See Berkovich and El-Qawasmeh, "Reversing the Error-Correction
Scheme for a Fault-Tolerant Indexing" (2000).
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import create_small_dataframe

WORD_BITS = 23
CHECK_BITS = 11

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(WORD_BITS - CHECK_BITS)):
        if word >> (shift + CHECK_BITS) & 1:
            word ^= _GENERATOR_POLYNOMIAL << shift
    return word


def _syndrome_column(column: str) -> Column:
    """Build an expression for the syndrome of the word in ``column``.

    The syndrome is linear, so each of its bits is the parity of a subset of the word's bits.
    """
    masks = [
        sum((_syndrome(1 << bit) >> check_bit & 1) << bit for bit in range(WORD_BITS))
        for check_bit in range(CHECK_BITS)
    ]
    parity_exprs = (
        f"shiftleft(bit_count({column} & {mask}) & 1, {i})"
        for i, mask in enumerate(masks)
    )
    return F.expr(" | ".join(parity_exprs))


@cache
def _build_correction_table() -> list[tuple[int, int]]:
    """Build (syndrome, correction) pairs. A word's top 12 bits XOR a correction give a hash key."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = {
        _syndrome(sum(e)): sum(e)
        for weight in range(4)
        for e in combinations(bit_masks, weight)
    }
    mask_syndromes = [(mask, _syndrome(mask)) for mask in (0, *bit_masks)]
    return sorted(
        {
            (syndrome, (mask ^ error_patterns[syndrome ^ mask_syndrome]) >> CHECK_BITS)
            for syndrome in error_patterns
            for mask, mask_syndrome in mask_syndromes
        }
    )


def with_codeword_indices(df: DataFrame, column: str) -> DataFrame:
    """Replace the 23-bit word in ``column`` with its one or six hash keys, one row per key."""
    corrections_df = create_small_dataframe(
        df.sparkSession, _build_correction_table(), "syndrome int, correction long"
    )
    codeword_index = F.shiftright(column, CHECK_BITS).bitwiseXOR(F.col("correction"))
    decoded_df = df.join(
        F.broadcast(corrections_df), _syndrome_column(column) == F.col("syndrome")
    )
    return decoded_df.withColumn(column, codeword_index).select(*df.columns)
