"""A size-capped Bloom filter over 64-bit hashes, used to prune non-matching rows before a shuffle.

Filling it beyond capacity raises the false positive rate, which affects performance but never
correctness.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has up to 2**22 blocks of 64 bits (32 MB). A hash's leading bits select its block, and
# the six bits at each of the shifts below select a bit within that block.
MAX_FILTER_BITS = 22
_BIT_SHIFTS = (18, 24, 30)


def build_bloom_filter(rows: DataFrame, hash_col: str, n_blocks: int) -> np.ndarray:
    """Build a Bloom filter from a hash column, with more than `n_blocks` blocks unless capped."""
    index_bits = min(max(n_blocks.bit_length(), 1), MAX_FILTER_BITS)
    masks = (
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    block_masks = (
        rows.groupBy(F.shiftrightunsigned(hash_col, 64 - index_bits).alias("block"))
        .agg(F.expr(f"bit_or({' | '.join(masks)}) AS marks"))
        .toArrow()
    )
    blocks = np.zeros(2**index_bits, np.uint64)
    blocks[block_masks["block"].to_numpy()] = (
        block_masks["marks"].to_numpy().view(np.uint64)
    )
    return blocks


def might_hold(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    selected_blocks = blocks[(hashes >> 65 - len(blocks).bit_length()).view(np.int64)]
    shifted_blocks = [
        selected_blocks >> (hashes >> shift & 63) for shift in _BIT_SHIFTS
    ]
    return np.bitwise_and.reduce(shifted_blocks) & 1 == 1
