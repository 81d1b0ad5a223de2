"""SimHash fingerprints of word windows and multi-index keys for Hamming search, using only built-in Spark functions."""

from collections import deque
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

FINGERPRINT_BITS = 64
# Words up to this length are mostly stop words, which would make all windows in the same language look similar.
MAX_SHORT_WORD_LENGTH = 3


def hash_word_features(words: Column) -> Column:
    """Return a 64-bit hash for each word except the last. Short words are hashed as a bigram with the next word."""

    def hash_word(word: Column, index: Column) -> Column:
        return xxhash64(
            word, when(length(word) <= MAX_SHORT_WORD_LENGTH, get(words, index + 1))
        )

    return transform(F.slice(words, 1, greatest(size(words) - 1, lit(0))), hash_word)


def with_fingerprint(windows_df: DataFrame, max_features: int) -> DataFrame:
    """Replace ``window``, an odd-length array of at most ``max_features`` hashes, with its SimHash ``fingerprint``.

    The fingerprint is the bitwise majority vote of the hashes. All 64 bits are counted in parallel by layers
    of full adders: each layer reduces 2n + 1 inputs to n carries, and the final carry has a bit set wherever
    more than half of the hashes do. Shorter windows are padded with pairs of votes that cancel out.
    """
    passthrough_cols = [name for name in windows_df.columns if name != "window"]
    indices = range(2 ** max_features.bit_length() - 1)
    votes = [
        coalesce(get("window", index), lit(-(index % 2)).cast("long"))
        for index in indices
    ]
    while len(votes) > 1:
        # Push sums to the back of the queue to keep the expression tree shallow enough for Spark to compile.
        queue, carries = deque(votes), {}
        while len(queue) > 1:
            first = queue.popleft()
            second = queue.popleft()
            third = queue.popleft()
            partial_sum = first.bitwiseXOR(second)
            carries[f"carry_{len(carries)}"] = first.bitwiseAND(second).bitwiseOR(
                partial_sum.bitwiseAND(third)
            )
            queue.append(partial_sum.bitwiseXOR(third))
        windows_df = windows_df.select(
            *passthrough_cols, *(carry.alias(name) for name, carry in carries.items())
        )
        votes = [col(name) for name in carries]
    return windows_df.select(*passthrough_cols, votes[0].alias("fingerprint"))


def probe_keys(fingerprint: Column, radius: int) -> Column:
    """Return one lookup key per bit block of the fingerprint.

    With at least ``radius // 2 + 1`` blocks, two fingerprints within Hamming distance ``radius`` differ by at
    most one bit in some block. The probe keys of one therefore overlap the ``index_keys`` of the other.
    """
    return array(*(_block_key(fingerprint, bits) for bits in _blocks(radius)))


def index_keys(fingerprint: Column, radius: int) -> Column:
    """Return each block's exact key and all variants with a single bit flipped."""

    def build_key_variants(bits: range) -> Column:
        flip_masks = lit([0, *(1 << bit for bit in range(len(bits)))])
        return transform(
            flip_masks, lambda mask: _block_key(fingerprint, bits).bitwiseXOR(mask)
        )

    return concat(*map(build_key_variants, _blocks(radius)))


def _blocks(radius: int) -> list[range]:
    num_blocks = max(radius // 2 + 1, 2)
    return [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
        )
    ]


def _block_key(fingerprint: Column, bits: range) -> Column:
    """Pack the block's value into the low 32 bits of a key and its bit offset into the high bits."""
    return (
        shiftrightunsigned(fingerprint, bits.start)
        .bitwiseAND((1 << len(bits)) - 1)
        .bitwiseOR(bits.start << 32)
    )
