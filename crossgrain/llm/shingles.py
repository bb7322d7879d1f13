"""Word shingle sets and the compact signatures that represent them in the Jaccard join."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from crossgrain.llm.texts import window_hashes, word_hashes

# Number of one-byte slots in the shingle frequency table, regardless of corpus size.
FREQUENCY_SLOTS = 1 << 22

_MIN_GROUPS = 256
_SHINGLES_PER_GROUP = 8
_LEVEL_SHIFT = np.uint64(57)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (``words``) and Jaccard threshold (``percent``) for matching texts.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle length
    yields a single shingle of all its words, and a text without words yields none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return a text's distinct 64-bit shingle hashes in ascending order."""
        hashed_words = word_hashes(text.lower().split())
        if not len(hashed_words):
            return hashed_words
        sorted_hashes = np.sort(
            window_hashes(hashed_words, min(self.words, len(hashed_words)))
        )
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's shingles as a set of word tuples."""
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(self.words, len(words))))
        return set(zip(*shifted, strict=False))

    def links(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether two texts meet the threshold, using exact shingles rather than hashes."""
        left = self.shingles(left_text)
        right = self.shingles(right_text)
        return self.suffices(len(left & right), len(left), len(right))

    def suffices(self, overlap: int, left_size: int, right_size: int) -> bool:
        """Check whether two sets with the given overlap and sizes meet the threshold."""
        return overlap > 0 and 100 * overlap >= self.percent * (
            left_size + right_size - overlap
        )

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap between a set of ``size`` shingles and any matching set."""
        return -(-self.percent * size // 100)

    def profile(
        self, text: bytes, frequency_levels: np.ndarray
    ) -> tuple[int, bytes, bytes, np.ndarray]:
        """Return the size, digest, packed count vector and prefix of a text's shingle set.

        For prefix filtering, shingles are ordered globally by ``frequency_levels`` (rarest first),
        then by hash. The prefix is long enough that the remaining shingles cannot reach the
        minimum overlap, so the first shingle shared by two matching sets is in both prefixes.
        """
        hashes = self.hashes(text)
        size = len(hashes)
        num_buckets = group_count(size)
        counts = np.bincount(
            (hashes % np.uint64(num_buckets)).astype(np.int64), minlength=num_buckets
        )
        packed_counts = counts.astype(np.min_scalar_type(counts.max())).tobytes()
        shingle_levels = frequency_levels[frequency_slots(hashes)].astype(np.uint64)
        ranks = np.sort(
            shingle_levels << _LEVEL_SHIFT | hashes >> (np.uint64(64) - _LEVEL_SHIFT)
        )
        prefix = ranks[: size - self.least_overlap(size) + 1].astype(np.int64)
        return size, xxh3_128_digest(hashes.tobytes()), packed_counts, prefix


def frequency_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each shingle hash to its slot in the frequency table."""
    return (hashes % np.uint64(FREQUENCY_SLOTS)).astype(np.int32)


def group_count(size: int) -> int:
    """Return a power-of-two bucket count that keeps the number of shingles per bucket low.

    With many shingles per bucket, any two sets of equal size would have nearly identical counts.
    """
    return max(_MIN_GROUPS, 1 << (max(size - 1, 0) // _SHINGLES_PER_GROUP).bit_length())


def count_vector(packed_counts: bytes, size: int, num_buckets: int) -> np.ndarray:
    """Unpack the counts of a set of ``size`` shingles, merging to ``num_buckets`` if needed."""
    stored_buckets = group_count(size)
    counts = np.frombuffer(packed_counts, f"u{len(packed_counts) // stored_buckets}")
    return (
        counts
        if stored_buckets == num_buckets
        else counts.reshape(-1, num_buckets).sum(axis=0, dtype=np.uint32)
    )
