"""Executor-side b-bit MinHash (Li and König, 2010) over the word shingles of UTF-8 texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
)

# 2^64 divided by the golden ratio, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ESTIMATE_MARGIN_STDDEVS = 5.5
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration, with methods to sketch and compare texts.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle is `shingle_words` consecutive words;
    a text with fewer words produces a single shingle. Two texts are similar if the Jaccard similarity of their
    shingle sets is at least `threshold`. LSH banding misses such a pair with probability at most `miss_rate`.
    A signature stores the lowest `bits` bits (1, 2, 4 or 8) of each of the `hashes` min-hash values.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 448
    bits: int = 2
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "A signature must fill whole 64-bit words with fields of 1, 2, 4 or 8 bits."
            )
        if not 0 < self.threshold <= 1 or self._miss_rate_with(1) > self.miss_rate:
            raise ValueError(
                f"{self.hashes} hashes can't find the pairs of similarity {self.threshold}."
            )

    def _miss_rate_with(self, band_rows: int) -> float:
        return (1 - self.threshold**band_rows) ** (self.hashes // band_rows)

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that keeps the false negative rate within `miss_rate`."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self._miss_rate_with(rows) <= self.miss_rate
        )

    @property
    def lowest_estimate(self) -> float:
        """The estimated similarity below which a pair is pruned as very unlikely to meet the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        stddev = (match_prob * (1 - match_prob) / self.hashes) ** 0.5 / (
            1 - collision_prob
        )
        return self.threshold - _ESTIMATE_MARGIN_STDDEVS * stddev

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        shingle_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
            shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes.sort()
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        # Mix in the high bits, since a product's low bits depend only on its factors' low bits. Otherwise two
        # shingles that collide in one field would collide in all of them, skewing the estimate for short texts.
        min_hashes = min_hashes ^ (min_hashes >> 16)
        fields = (
            (min_hashes & (2**self.bits - 1))
            .astype(np.uint8)
            .reshape(len(min_hashes), -1, 8 // self.bits)
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 8, self.bits, dtype=np.uint8), axis=2
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert `(doc_id, text)` batches to sketches with schema `SKETCH_SCHEMA`.

        Identical shingle sets have the same `digest`, which is null for an empty set.
        """
        rng = np.random.default_rng(self.seed)
        band_rows = self.band_rows
        num_bands = self.hashes // band_rows
        permutations = rng.integers(2**32, size=self.hashes, dtype=np.uint32) | 1
        band_factors = (
            rng.integers(2**64, size=(num_bands, band_rows), dtype=np.uint64) | 1
        )
        for batch in batches:
            min_hashes = np.full((len(batch), self.hashes), 2**32 - 1, np.uint32)
            shingle_counts, digests = [], []
            for doc_min_hashes, text in zip(min_hashes, batch["text"]):
                shingles = self._shingle_hashes(text.as_py() or b"")
                shingle_counts.append(len(shingles))
                digests.append(
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                )
                keys = (shingles >> 32).astype(np.uint32)
                for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                    permuted = (
                        keys[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
                    )
                    np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)
            band_keys = np.einsum(
                "dbr,br->db",
                min_hashes[:, : num_bands * band_rows].reshape(
                    -1, num_bands, band_rows
                ),
                band_factors,
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(shingle_counts, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        offsets, band_keys.ravel().view(np.int64)
                    ),
                    "signature": pa.array(
                        map(bytes, self._pack(min_hashes)), pa.binary()
                    ),
                }
            )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity of two arrays of packed signatures.

        The estimate is the fraction of matching fields, corrected for random collisions.
        """
        diff_bits = left ^ right
        for shift in (1, 2, 4):
            if shift < self.bits:
                diff_bits |= diff_bits >> shift
        field_lsb_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & field_lsb_mask).sum(axis=1) / self.hashes
        )
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def by_estimate(
        self, table: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a predicate over pairs of row indices that flags likely matches based on `signature`."""
        signatures = np.frombuffer(
            b"".join(table["signature"].to_pylist()), np.uint64
        ).reshape(len(table), -1)
        min_estimate = self.lowest_estimate
        return (
            lambda left, right: self.estimate(signatures[left], signatures[right])
            >= min_estimate
        )

    def _by_parities(
        self, texts: list[bytes]
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a bitmap filter (Sandes et al., 2020) that prunes pairs much faster than an exact set comparison.

        Each shingle toggles one bit of its text's bitmap, so the Hamming distance between two bitmaps is a lower
        bound on the size of the sets' symmetric difference. The filter has no false negatives.
        """
        shingle_sets = [self._shingle_hashes(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        width = 64 * (int(sizes.mean()) // 8 + 1)
        bucket_counts = (
            np.bincount(((shingles >> 32) % width).astype(np.intp), minlength=width)
            for shingles in shingle_sets
        )
        bitmaps = np.array([np.packbits(counts & 1) for counts in bucket_counts]).view(
            np.uint64
        )
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)

        def could_be_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            hamming_distance = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                axis=1
            )
            return hamming_distance <= np.ceil(
                max_diff_ratio * (sizes[left] + sizes[right])
            )

        return could_be_similar

    def by_full_sets(
        self, table: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a predicate over pairs of row indices that flags verified matches.

        Pairs that pass the signature and bitmap filters are verified by the exact Jaccard similarity of their `text`.
        """
        texts = table["text"].to_pylist()
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        get_shingles = cache(lambda row_idx: self.shingles(texts[row_idx]))

        def verify_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = zip(
                map(get_shingles, left.tolist()), map(get_shingles, right.tolist())
            )
            sizes = ((len(a & b), len(a) + len(b)) for a, b in pairs)
            return np.array(
                [
                    denominator * overlap >= numerator * (total - overlap)
                    for overlap, total in sizes
                ],
                bool,
            )

        predicates = self.by_estimate(table), self._by_parities(texts), verify_jaccard

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_similar = np.ones(len(left), bool)
            for predicate in predicates:
                candidates = np.flatnonzero(is_similar)
                is_similar[candidates] = predicate(left[candidates], right[candidates])
            return is_similar

        return are_similar
