"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into an integer with the most recent byte least significant.
In a context tree, a sentinel bit above the oldest byte encodes the n-gram's length, so `ngram >> 8` is its context.
"""

from collections.abc import Iterable, Iterator

import numpy as np

MAX_ORDER = 6
# 0xFF never occurs in valid UTF-8, so it is used to pad the context at the start of a text.
_START = b"\xff" * 7
_BYTES_AT_ONCE = 1 << 20


def iter_ngram_batches(
    texts: Iterable[bytes | None], order: int
) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Yield the highest-order n-gram ending at each byte of the texts, in batches of bounded size.

    Texts are split into chunks. Each batch is a tuple of each chunk's text index, each chunk's start offset in the
    n-gram array, and the n-gram array itself.
    """
    text_indices = []
    offsets = []
    chunks = []
    batch_size = 0
    mask = 256 ** (order + 1) - 1
    for text_idx, text in enumerate(texts):
        padded = _START + (text or b"")
        byte_windows = np.ndarray(
            len(padded) - len(_START), ">i8", padded, strides=(1,)
        )
        for start in range(0, len(byte_windows), _BYTES_AT_ONCE):
            chunks.append(byte_windows[start : start + _BYTES_AT_ONCE])
            text_indices.append(text_idx)
            offsets.append(batch_size)
            batch_size += len(chunks[-1])
            if batch_size >= _BYTES_AT_ONCE:
                yield text_indices, offsets, np.concatenate(chunks) & mask
                text_indices = []
                offsets = []
                chunks = []
                batch_size = 0
    if chunks:
        yield text_indices, offsets, np.concatenate(chunks) & mask


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    sentinels = 256 ** np.arange(MAX_ORDER + 2)
    suffix_sentinel = sentinels[np.searchsorted(sentinels, ngrams, "right") - 2]
    return ngrams % suffix_sentinel + suffix_sentinel


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries


class ContextTree:
    """A static PPM model for one language, storing the code length in bits of each observed n-gram and each escape.

    In a context seen n times with d distinct bytes, a byte seen c times has probability c / (n + d), and the escape
    to the next lower order has probability d / (n + d). Bytes seen in the longer context are excluded at the lower
    order. The excluded set depends only on the longer context, so the correction is precomputed in its escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Build the model. `ngrams` must be sorted, have sentinel bits set, and include each n-gram's suffixes."""
        self._grams = ngrams
        self._contexts, context_idx, distinct_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + distinct_counts
        self._byte_bits = np.log2(totals[context_idx] / counts)

        is_higher_order = context_idx > 0
        suffix_counts = counts[
            np.searchsorted(ngrams, _drop_oldest_byte(ngrams[is_higher_order]))
        ]
        excluded_counts = np.bincount(
            context_idx[is_higher_order], suffix_counts, len(totals)
        )[1:]
        suffix_totals = totals[
            np.searchsorted(self._contexts, _drop_oldest_byte(self._contexts[1:]))
        ]
        # The empty context escapes to a uniform distribution over the 256 byte values.
        remaining_mass = np.append(
            max(256 - distinct_counts[0], 1) / 256, 1 - excluded_counts / suffix_totals
        )
        self._escape_bits = np.log2(totals / distinct_counts * remaining_mass)

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. `ngrams` are given without sentinel bits."""
        code_lengths = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            keys = ngrams[pending] % 256**length + 256**length
            indices, is_known = _search_sorted_keys(self._grams, keys)
            code_lengths[pending[is_known]] += self._byte_bits[indices[is_known]]
            pending = pending[~is_known]
            indices, has_context = _search_sorted_keys(
                self._contexts, keys[~is_known] >> 8
            )
            code_lengths[pending[has_context]] += self._escape_bits[
                indices[has_context]
            ]
        code_lengths[pending] += 8
        return code_lengths
