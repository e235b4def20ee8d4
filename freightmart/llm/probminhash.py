"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity"
(2020), and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions"
(2018). For texts with no repeated shingles, the similarity equals the standard Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from freightmart.llm.arrays import lengths_to_row_indices, unpack_lists

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_ARRIVALS_PER_STEP = 1 << 14
_MATRIX_CELLS = 1 << 20


class Shingles(NamedTuple):
    """The distinct shingles of one text as sorted hashes, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray


def build_shingles(word_lists: pa.ListArray, shingle_size: int) -> list[Shingles]:
    """Build shingles for each non-empty list of word hashes. A list shorter than ``shingle_size`` is one shingle."""
    words, lengths = unpack_lists(word_lists)
    shingle_sets = []
    for text in np.split(words.view(np.uint64), np.cumsum(lengths))[:-1]:
        num_shingles = max(len(text) - shingle_size + 1, 1)
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(min(shingle_size, len(text))):
            hashes = hashes * _GAMMA + text[offset : offset + num_shingles]
        shingle_sets.append(Shingles(*np.unique(hashes, return_counts=True)))
    return shingle_sets


def compute_signatures(texts: list[Shingles], size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` shingle hashes for each text, one signature per row.

    Two signatures match in a given slot with probability equal to the similarity of their texts.

    Each shingle generates Poisson arrivals at a rate equal to its weight. Each arrival is assigned to a random
    slot, and each slot keeps the shingle with the earliest arrival. Sampling stops for a shingle once it can no
    longer update any slot of its signature, so most shingles in a long text need only one or two draws.
    """
    hashes, weights = map(np.concatenate, zip(*texts))
    text_indices = lengths_to_row_indices([len(text.hashes) for text in texts])
    last_arrival_times = np.zeros(len(hashes))
    min_arrival_times = np.full(len(texts) * size, np.inf)
    signatures = np.zeros(len(texts) * size, np.uint64)
    num_draws = 0
    while len(hashes):
        steps = min(max(_ARRIVALS_PER_STEP // len(hashes), 1), size)
        random_bits = _mix(
            hashes
            + np.arange(num_draws + 1, num_draws + steps + 1, dtype=np.uint64)[:, None]
            * _GAMMA
        )
        wait_times = -np.log(((random_bits >> 24) + 0.5) / 2**40) / weights
        wait_times[0] += last_arrival_times
        arrival_times = np.cumsum(wait_times, axis=0) if steps > 1 else wait_times
        slots = text_indices * size + ((random_bits & 0xFFFFFF) * size >> 24).astype(
            np.int64
        )
        np.minimum.at(min_arrival_times, slots.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_arrival_times[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(hashes, arrival_times.shape)[
            is_earliest
        ]

        is_active = (
            arrival_times[-1]
            < min_arrival_times.reshape(-1, size).max(axis=1)[text_indices]
        )
        hashes = hashes[is_active]
        weights = weights[is_active]
        text_indices = text_indices[is_active]
        last_arrival_times = arrival_times[-1][is_active]
        num_draws += steps
    return signatures.reshape(-1, size)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band together with its index."""
    band_hashes = np.arange(num_bands, dtype=np.uint64)
    for slot_values in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        band_hashes = _mix(band_hashes * _GAMMA + slot_values)
    return band_hashes.view(np.int64)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i])."""
    _, left_indices, right_indices = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(right.weights[right_indices] / left.weights[left_indices])
    x = left.weights[left_indices[order]]
    y = right.weights[right_indices[order]]
    x_dominant_weight = left.weights.sum() - x.sum() + np.cumsum(x)
    y_dominant_weight = right.weights.sum() - np.cumsum(y)
    return float(np.sum(1 / (x_dominant_weight / x + y_dominant_weight / y)))


def similarity_upper_bounds(texts: list[Shingles]) -> np.ndarray:
    """Compute an upper bound, up to rounding error, on the similarity of each pair of texts.

    If fractions a and b of their weights fall on shared shingles, the bound is 1 / (1/a + 1/b - 1). It is exact
    when both texts weight those shingles in the same proportions. Matrix products over the shingles that occur in
    more than one text compute all fractions at once.
    """
    hashes = np.concatenate([text.hashes for text in texts])
    normalized_weights = np.concatenate(
        [text.weights / text.weights.sum() for text in texts]
    )
    text_indices = lengths_to_row_indices([len(text.hashes) for text in texts])
    _, col_indices, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    col_indices = np.where(doc_freqs > 1, np.cumsum(doc_freqs > 1) - 1, -1)[col_indices]

    shared_weights = np.zeros((len(texts), len(texts)))
    num_cols = col_indices.max() + 1
    chunk_size = _MATRIX_CELLS // len(texts)
    for start in range(0, num_cols, chunk_size):
        in_chunk = (start <= col_indices) & (col_indices < start + chunk_size)
        matrix = np.zeros((len(texts), min(chunk_size, num_cols - start)))
        matrix[text_indices[in_chunk], col_indices[in_chunk] - start] = (
            normalized_weights[in_chunk]
        )
        shared_weights += matrix @ np.sign(matrix).T
    with np.errstate(divide="ignore"):
        return 1 / (1 / shared_weights + 1 / shared_weights.T - 1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31
