"""Encode vectors as binary codes by iterative quantisation and index them by multi-index hashing.

Iterative quantisation (ITQ; Gong and Lazebnik, 2011) centres the vectors, projects them onto their
principal components, and learns the rotation that minimises quantisation error. This spreads the
variance across the bits and balances them. Multi-index hashing (Norouzi, Punjani and Fleet, 2012)
splits the code into substrings and indexes a vector under each, as close codes share at least one.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

WORD_BITS = 64
# Number of leading words of a code used to prefilter a bucket's candidates by Hamming distance.
SIGNATURE_WORDS = 2
_MAX_HASH_TABLES = 64
_ROTATION_STEPS = 20
_TRIAL_PAIRS = 10_000


@dataclass(frozen=True)
class Quantiser:
    """A fitted ITQ encoder and its index parameters.

    A code has one 64-bit word per learned rotation. Each hash table is keyed by bits of one word.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int = 0
    tables: int = 1
    radius: int = SIGNATURE_WORDS * WORD_BITS

    @property
    def words(self) -> int:
        return self.projection.shape[1] // WORD_BITS

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode vectors, zero-padding or summing them in blocks to match the fitted dimension."""
        n_vectors, dim = unit_vectors.shape
        padded = np.pad(unit_vectors, [(0, 0), (0, -dim % len(self.centre))])
        resized = padded.reshape(n_vectors, -1, len(self.centre)).sum(axis=1)
        signs = (resized - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1, bitorder="little").view("<u8")

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Extract from each code the substring that serves as its key in each hash table."""
        word_indices, slots = np.divmod(
            np.arange(self.tables), _keys_per_word(self.key_bits)
        )
        shifted = codes[:, word_indices] >> (slots * self.key_bits).astype(np.uint64)
        return (
            (shifted & np.uint64(2**self.key_bits - 1)).astype(np.uint32).view(np.int32)
        )


def fit_quantiser(
    sample: np.ndarray, n_vectors: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on a sample of unit vectors and tune its index to the target recall.

    Keys start long enough to keep buckets small when ``n_vectors`` vectors are indexed. Recall is
    measured on synthetic pairs exactly at the threshold (the worst case), and hash tables are added
    until the target is met. If that fails, keys are shortened; at zero bits, all pairs are compared.
    """
    rng = np.random.default_rng(0)
    max_key_bits = min(32, max(12, math.ceil(math.log2(n_vectors)) - 2))
    centre = sample.mean(axis=0)
    centred = sample - centre
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -WORD_BITS:]
    n_words = math.ceil(_MAX_HASH_TABLES / _keys_per_word(max_key_bits))
    rotations = [learn_rotation(centred @ principal_axes, rng) for _ in range(n_words)]
    quantiser = Quantiser(centre, principal_axes @ np.hstack(rotations))

    left, right = map(quantiser.codes, _generate_trial_pairs(sample, threshold, rng))
    distances = np.bitwise_count((left ^ right)[:, :SIGNATURE_WORDS]).sum(axis=1)
    for key_bits in range(max_key_bits, 0, -1):
        index = replace(
            quantiser,
            key_bits=key_bits,
            tables=_MAX_HASH_TABLES,
            radius=int(distances.max()) + 2,
        )
        cumulative_recall = np.logical_or.accumulate(
            index.keys(left) == index.keys(right), axis=1
        ).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            return replace(
                index, tables=int(np.argmax(cumulative_recall >= recall)) + 1
            )
    return quantiser


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating binarisation and Procrustes steps."""
    rotation = _nearest_rotation(rng.standard_normal((points.shape[1], WORD_BITS)))
    for _ in range(_ROTATION_STEPS):
        # Regularise towards the previous rotation to stabilise directions with zero variance.
        rotation = _nearest_rotation(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
    return rotation


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Rows must be non-zero."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _generate_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic pairs with the given cosine similarity.

    Each sampled vector is paired with a copy rotated in a direction in which the data varies.
    """
    base, first, second = sample[rng.integers(len(sample), size=(3, _TRIAL_PAIRS))]
    direction = first - second + 1e-4 * rng.standard_normal(base.shape)
    direction -= base * np.sum(direction * base, axis=1, keepdims=True)
    direction /= np.linalg.norm(direction, axis=1, keepdims=True) + 1e-12
    return base, cosine * base + math.sqrt(1 - cosine**2) * direction


def _keys_per_word(key_bits: int) -> int:
    return WORD_BITS // max(key_bits, 1)
