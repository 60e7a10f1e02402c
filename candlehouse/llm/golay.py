"""Fuzzy hashing with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords. A word's fuzzy hashes are the indices
of the codewords to which it and its 23 one-bit neighbours decode: one index, or six for a word on the boundary of its
Hamming sphere. Two words within distance 2 share a neighbour, and therefore a hash. See Berkovich and
El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing" (2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
_CORRECTED_ERRORS = 3
_MAX_HASHES = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword, which is that codeword's upper 12 bits."""
    return (words ^ _ERROR_BY_SYNDROME[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_hashes(words: np.ndarray) -> np.ndarray:
    """Return a row of six codeword indices per word, padded with -1."""
    shifts = _SHIFTS_BY_SYNDROME[_compute_syndromes(words)]
    return np.where(shifts < 0, -1, shifts ^ (words >> _CHECK_BITS)[:, None])


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Reduce each word, as a polynomial over GF(2), modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_error_table() -> np.ndarray:
    error_positions = (
        bits
        for weight in range(_CORRECTED_ERRORS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


def _build_shift_table() -> np.ndarray:
    """Precompute the hashes of words whose upper bits are zero. The code is linear, so all others follow by XOR."""
    flip_masks = np.array([0, *(1 << bit for bit in range(WORD_BITS))])
    table = np.full((1 << _CHECK_BITS, _MAX_HASHES), -1, np.int16)
    for row, indices in zip(
        table, decode(np.arange(len(table))[:, None] ^ flip_masks).tolist()
    ):
        distinct_indices = sorted(set(indices))
        row[: len(distinct_indices)] = distinct_indices
    return table


_ERROR_BY_SYNDROME = _build_error_table()
_SHIFTS_BY_SYNDROME = _build_shift_table()
