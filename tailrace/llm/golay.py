"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Two words within distance 2 have an intermediate word within distance 1 of each, whose codeword is
within distance 4 of both. They therefore share at least one of their :func:`nearby_codewords`.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_RADIUS = 4


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the codewords within Hamming distance 4 of each word (always one or six).

    Returns the word's position in ``words`` and the codeword's 12-bit index for each match.
    """
    errors = _ERRORS_BY_SYNDROME[_compute_syndromes(words)]
    word_idx, error_idx = np.nonzero(errors >= 0)
    return word_idx, (words[word_idx] ^ errors[word_idx, error_idx]) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    bit_flips = (
        bits for n in range(_RADIUS + 1) for bits in combinations(range(WORD_BITS), n)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.int32)
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    error_idx = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
    table = np.full((1 << _CHECK_BITS, error_idx.max() + 1), -1, np.int32)
    table[syndromes, error_idx] = errors
    return table


_ERRORS_BY_SYNDROME = _build_syndrome_table()
