"""Build count vectors from a batch of tokenised documents. Each distinct term is looked up or hashed only once."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.kernels.rows import SparseRows

OCCURRENCES_PER_CHUNK = 1 << 16


def vocabulary_counts(documents: pa.ListArray, vocabulary: pa.Array) -> SparseRows:
    """Build a document-term count matrix over ``vocabulary``."""
    width = len(vocabulary)
    term_ids = pc.index_in(documents.flatten(), vocabulary).fill_null(width).to_numpy()
    columns = np.arange(width + 1)
    return _aggregate_occurrences(documents, term_ids, columns, columns < width, width)


def hashed_counts(
    documents: pa.ListArray, width: int, stop_words: Sequence[str]
) -> SparseRows:
    """Count terms with signed feature hashing. The first eight MD5 hex digits set the bucket, the ninth the sign."""
    encoded = documents.flatten().dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy()
    digests = (
        hashlib.md5(term.encode(), usedforsecurity=False)
        for term in terms.to_numpy(zero_copy_only=False)
    )
    hashes, sign_digits = np.divmod(
        np.fromiter((int(digest.hexdigest()[:9], 16) for digest in digests), np.int64),
        16,
    )
    signs = np.where(sign_digits % 2, -1, 1)
    signs[
        pc.is_in(terms, pa.array(stop_words, pa.string())).to_numpy(
            zero_copy_only=False
        )
    ] = 0
    return _aggregate_occurrences(documents, term_ids, hashes % width, signs, width)


def _aggregate_occurrences(
    documents: pa.ListArray,
    term_ids: np.ndarray,
    columns: np.ndarray,
    term_weights: np.ndarray,
    width: int,
) -> SparseRows:
    """Sum term occurrences into one row per document; ``term_ids`` indexes into ``columns`` and ``term_weights``.

    Sorting the occurrences needs many times their size in memory, so documents are processed in chunks.
    """
    lengths = documents.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    chunk_boundaries = (
        np.flatnonzero(np.diff(offsets[:-1] // OCCURRENCES_PER_CHUNK)) + 1
    )
    chunks = []
    for start, end in pairwise([0, *chunk_boundaries, len(documents)]):
        ids = term_ids[offsets[start] : offsets[end]]
        flat_idx = (
            np.repeat(np.arange(end - start) * width, lengths[start:end]) + columns[ids]
        )
        weights = term_weights[ids]
        flat_idx, inverse = np.unique(flat_idx[weights != 0], return_inverse=True)
        totals = np.bincount(inverse, weights[weights != 0]).astype(float)
        rows, indices = np.divmod(flat_idx[totals != 0], width)
        chunks.append(
            (np.bincount(rows, minlength=end - start), indices, totals[totals != 0])
        )
    return SparseRows(*map(np.concatenate, zip(*chunks)), width)
