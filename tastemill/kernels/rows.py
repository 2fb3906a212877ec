"""Dense and sparse matrix representations of a batch of vectors, with a common set of operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to its row lengths and flattened values."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.value_lengths().to_numpy().astype(np.intp),
        list_array.flatten().to_numpy(),
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row lengths and flattened values; the inverse of :func:`from_list_array`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but build a binary array, which Spark copies in bulk rather than per element."""
    offsets = (np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a column built by :func:`to_binary_array` into a flat array of values."""
    _, offsets_buffer, values = column.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_type, column.offset + len(column) + 1
    )
    return np.frombuffer(values[int(offsets[column.offset]) : int(offsets[-1])], dtype)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


class DenseRows:
    """A dense matrix with one vector per row."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.width = matrix.shape[1]

    def __len__(self) -> int:
        return len(self.matrix)

    def take(self, rows: np.ndarray | slice) -> DenseRows:
        """Select the given rows."""
        return DenseRows(self.matrix[rows])

    def to_dense(self) -> np.ndarray:
        """Return the rows as a dense NumPy array."""
        return self.matrix

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.einsum("ij,ij->i", self.matrix, self.matrix)

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances (rows x centres). Subtracting first avoids precision loss far from the origin."""
        return np.stack(
            [DenseRows(self.matrix - centre).squared_lengths() for centre in centres],
            axis=1,
        )

    def sum_by(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum the rows in each group."""
        return np.stack(
            [np.bincount(group_ids, column, n_groups) for column in self.matrix.T],
            axis=1,
        )


class SparseRows:
    """A CSR-style sparse matrix in which row i has the next ``lengths[i]`` non-zero entries."""

    def __init__(
        self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, width: int
    ):
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        self.indices = indices.astype(np.intp, copy=False)
        self.values = values
        self.width = width

    def __len__(self) -> int:
        return len(self.lengths)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every entry in that row."""
        return np.repeat(row_values, self.lengths)

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return self.per_entry(np.arange(len(self)))

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values within each row."""
        sums = np.zeros(len(self), entry_values.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(entry_values, self.starts[is_nonempty])
        return sums

    def take(self, rows: np.ndarray | slice) -> SparseRows:
        """Select the given rows."""
        positions = spans(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows],
            self.indices[positions],
            self.values[positions],
            self.width,
        )

    def keep(self, mask: np.ndarray) -> SparseRows:
        """Filter entries by a boolean mask, preserving all rows."""
        lengths = self.row_sums(mask.astype(np.intp))
        return SparseRows(lengths, self.indices[mask], self.values[mask], self.width)

    def with_values(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and new values."""
        return SparseRows(self.lengths, self.indices, values, self.width)

    def unit(self) -> SparseRows:
        """L2-normalise each non-empty row."""
        return self.with_values(
            self.values / self.per_entry(np.sqrt(self.squared_lengths()))
        )

    def column_sizes(self) -> np.ndarray:
        """Count the rows that have an entry in each column."""
        return np.bincount(self.indices, minlength=self.width)

    def to_arrow(self) -> pa.StructArray:
        """Convert the rows to an Arrow struct array of sparse vectors."""
        arrays = [
            to_list_array(self.lengths, self.indices.astype(np.int32)),
            to_list_array(self.lengths, self.values),
        ]
        return pa.StructArray.from_arrays(arrays, ["indices", "values"])

    def to_dense(self) -> np.ndarray:
        """Return the rows as a dense NumPy array."""
        matrix = np.zeros((len(self), self.width))
        matrix[self.entry_rows(), self.indices] = self.values
        return matrix

    def squared_lengths(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return self.row_sums(self.values * self.values)

    def project(self, directions: np.ndarray) -> np.ndarray:
        """Return the dot products of the rows with dense ``directions`` (rows x directions)."""
        products = np.empty((len(directions), len(self)))
        for i, direction in enumerate(directions):
            products[i] = self.row_sums(self.values * direction.take(self.indices))
        return products.T

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute a weighted sum of the rows for each column of ``weights``."""
        return np.stack(
            [
                np.bincount(self.indices, self.values * self.per_entry(w), self.width)
                for w in weights.T
            ]
        )

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared distances to dense centres (rows x centres)."""
        squared_norm_sums = (
            self.squared_lengths()[:, None] + DenseRows(centres).squared_lengths()
        )
        return np.maximum(squared_norm_sums - 2 * self.project(centres), 0)

    def sum_by(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum the rows in each group."""
        flat_indices = (
            self.per_entry(group_ids.astype(np.intp) * self.width) + self.indices
        )
        return np.bincount(flat_indices, self.values, n_groups * self.width).reshape(
            n_groups, self.width
        )


Rows = DenseRows | SparseRows


def rows_from_arrow(vectors: pa.Array | pa.ChunkedArray, width: int) -> Rows:
    """Convert an Arrow column of dense or sparse vectors to a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_struct(vectors.type):
        lengths, indices = from_list_array(vectors.field("indices"))
        return SparseRows(
            lengths, indices, from_list_array(vectors.field("values"))[1], width
        )
    return DenseRows(from_list_array(vectors)[1].reshape(len(vectors), width))
