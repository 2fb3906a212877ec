"""Small NumPy kernels that tasks apply to one bounded batch or tile of vectors."""
