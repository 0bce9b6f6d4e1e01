"""Kernel functions."""

from dataclasses import dataclass

import numpy as np

from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

KERNELS = ("rbf", "linear", "poly", "sigmoid")
POLYNOMIAL_DEGREE = 3

_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class LandmarkKernel:
    """Computes kernel similarities between input rows and a fixed set of landmark rows."""

    name: str
    gamma: float
    landmarks: np.ndarray

    def similarities(self, rows: np.ndarray) -> np.ndarray:
        if self.name != "rbf":
            return self._from_products(rows, rows @ self.landmarks.T)
        # Add two dimensions for the squared norms so that a single matrix product computes the whole exponent.
        left = np.column_stack([rows, (rows**2).sum(axis=1), np.ones(len(rows))])
        right = np.vstack(
            [
                -2 * self.landmarks.T,
                np.ones(len(self.landmarks)),
                (self.landmarks**2).sum(axis=1),
            ]
        )
        exponents = left @ (-self.gamma * right)
        return np.exp(exponents, out=exponents)

    def weighted_sum(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute `similarities(rows) @ weights` without BLAS, whose rounding depends on row position in the batch."""
        sums = []
        landmarks_t = np.ascontiguousarray(self.landmarks.T)
        for chunk in np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS)):
            sums.append(
                (
                    self._from_products(
                        chunk, np.einsum("ij,jk->ik", chunk, landmarks_t)
                    )
                    * weights
                ).sum(axis=1)
            )
        return np.concatenate(sums)

    def quick_sum(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute `weighted_sum` with BLAS. Use when identical rows do not need bitwise-identical results."""
        chunks = np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS))
        return np.concatenate([self.similarities(chunk) @ weights for chunk in chunks])

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps similarities to features whose dot products approximate the kernel.

        Uses the Nystroem method (Williams and Seeger, 2001). Components with near-zero or negative eigenvalues
        are dropped; these arise from duplicate landmarks and from the sigmoid kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.landmarks))
        is_positive = eigenvalues > 1e-9 * np.abs(eigenvalues).max()
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])

    def _from_products(self, rows: np.ndarray, dot_products: np.ndarray) -> np.ndarray:
        match self.name:
            case "rbf":
                dot_products -= (rows**2).sum(axis=1)[:, None] / 2
                dot_products -= (self.landmarks**2).sum(axis=1) / 2
                dot_products *= 2 * self.gamma
                return np.exp(dot_products, out=dot_products)
            case "linear":
                return dot_products
            case "poly":
                return (self.gamma * dot_products) ** POLYNOMIAL_DEGREE
            case "sigmoid":
                return np.tanh(self.gamma * dot_products)
        raise ValueError(f"Unknown kernel {self.name!r}; expected one of {KERNELS}.")
