"""Vectors as exact integers: which vectors take part, and dot products without rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Integer components stay below this, so squared lengths of up to 64 of them fit 64 bits.
COMPONENT_LIMIT = 1 << 28
#: Whole numbers up to this are exact as 64-bit floating point numbers.
EXACT_BITS = 53


def complete(vector: str) -> Column:
    """True for vectors with components, none of them null or non-finite."""
    number = F.col(vector)
    finite = lambda x: F.coalesce((F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x), F.lit(False))
    return F.coalesce((F.size(number) > 0) & F.forall(number, finite), F.lit(False))


def whole_components(vectors: pa.Array, scale: int) -> np.ndarray:
    """A row per vector (all of one length) with ``floor(scale * x)`` for each component x."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(flat) and np.abs(flat).max() >= COMPONENT_LIMIT:
        raise ValueError(f"vector components must stay below {COMPONENT_LIMIT // scale}")
    return flat.astype(np.int64).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Arrays of numbers below ``2**bits`` whose sum, each shifted by its place, is ``values``."""
    parts = []
    while values.size and np.abs(values).max() >= 1 << bits:
        parts.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*parts, values.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T`` of integer rows, by floating point matrix products.

    Numbers are split into limbs so short that a sum of their products stays
    below 2**53, where floating point is exact; the limbs' products are put
    together as 64-bit integers.
    """
    bits = (EXACT_BITS - max(a.shape[1], 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, high in enumerate(limbs(a, bits)):
        for j, low in enumerate(right):
            total += (high @ low.T).astype(np.int64) << (bits * (i + j))
    return total
