"""Embedding vectors as whole numbers, and Arrow lists of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null, NaN or infinite component."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & good, F.lit(False))


def whole(vector: Column, steps: int) -> Column:
    """Components in steps of ``1/steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One vector a row. Components that a vector lacks are 0, those beyond the width are left out."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), flat.dtype)
    inside = np.arange(width) < lengths[:, None]
    taken = np.arange(lengths.max(initial=0)) < lengths[:, None]
    out[inside] = flat[np.nonzero(taken)[1] < width]
    return out
