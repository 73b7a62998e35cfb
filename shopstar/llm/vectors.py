"""Vectors as whole numbers, so that sums over any number of rows are exact and do not depend on their order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose `embedding` is neither null nor empty, holds only finite numbers and has the commonest length.

    Of equally common lengths, the longest counts.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    found = vectors.where((F.size("embedding") > 0) & finite)
    length = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("embedding") == (length.length if length else 0))


def whole(scale: int, limit: int, shift: int = 0) -> Column:
    """`embedding` times `scale`, rounded down, plus `shift`; products beyond `limit` in size count as that."""
    return F.transform("embedding", lambda c: F.floor(F.least(F.greatest(c.cast("double") * scale, F.lit(float(-limit))), F.lit(float(limit)))).cast("long") + shift)


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all of one length, as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)
