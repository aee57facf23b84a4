"""Tables of vectors: which rows take part, and how tasks see them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(vectors: DataFrame, steps: int, offset: int = 0, limit: int = 2**47) -> DataFrame:
    """`vec_id` and `vector`: every entry as a whole number, floor(`steps` * entry) + `offset`.

    Left out: NULL and empty vectors, those that hold a NULL or a value that is
    not finite or reaches `limit` steps, and vectors of another length than most
    (of equally common lengths, the smallest counts). Zero vectors stay.
    """
    entries = F.col("embedding").cast("array<double>")
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("entries")).where(
        F.expr(f"size(entries) > 0 AND forall(entries, x -> coalesce(abs(x) * {steps} < {limit} AND NOT isnan(x), false))")
    )
    common = clean.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), "size").first()
    numbers = F.transform("entries", lambda x: F.floor(x * steps).cast("long") + F.lit(offset))
    return clean.where(F.size("entries") == (common["size"] if common else 0)).select("vec_id", numbers.alias("vector"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists without NULLs as a matrix, one row each."""
    return column.flatten().to_numpy().reshape(len(column), -1)
