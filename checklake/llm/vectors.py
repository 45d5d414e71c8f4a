"""Integer-quantized embeddings, whose distances and sums are deterministic under any partitioning."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTIZATION_SCALE = 1024
PARTIAL_SUMS_SCHEMA = "cell int, total decimal(38, 0)"


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    values = vector.cast("array<double>")
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.coalesce(F.forall(values, lambda x: F.abs(x) < float("inf")), F.lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Cast each component x to double and quantize it to floor(scale * x)."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale))


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with `width` columns, skipping null lists."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def max_abs(*matrices: np.ndarray) -> int:
    """Return the largest absolute value across all matrices."""
    return max(max(int(m.max(initial=0)), -int(m.min(initial=0))) for m in matrices)


def smallest_int_dtype(bound: int) -> np.dtype:
    """Return the smallest signed dtype for magnitudes up to `bound`, or `object` beyond 64 bits."""
    return np.min_scalar_type(-bound - 1)


def pack(matrix: np.ndarray) -> bytes:
    """Serialize an integer matrix to compact bytes, which pass through the JVM without conversion."""
    buffer = io.BytesIO()
    np.save(buffer, matrix.astype(np.int64).astype(smallest_int_dtype(max_abs(matrix))))
    return buffer.getvalue()


def unpack(packed: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(packed.as_py()))


def sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows by zero-based group id, without overflow."""
    dtype = np.promote_types(smallest_int_dtype(max_abs(rows) * len(rows)), np.int64)
    order = np.argsort(group_ids, kind="stable")
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    sums = np.zeros((n_groups, rows.shape[1]), object)
    sums[unique_ids] = np.add.reduceat(rows[order].astype(dtype), starts)
    return sums


def to_partial_sums_batch(sums: np.ndarray) -> pa.RecordBatch:
    """Convert a partition's non-zero sums to a record batch with `PARTIAL_SUMS_SCHEMA`."""
    indices = np.flatnonzero(sums)
    totals = pa.array(sums.ravel()[indices].tolist(), pa.decimal128(38, 0))
    return pa.record_batch({"cell": indices.astype(np.int32), "total": totals})


def merge_partial_sums(partial_sums: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Aggregate `to_partial_sums_batch` rows in Spark, so the driver gets only one array of `shape`."""
    merged = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(shape, object)
    sums.ravel()[merged["cell"].to_numpy()] = list(
        map(int, merged["total"].to_pylist())
    )
    return sums


def update_centroids(
    centroids: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return floor(sum / count) for each cluster. An empty cluster keeps its current centroid."""
    counts = counts[..., None]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
