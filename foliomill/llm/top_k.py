"""Exact top-k search by integer inner product.

Queries and candidates are packed into matrices of bounded size. Each tile (one query block paired with one candidate
shard) runs a matrix multiplication followed by a local top-k selection, and the results are merged by tree reduction.
Nothing is collected or broadcast, so both sides can be of any size.
"""

from __future__ import annotations

import io
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from foliomill.llm import arrays
from foliomill.llm.runtime import apply_cogrouped, prepare_workers

_COMPONENTS_PER_PARTITION = 1 << 22
_MAX_PARTITION_ROWS = 1 << 16
# Sized so that each score matrix stays in the CPU cache during top-k selection.
_PRODUCT_ROWS, _PRODUCT_COLUMNS = 128, 2048
_INT64_LIMITS = np.iinfo(np.int64)
_TOP_K_SCHEMA = "query_id long, variant long, shard long, best array<struct<loss: long, vec_id: long>>"


def quantise(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """Quantise each component ``x`` of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Components are clamped to
    the int64 range.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    vector = transform(embedding, lambda x: floor(x * float(scale)))
    return valid_vectors.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = _MAX_PARTITION_ROWS,
    shard_rows: int = _MAX_PARTITION_ROWS,
    fan_in: int = 64,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantise`. Ties are broken by ascending ``vec_id``, and
    candidates with the query's own id are excluded. Duplicate query rows are deduplicated, while duplicate candidates
    each count. Different vectors with the same id are separate queries. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range. The result is empty if either input is empty.

    Blocks and shards get fewer rows than requested if a matrix would otherwise exceed four million components.
    Shards are also made smaller if there would be fewer tiles than cores.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    prepare_workers(queries.sparkSession)
    num_blocks = _get_partition_count(queries, block_rows)
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _get_partition_count(candidates, shard_rows), math.ceil(num_cores / num_blocks)
    )
    query_blocks = _pack_partitions(queries, num_blocks, 1).select(
        col("part").alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
        "packed",
    )
    candidate_shards = _pack_partitions(candidates, num_shards, k).select(
        _explode_partition_ids(num_blocks).alias("block"),
        col("part").alias("shard"),
        "packed",
    )
    top_k_lists = apply_cogrouped(
        query_blocks,
        candidate_shards,
        ["block", "shard"],
        partial(_search_tile, k=k),
        _TOP_K_SCHEMA,
    )

    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        merge_groups = top_k_lists.groupBy(
            "query_id", "variant", (col("shard") % num_shards).alias("shard")
        )
        top_k_lists = merge_groups.agg(
            F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        )
    ranked = top_k_lists.select("query_id", posexplode("best").alias("place", "hit"))
    score = bitwise_not("hit.loss").alias("score")
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.vec_id", score
    )


def _get_partition_count(vectors: DataFrame, max_rows: int) -> int:
    num_rows, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(
        1,
        math.ceil(num_rows / max_rows),
        math.ceil(num_rows * (max_dim or 0) / _COMPONENTS_PER_PARTITION),
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _pack_partitions(
    vectors: DataFrame, num_partitions: int, max_copies: int
) -> DataFrame:
    """Pack vectors into one row per ``part``, capping duplicates at ``max_copies``, the most a result can contain."""
    distinct_vectors = vectors.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(max_copies)).alias("copies")
    )
    partition_id = pmod(xxhash64("vec_id", "vector"), lit(num_partitions))
    partitioned = distinct_vectors.withColumns(
        {"part": partition_id, "variant": xxhash64("vector")}
    )
    return partitioned.groupBy("part").applyInArrow(
        _serialise_partition, "part long, packed binary"
    )


def _serialise_partition(rows: pa.Table) -> pa.Table:
    """Serialise ids, variants and the matrix into one value, sorted by id. The matrix uses the smallest dtype that fits."""
    rows = rows.sort_by("vec_id")
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    values = pc.list_flatten(rows["vector"]).to_numpy()
    min_dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    matrix = np.zeros((len(rows), lengths.max()), min_dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    row_idx = arrays.segment_ids(rows["copies"].to_numpy())
    buffer = io.BytesIO()
    for array in (rows["vec_id"].to_numpy(), rows["variant"].to_numpy(), matrix):
        np.save(buffer, array[row_idx])
    return pa.table({"part": rows["part"][:1], "packed": [buffer.getvalue()]})


def _deserialise_partition(
    partition: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    buffer = io.BytesIO(partition["packed"][0].as_py())
    return np.load(buffer), np.load(buffer), np.load(buffer)


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that computes their row inner products exactly.

    Every partial sum is bounded by the product of the two row norms. Integers are exact up to 2**24 in float32 and
    2**53 in float64; one bit is reserved for rounding error in the norms. Larger sums fall back to Python integers.
    """
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]]
    upper_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() for matrix in (left, right)
    )
    exact_dtype = (
        np.float32
        if upper_bound < 2**23
        else np.float64 if upper_bound < 2**52 else object
    )
    return left.astype(exact_dtype), right.astype(exact_dtype)


def _compute_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
) -> np.ndarray:
    """Compute inner products, masking self-matches with ``-inf``. ``vec_ids`` must be sorted in ascending order."""
    scores = queries @ candidates.T
    scores = (
        scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        if scores.dtype == object
        else scores
    )
    self_match_starts = np.searchsorted(vec_ids, query_ids)
    self_match_counts = np.searchsorted(vec_ids, query_ids, "right") - self_match_starts
    scores[
        arrays.segment_ids(self_match_counts),
        arrays.concat_ranges(self_match_starts, self_match_counts),
    ] = -np.inf
    return scores


def _pop_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores in descending order, with their ids. Ties go to the lowest column index.

    The selected entries of ``scores`` are overwritten in place with ``-inf``.
    """
    rows = np.arange(len(scores))
    ids = np.broadcast_to(ids, scores.shape)
    top_scores = np.empty_like(scores[:, :k])
    top_ids = np.empty_like(ids[:, :k])
    for rank in range(top_scores.shape[1]):
        columns = scores.argmax(axis=1)
        top_scores[:, rank], top_ids[:, rank] = (
            scores[rows, columns],
            ids[rows, columns],
        )
        scores[rows, columns] = -np.inf
    return top_scores, top_ids


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top-k list for one tile. ``loss`` is the score's bitwise complement, so the best sorts first."""
    if not (len(block) and len(shard)):
        return pa.table({})
    (query_ids, variants, queries), (vec_ids, _, candidates) = _deserialise_partition(
        block
    ), _deserialise_partition(shard)
    queries, candidates = _cast_for_exact_matmul(queries, candidates)

    def search_batch(rows: slice) -> tuple[np.ndarray, np.ndarray]:
        candidate_slices = _batch_slices(len(vec_ids), _PRODUCT_COLUMNS)
        local_top_k = [
            _pop_top_k(
                _compute_scores(
                    queries[rows], candidates[cols], query_ids[rows], vec_ids[cols]
                ),
                vec_ids[cols],
                k,
            )
            for cols in candidate_slices
        ]
        return _pop_top_k(*map(np.hstack, zip(*local_top_k, strict=True)), k)

    scores, top_ids = map(
        np.vstack,
        zip(
            *map(search_batch, _batch_slices(len(query_ids), _PRODUCT_ROWS)),
            strict=True,
        ),
    )
    is_valid = scores > -np.inf
    entries = pa.StructArray.from_arrays(
        [~scores[is_valid].astype(np.int64), top_ids[is_valid]], ["loss", "vec_id"]
    )
    top_k_lists = pa.ListArray.from_arrays(
        arrays.segment_offsets(is_valid.sum(axis=1)), entries
    )
    shard_ids = pa.repeat(shard["shard"][0], len(query_ids))
    return pa.table(
        {
            "query_id": query_ids,
            "variant": variants,
            "shard": shard_ids,
            "best": top_k_lists,
        }
    )
