"""Exact top-k inner product search, using one pivot table per block of vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from shelfmark.llm.arrays import lengths_to_row_indices, concat_ranges
from shelfmark.llm.pivot_table import PivotTable
from shelfmark.operators.ordering import top_k
from shelfmark.scratch import materialize_measured

# Target number of components per block, for both vectors and queries.
BLOCK_COMPONENTS = 1 << 18

# Squared norms below this limit guarantee that inner products fit in int64.
_MAX_SQUARED_NORM = 9e18


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each vector component to ``floor(scale * x)``.

    Returns null if the vector is null, a component is null or non-finite, or the norm is large
    enough that inner products could overflow int64.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    num_pivots: int = 32,
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top k ``vectors`` (``vec_id``, ``vector``) for each of the ``queries`` (``query_id``, ``vector``).

    Vectors are integer arrays as produced by `quantize`; shorter ones are zero-padded. The output
    columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the inner product). Ties
    are broken by ascending ``vec_id``. If there are fewer than k candidates, all are returned.

    Rows with a null ID or vector are dropped, duplicates are removed, and queries with the same ID
    share one ranking. Other columns are ignored. The result is empty if either input is empty.

    Both inputs are hash-partitioned into blocks, and each query block is searched against every vector block.
    """
    if k < 1 or num_pivots < 1:
        raise ValueError("At least one result and one pivot are needed.")
    queries, num_query_blocks = _assign_blocks(
        queries, "query_id", "query_block", block_components
    )
    vectors, num_vector_blocks = _assign_blocks(
        vectors, "vec_id", "vector_block", block_components
    )

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        ids = tile["id"].to_numpy()
        matrix = _matrix(tile["vector"])
        is_query = tile["is_query"].to_numpy()
        if is_query.all() or not is_query.any():
            return
        pivot_table = PivotTable(ids[~is_query], matrix[~is_query], num_pivots)
        query_ids = ids[is_query]
        results = (
            pivot_table.search(query, k, query_id if skip_own_id else None)
            for query_id, query in zip(query_ids, matrix[is_query], strict=True)
        )
        vec_ids, scores = zip(*results, strict=True)
        columns = [
            np.repeat(query_ids, [len(hits) for hits in vec_ids]),
            np.concatenate(vec_ids),
            np.concatenate(scores),
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    tiled_queries = queries.withColumns(
        {"vector_block": _explode_block_ids(num_vector_blocks), "is_query": lit(True)}
    )
    tiled_vectors = vectors.withColumns(
        {"query_block": _explode_block_ids(num_query_blocks), "is_query": lit(False)}
    )
    # Tiles are cheap to shuffle but slow to search, so set the partition count explicitly rather than by data size.
    num_partitions = min(
        num_query_blocks * num_vector_blocks,
        64 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    tiles = tiled_queries.unionByName(tiled_vectors).repartition(
        num_partitions, "query_block", "vector_block"
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    candidates = tiles.groupBy("query_block", "vector_block").applyInArrow(
        search_tile, schema
    )
    return top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _assign_blocks(
    df: DataFrame, id_column: str, block_column: str, block_components: int
) -> tuple[DataFrame, int]:
    typed = df.select(
        col(id_column).cast("bigint").alias("id"), col("vector").cast("array<bigint>")
    )
    materialized, metrics = materialize_measured(
        typed.dropna().distinct(), components=F.sum(size("vector") + 1)
    )
    num_blocks = max(math.ceil(metrics["components"] / block_components), 1)
    return (
        materialized.withColumn(
            block_column, pmod(xxhash64("id", "vector"), num_blocks)
        ),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1).cast("bigint")))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        lists.flatten().fill_null(0).to_numpy()
    )
    return matrix
