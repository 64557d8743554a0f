"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes by learned rotations. Each block of rows indexes
the codes by substrings: a code within Hamming radius r of a query agrees with
it in one of m substrings up to r // m bits, so probing those buckets finds
every such code. The nearest codes are then ranked by the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import written_once

#: Vectors on which rotations are learned, rotations (each gives one bit per dimension), and bits of a substring.
SAMPLE, ROTATIONS, SUBSTRING = 5_000, 4, 8
#: Nearest codes of a block that are ranked by their vectors, and rows of one block of the table and of the queries.
RERANKED, BLOCK, QUERY_BLOCK = 600, 16_384, 4_096
NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learned_rotations(sample: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Rotations that bring the sample close to the corners of a cube, so that signs keep most of its geometry."""
    out = []
    for seed in range(ROTATIONS):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds if len(sample) else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        out.append(rotation)
    return np.concatenate(out, 1)


def binary_codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations > 0, axis=1)


def within_radius(codes: np.ndarray, index: list[tuple[np.ndarray, np.ndarray]], query: np.ndarray, radius: int) -> np.ndarray:
    """Rows whose code differs from the query's in at most ``radius`` bits, by probing each substring's near buckets."""
    reach = radius // len(index)
    rows = [
        order[borders[bucket] : borders[bucket + 1]]
        for (order, borders), part in zip(index, query)
        for bucket in np.flatnonzero(NEAR[part] <= reach)
    ]
    rows = np.unique(np.concatenate(rows))
    return rows[np.bitwise_count(codes[rows] ^ query).sum(1) <= radius]


def nearest_codes(codes: np.ndarray, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
    """For each query all rows in the smallest searched radius that holds ``wanted`` codes.

    Radii grow while the probed buckets are few. Once they would cover a large
    part of the block, its codes are compared one after another, which finds
    the same rows for less.
    """
    index = []
    for part in codes.T:
        order = np.argsort(part, kind="stable")
        index.append((order, np.searchsorted(part[order], np.arange(257))))
    wide, wide_queries = (np.ascontiguousarray(x).view(np.uint64) if x.shape[1] % 8 == 0 else x for x in (codes, queries))
    for query, wide_query in zip(queries, wide_queries):
        rows = within_radius(codes, index, query, len(index) - 1) if len(codes) > wanted else np.arange(len(codes))
        if len(rows) < min(wanted, len(codes)):
            distance = np.bitwise_count(wide ^ wide_query).sum(1, dtype=np.int64)
            radius = np.searchsorted(np.cumsum(np.bincount(distance)), wanted)
            rows = np.flatnonzero(distance <= radius)
        yield rows


def _search(rotations: np.ndarray, k: int):
    def run(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        table, asked = np.stack(rows["v"]), np.stack(queries["v"])
        ids, out = rows["vec_id"].to_numpy(), []
        # A last coordinate makes all rows equally long, so the largest inner product is the smallest angle.
        lengths = (table**2).sum(1)
        codes = binary_codes(np.column_stack([table, np.sqrt(np.maximum(lengths.max() - lengths, 0))]), rotations)
        asked_codes = binary_codes(np.column_stack([asked, np.zeros(len(asked))]), rotations)
        for query_id, query, near in zip(queries["vec_id"], asked, nearest_codes(codes, asked_codes, RERANKED)):
            near = near[ids[near] != query_id]
            scores = table[near] @ query
            best = np.lexsort((ids[near], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out)

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding``. Of equal vectors only the
    ``k + 1`` smallest ids can be in a result, so the others are set aside
    before the search; ties go to the smaller id. Vectors that are null, zero,
    of another length than most, or hold a null or non-finite component take no
    part. Every block of rows meets every block of queries in a task of its
    own, so neither table has to fit into one place.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

    def usable(df: DataFrame) -> DataFrame:
        return df.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").filter(fine).select("vec_id", numbers.alias("v")).dropDuplicates(["vec_id"])

    rows, asked = written_once(usable(vectors), "vectors"), usable(queries)
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows, asked = rows.filter(F.size("v") == size.n), asked.filter(F.size("v") == size.n)
    sample = np.stack([row.v for row in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("v").collect()])
    lengths = (sample**2).sum(1)
    rotations = learned_rotations(np.column_stack([sample, np.sqrt(lengths.max() - lengths)]))

    copies = Window.partitionBy("same", F.pmod("vec_id", F.lit(64))).orderBy("vec_id")  # split, as copies may be many
    rows = rows.withColumn("same", F.xxhash64("v")).withColumn("nth", F.row_number().over(copies)).filter(F.col("nth") <= k + 1)
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))).filter(F.col("nth") <= k + 1)
    blocks, query_blocks = -(-rows.count() // BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))
    first = F.lit(0).cast("bigint")
    block, query_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
    rows = rows.select("vec_id", "v", block.alias("b"), F.explode(F.sequence(first, F.lit(query_blocks - 1).cast("bigint"))).alias("q"))
    asked = asked.select("vec_id", "v", F.explode(F.sequence(first, F.lit(blocks - 1).cast("bigint"))).alias("b"), query_block.alias("q"))
    found = rows.groupBy("b", "q").cogroup(asked.groupBy("b", "q")).applyInPandas(_search(rotations, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
