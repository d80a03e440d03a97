"""Exact top-k search by inner product, with branch and bound over dimensions.

Candidates lie in columns: all their first dimensions, then all their second ones. Scores
grow block by block of dimensions. What the rest of a candidate can still add or take away
is at most the product of both remainders' lengths, so candidates whose best case falls
below the k-th best worst case are dropped, and the survivors are moved together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecon.sources.tables import read_table

#: Rows of one task: so many queries meet so many candidates.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 16384
#: Dimensions that are added up between two rounds of pruning.
BLOCK = 16


def best(query: np.ndarray, columns: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all candidates that may be among the ``k`` best.

    ``columns`` holds candidates dimension by dimension; ``lengths[b]`` is each candidate's
    length from block ``b`` on. Includes every tie with the k-th score.
    """
    alive = np.arange(columns.shape[1])
    scores = np.zeros(len(alive))
    blocks = range(0, len(query), BLOCK)
    for b, at in enumerate(blocks):
        part = columns[at : at + BLOCK]
        scores += query[at : at + BLOCK] @ (part if len(alive) == part.shape[1] else part[:, alive])
        rest = np.sqrt((query[at + BLOCK :] ** 2).sum()) * lengths[b + 1][alive] * (1 + 1e-9)
        if len(alive) > k:
            floor = np.partition(scores - rest, len(alive) - k)[len(alive) - k]
            keep = scores + rest >= floor
            # Moving survivors together pays once a good part has gone.
            if b + 1 == len(blocks) or keep.mean() < 0.7:
                alive, scores = alive[keep], scores[keep]
    return alive, scores


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((width, len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``vector``, an array of doubles with whole values, whose
    products must stay below 2**53 in sum to be exact. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and candidates with the query's own
    id are left out. A shorter vector counts as padded with zeros; rows with NULL as id or
    vector take no part; a query id that repeats is searched once.

    Blocks of queries meet blocks of candidates, each pair in a task of its own, and every
    task hands on ``k`` rows per query.
    """
    queries = queries.dropna().dropDuplicates(["vec_id"])
    candidates = candidates.dropna()
    across = max(1, -(-queries.count() // QUERY_ROWS))
    down = max(1, -(-candidates.count() // CANDIDATE_ROWS))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", block(across)).withColumn("c", each(down)).groupBy("q", "c")
    right = candidates.withColumn("c", block(down)).withColumn("q", each(across)).groupBy("q", "c")

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(mine) and len(theirs):
            width = max(mine["vector"].map(len).max(), theirs["vector"].map(len).max(), 1)
            columns, ids = _matrix(theirs["vector"], width), theirs["vec_id"].to_numpy()
            lengths = [np.sqrt((columns[at:] ** 2).sum(0)) for at in range(0, width + BLOCK, BLOCK)]
            asked = _matrix(mine["vector"], width)
            for i, own in enumerate(mine["vec_id"]):
                # One more than asked for, as the query itself may be among them.
                same = int((ids == own).sum())
                at, scores = best(asked[:, i], columns, lengths, k + same)
                other = ids[at] != own
                at, scores = at[other], scores[other]
                order = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[at[order]], "score": scores[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    partial = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def scaled(vector: Column, factor: int = 64) -> Column:
    """``floor(factor * x)`` of each component; NULL if the vector holds NULL, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))
    return F.when(finite, whole)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, against all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
