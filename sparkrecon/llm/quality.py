"""Quality classifier: a factorisation machine over words and the shape of a text.

Every text becomes a sparse vector: its hashed words, a few statistics of its structure and
its metadata. The model weighs each feature and, through short vectors of factors, each
pair of features. The pairs cost no more than the features, since the sum over all pairs of
``<v_i, v_j> x_i x_j`` is half of ``|sum v_i x_i|^2 - sum |v_i x_i|^2``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm.common import in_small_batches
from sparkrecon.sources.tables import read_table

#: Hashed words take the places from 0 on, statistics and metadata those after them.
WORD_PLACES = 1 << 14
STATISTICS = 12
BLOCK_BYTES = 1 << 18
#: An odd number and its inverse modulo 2**64: prefix sums then give any word's hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS = np.zeros((5, 256), bool)
_IS[0, [9, 10, 11, 12, 13, 32]] = True  # blanks
_IS[1, 65:91] = True  # capitals
_IS[2, 48:58] = True  # digits
_IS[3, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True  # signs
_IS[4, 128:] = True  # bytes of other letters


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of every word in UTF-8 bytes, found block by block to keep long texts small."""
    blank, start, found = _IS[0][data], 0, []
    while start < len(data) or not found:
        end = min(start + BLOCK_BYTES, len(data))
        # A block ends with the word that its last byte belongs to.
        end = end + int(blank[end:].argmax()) if blank[end:].any() else len(data)
        found.append(_block_hashes(data[start:end]))
        start = end
    hashes, lengths = zip(*found, strict=True)
    return np.concatenate(hashes), np.concatenate(lengths)


def _block_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = np.concatenate(([False], ~_IS[0][data], [False]))
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * _powers(_BASE, len(data)), dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return hashes ^ (hashes >> np.uint64(29)), ends - starts


def features(text: str | None, metadata: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; NULL counts as empty."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    cased = np.frombuffer((text or "").encode(), np.uint8)
    hashes, lengths = word_hashes(data)
    distinct, counts = np.unique(hashes, return_counts=True)
    words, total = len(hashes), max(len(cased), 1)
    shares = _IS @ (np.bincount(cased, minlength=256) / total)
    repeats = Counter((text or "").split("\n"))
    shape = [
        1.0,
        *shares,
        np.log1p(words) / 10,
        lengths.mean() / 10 if words else 0,
        len(distinct) / max(words, 1),
        np.square(counts / max(words, 1)).sum(),
        max(repeats.values()) / repeats.total(),
        np.log1p(len(repeats)) / 10,
    ]
    weights = np.log1p(counts)
    weights /= max(np.sqrt(np.square(weights).sum()), 1e-9)
    places = np.concatenate((distinct % WORD_PLACES, WORD_PLACES + np.arange(len(shape) + len(metadata)))).astype(int)
    return places, np.concatenate((weights, shape, metadata)).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, a weight and a row of factors for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, places: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the factor sums, of rows laid end to end."""
        scaled = self.factors[places] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (np.square(sums) - np.add.reduceat(np.square(scaled), starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[places] * values, starts) + pairs, sums

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        return float(_logistic(self.raw(places, values, np.zeros(1, int))[0][0]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int, rank: int = 8, epochs: int = 15
) -> FactorisationMachine:
    """Logistic loss by stochastic gradient steps with one step size per parameter."""
    random = np.random.default_rng(1)
    model = FactorisationMachine(0.0, np.zeros(width), random.normal(0, 0.05, (width, rank)))
    seen_w, seen_v = np.full(width, 1e-3), np.full((width, rank), 1e-3)
    for _ in range(epochs if rows else 0):
        for batch in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            sizes = np.array([len(rows[i][0]) for i in batch])
            places = np.concatenate([rows[i][0] for i in batch])
            values = np.concatenate([rows[i][1] for i in batch])
            starts = np.cumsum(sizes) - sizes
            raw, sums = model.raw(places, values, starts)
            error = (_logistic(raw) - labels[batch]) / len(batch)
            model.bias -= 0.5 * error.sum()
            pull = np.repeat(error, sizes) * values
            touched, at = np.unique(places, return_inverse=True)
            step = np.bincount(at, pull, len(touched)) + 1e-5 * model.weights[touched]
            seen_w[touched] += step**2
            model.weights[touched] -= 0.1 * step / np.sqrt(seen_w[touched])
            slope = pull[:, None] * (np.repeat(sums, sizes, 0) - model.factors[places] * values[:, None])
            step = np.stack([np.bincount(at, s, len(touched)) for s in slope.T], 1) + 1e-5 * model.factors[touched]
            seen_v[touched] += step**2
            model.factors[touched] -= 0.05 * step / np.sqrt(seen_v[touched])
    return model


def _metadata(columns: list[str]) -> Column:
    """Logarithms of numeric columns, NULL as 0, scaled to about one."""
    return F.array(*[F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double")) / 10 for c in columns])


def train(
    docs: DataFrame, labels: DataFrame, label: str, metadata: list[str], sample_rows: int = 8192
) -> FactorisationMachine:
    """Fit the classifier on at most ``sample_rows`` labelled documents, picked by a hash of the id.

    ``labels`` has ``doc_id`` and the column ``label`` (1 or 0; NULL is no label; of repeated
    ids one counts). Without any label every text scores one half.
    """
    in_small_batches(docs.sparkSession)
    picked = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, list(m)) for t, m in zip(batch["text"], batch["metadata"], strict=True)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "places": [p.astype("<i4").tobytes() for p, _ in found],
                    "values": [v.tobytes() for _, v in found],
                }
            )

    # The sample is bounded, so sending it to every task is too.
    rows = (
        docs.select("doc_id", "text", _metadata(metadata).alias("metadata"))
        .join(F.broadcast(picked), "doc_id")
        .mapInPandas(extract, "doc_id long, label double, places binary, values binary")
        .toPandas()
        .sort_values(["doc_id", "places"])
    )
    examples = [
        (np.frombuffer(p, "<i4"), np.frombuffer(v, np.float32)) for p, v in zip(rows["places"], rows["values"], strict=True)
    ]
    return fit(examples, rows["label"].to_numpy(float), WORD_PLACES + STATISTICS + len(metadata))


def with_score(docs: DataFrame, model: FactorisationMachine, metadata: list[str]) -> DataFrame:
    """``row`` (the document with all its columns) and its ``score`` from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, more: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series([known.score(*features(t, list(m))) for t, m in zip(texts, more, strict=True)], dtype=float)

    return docs.select(F.struct("*").alias("row"), score("text", _metadata(metadata)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for testing: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def trained_on(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """The quality model of a corpus, learnt from the labels that are not held out."""
    return train(docs, labels.where(~held_out(F.col("doc_id"))), "quality", ["n_chars"])


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    scored = with_score(docs, trained_on(docs, read_table(spark, data_dir, "labels")), ["n_chars"])
    return scored.select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
