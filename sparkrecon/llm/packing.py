"""Pack tokenized documents into sequences of fixed capacity, by harmonic classes.

A document is cut into full sequences and a rest. The rest is cut again at the largest
length that fits a whole number of times into a sequence: a half, a third, a quarter ...
Pieces of one length form a class whose sequences all hold the same number of pieces.
Workers number their pieces of each class on from the workers before them and so fill
sequences without further exchange. The few pieces left over in each class (a number
that the capacity bounds, however many documents there are) are packed first fit.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkrecon.llm.common import in_small_batches, stored
from sparkrecon.sources.tables import read_table

#: Rests of at most this many tokens are not cut again.
SHORT = 64


#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of so much white space is more than the fast encoder can take.
LONG_BLANK = 10_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, those from 256 on for all other bytes in turn.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids (little-endian unsigned 32-bit) of texts, by a byte-level tokenizer's JSON file.

    ``tiktoken`` merges by rank and is several times as fast. It gives the same ids where the
    file's merges come in the order of their ids; texts with one of the file's special tokens, or
    with very long white space, go to ``tokenizers``, as do all texts if the file is different.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content.get("pre_tokenizer") or {}
        special = [token["content"] for token in content["added_tokens"]]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
        places = [model["vocab"][m] for m in merged]
        by_rank = model.get("type", "BPE") == "BPE" and places == sorted(places) and not content.get("normalizer")
        usual = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        self.fast = None
        if merged and by_rank and usual:
            byte = byte_characters()
            ranks = {bytes(map(byte.get, token)): i for token, i in model["vocab"].items() if token not in special}
            self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.long_blank = re.compile(rf"\s{{{LONG_BLANK}}}")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Loaded once a text needs it: few do, and it takes much memory."""
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        long_blank = len(text) >= LONG_BLANK and self.long_blank.search(text)
        if self.fast is None or long_blank or self.special.search(text):
            # The call for batches is the faster one, as it leaves out the places of tokens.
            return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The tokenizer in a JSON file, loaded once in each Python process."""
    return Encoder(path)


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: each fits a whole number of times, or is short."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest > SHORT:
        pieces.append(capacity // -(-capacity // rest))
        rest -= pieces[-1]
    return pieces + [rest] * (rest > 0)


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 0) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``) as token ids.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, and where the piece stands among those of its length: ``worker`` and
    ``nth``. The id ``end`` closes each document; a NULL or empty text is just that id.
    ``vocabulary`` is the path of a byte-level tokenizer's JSON file that every
    worker can read.
    """

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, worker, seen = load_encoder(vocabulary).encode, TaskContext.get().partitionId(), Counter()
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + last
                at, total = 0, len(ids) // 4
                for length in cut(total, capacity):
                    out.append((doc_id, at, length, ids[4 * at : 4 * (at + length)], total, worker, seen[length]))
                    seen[length] += 1
                    at += length
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "worker", "nth"])

    in_small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        tokenize,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, worker long, nth long",
    )


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenized_pieces``.

    Any further columns stay. Sequences hold at most ``capacity`` tokens without gaps.
    """
    placed = stored(pieces, "pieces")
    classes = placed.groupBy("length", "worker").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    fits = F.floor(F.lit(capacity) / F.col("length"))
    ahead = classes.select(
        "length", "worker", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")
    )
    # One row per length, and the capacity bounds their number.
    full = classes.groupBy("length").agg(F.sum("n").alias("n")).withColumn("full", F.floor(F.col("n") / fits))
    before = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    firsts = full.select("length", "full", F.coalesce(F.sum("full").over(before), F.lit(0)).alias("first"))
    # A row for each length and worker: sent to all tasks, so the pieces stay where they are.
    counted = placed.join(F.broadcast(ahead.join(firsts, "length")), ["length", "worker"]).withColumn(
        "nth", F.col("nth") + F.col("ahead")
    )
    bins = F.floor(F.col("nth") / fits)
    columns = [c for c in pieces.columns if c not in ("worker", "nth")]
    whole = counted.where(bins < F.col("full")).select(
        *columns,
        (F.col("first") + bins).cast("long").alias("sequence_id"),
        (F.col("nth") % fits * F.col("length")).cast("long").alias("offset"),
    )

    def first_fit(left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["length", "nth"], ascending=[False, True])
        used: list[int] = []
        places = []
        for length in left["length"]:
            at = next((i for i, u in enumerate(used) if u + length <= capacity), len(used))
            used += [0] * (at == len(used))
            places.append((at, used[at]))
            used[at] += length
        # Numbers below zero: those from zero on belong to the classes.
        return left[columns].assign(sequence_id=[-1 - p[0] for p in places], offset=[p[1] for p in places])

    left = counted.where(bins >= F.col("full")).select(*columns, "nth")
    schema = whole.schema
    return whole.union(left.groupBy().applyInPandas(first_fit, schema))


def default_vocabulary() -> str:
    """The path of ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The token ids of each piece of ``docs`` and its place in sequences of 1024 tokens.

    The pieces of one ``sequence_id``, by ``offset``, are a training sequence.
    """
    return pack(tokenized_pieces(docs, vocabulary or default_vocabulary()))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A packing plan for all documents: the place of each piece, with a checksum of its ids."""
    pieces = tokenized_pieces(read_table(spark, data_dir, "documents"), default_vocabulary())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
