"""From raw documents to packed training sequences.

Texts of poor quality go, of each group of near copies one document stays, personal data is
masked, sources are mixed to their target weights, and the mix is packed into sequences.
Every stage takes all documents that the stage before it kept and is written to the shared
folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm.common import in_small_batches, stored
from sparkrecon.llm.mixing import mixed_documents
from sparkrecon.llm.neardup import without_near_duplicates
from sparkrecon.llm.packing import packed_sequences
from sparkrecon.llm.pii import mask_personal_data
from sparkrecon.llm.quality import trained_on, with_score
from sparkrecon.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.7 or more."""
    model = trained_on(docs, read_table(spark, sf_dir, "labels"))
    return with_score(docs, model, ["n_chars"]).where("score >= 0.7").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked within three bits."""
    return without_near_duplicates(docs, shingle=3, radius=3)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind; ``n_chars`` follows the new text."""
    in_small_batches(spark)
    masked = docs.withColumn("text", mask_personal_data("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: the ids of every piece of every document, and its place."""
    return packed_sequences(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_identifiers),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
