"""SimHash fingerprints of whole documents, in built-in functions only.

The hash of every term votes on each bit of the fingerprint, once per occurrence, so
frequent terms weigh more. A bit is set when more than half of the votes say so. Similar
texts share most terms and so most bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.llm.common import let, numbered, words
from sparkrecon.sources.tables import read_table

#: Votes are counted for eight bits at a time in the bytes of a long; after this many
#: terms a byte could overflow, and the counts move on to 32-bit fields.
_BLOCK = 127
_BYTES = 0x0101010101010101
_WIDE = 0x000000FF000000FF


def _counters(names: list[str]) -> Column:
    return F.struct(*[F.lit(0).cast("long").alias(n) for n in names])


def majority_bits(hashes: Column) -> Column:
    """The 64 bits, as a long, that are set in more than half of an array of longs (empty: 0)."""
    narrow = [f"b{i}" for i in range(8)]
    wide = [f"w{i}_{j}" for i in range(8) for j in range(4)]

    def fold(all_hashes: Column) -> Column:
        def block(start: Column) -> Column:
            return F.aggregate(
                F.slice(all_hashes, start, F.lit(_BLOCK)),
                _counters(narrow),
                lambda acc, h: F.struct(
                    *[
                        (acc[n] + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_BYTES))).alias(n)
                        for i, n in enumerate(narrow)
                    ]
                ),
            )

        def add(acc: Column, b: Column) -> Column:
            return F.struct(
                *[
                    (acc[f"w{i}_{j}"] + F.shiftrightunsigned(b[f"b{i}"], 8 * j).bitwiseAND(F.lit(_WIDE))).alias(
                        f"w{i}_{j}"
                    )
                    for i in range(8)
                    for j in range(4)
                ]
            )

        def decide(acc: Column) -> Column:
            bits = F.lit(0).cast("long")
            for i in range(8):
                for j in range(4):
                    counts = acc[f"w{i}_{j}"]
                    low, high = counts.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(counts, 32)
                    for count, bit in ((low, i + 8 * j), (high, i + 8 * j + 32)):
                        value = (1 << bit) - (1 << 64 if bit == 63 else 0)
                        won = F.when(count * 2 > F.size(all_hashes), F.lit(value).cast("long")).otherwise(
                            F.lit(0).cast("long")
                        )
                        bits = bits.bitwiseOR(won)
            return bits

        starts = F.sequence(F.lit(1), F.greatest(F.size(all_hashes), F.lit(1)), F.lit(_BLOCK))
        return F.aggregate(F.transform(starts, block), _counters(wide), add, decide)

    return let(hashes, fold)


def hex16(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def fingerprint(text: Column) -> Column:
    """A 128-bit SimHash of the text's word pairs, as an array of two longs.

    NULL counts as the empty text, whose fingerprint is zero. A single word is a term of
    its own. Equal texts have equal fingerprints.
    """

    def both(hashed: Column) -> Column:
        following = F.slice(hashed, F.lit(2), F.greatest(F.size(hashed), F.lit(1)))
        return F.array(
            *[majority_bits(F.zip_with(hashed, following, lambda a, b: F.xxhash64(a, b, F.lit(k)))) for k in (1, 2)]
        )

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), both)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    differing = sum(F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in (0, 1))
    return 1 - differing / F.lit(128.0)


def find_within(queries: DataFrame, corpus: DataFrame, radius: int = 3) -> DataFrame:
    """All (``query``, ``match``) pairs of fingerprints that differ in ``radius`` bits or fewer.

    Both tables have a column ``fingerprint``; each value counts once. The 128 bits are cut
    into ``radius + 1`` blocks: two fingerprints within the radius agree on one block at
    least. Every table of the permuted set is keyed by one block, so a query meets only
    fingerprints that share a whole block with it, and a pair is kept from the first
    such block alone.
    """
    blocks = radius + 1
    edges = [128 * k // blocks for k in range(blocks + 1)]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        bits = F.concat(*[F.lpad(F.bin(F.get("fingerprint", F.lit(k))), 64, "0") for k in (0, 1)])
        parts = [F.substring(bits, a + 1, b - a) for a, b in zip(edges, edges[1:], strict=False)]
        values = df.select("fingerprint").where("fingerprint is not null").distinct()
        return values.select(F.col("fingerprint").alias(name), F.array(*parts).alias(f"{name}_blocks")).select(
            "*", F.posexplode(f"{name}_blocks").alias("block", "key")
        )

    pairs = keyed(queries, "query").join(keyed(corpus, "match"), ["block", "key"])
    same = F.zip_with("query_blocks", "match_blocks", lambda a, b: a == b)
    near = (1 - likeness(F.col("query"), F.col("match"))) * 128 <= radius
    return pairs.where(near & (F.array_position(same, True) == F.col("block") + 1)).select("query", "match")


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by as much of the start of ``following``.

    The half is ``floor(n / 2)`` code points; a shorter following text is taken whole.
    """
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_start`` and ``next_fingerprint``: of the text after each one.

    ``docs`` has ``doc_id``, ``text`` (no NULL) and ``fingerprint``. Next is the next
    higher id, after the last the first; texts with one id follow each other by a hash,
    and rows alike in both share their next text. ``next_start`` has as many code points
    as half of the document's own text. Only keys and lengths are sorted: a text moves
    once by its own key, and its start moves on to the document before it.
    """
    marked = docs.withColumn("mark", F.xxhash64("text"))
    keys = marked.groupBy("doc_id", "mark").agg(F.max(F.floor(F.char_length("text") / 2)).cast("int").alias("half"))
    ranked = numbered(keys, ["doc_id", "mark"], "neighbours")
    before = ranked.select(
        F.col("doc_id").alias("to_id"),
        F.col("mark").alias("to_mark"),
        F.col("half").alias("to_half"),
        F.pmod(F.col("index") + 1, F.lit(max(ranked.count(), 1))).alias("index"),
    )
    follows = ranked.join(before, "index").select(
        F.col("doc_id").alias("from_id"), F.col("mark").alias("from_mark"), "to_id", "to_mark", "to_half"
    )
    starts = (
        marked.join(follows, F.col("doc_id").eqNullSafe(F.col("from_id")) & (F.col("mark") == F.col("from_mark")))
        .select(
            "to_id",
            "to_mark",
            F.substring("text", F.lit(1), F.col("to_half")).alias("next_start"),
            F.col("fingerprint").alias("next_fingerprint"),
        )
        .dropDuplicates(["to_id", "to_mark"])
    )
    return marked.join(starts, F.col("doc_id").eqNullSafe(F.col("to_id")) & (F.col("mark") == F.col("to_mark"))).drop(
        "mark", "to_id", "to_mark"
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of the text half replaced by the next document's.

    Shows how far the fingerprint follows an edit: ``near_edited`` compares a text with its
    edited form, ``near_next`` with an unrelated neighbour.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))))
    edited = pairs.withColumn("edited", edited_text(F.col("text"), F.col("next_start"))).select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "next_fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
    )
    in_hex = lambda c: F.concat(hex16(F.get(c, F.lit(0))), hex16(F.get(c, F.lit(1))))
    return edited.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        in_hex("fingerprint").alias("fingerprint"),
        in_hex("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
