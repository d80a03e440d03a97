"""One-to-one pairing of rows that are alike, the most alike first."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrecon.functions.names import column
from sparkrecon.functions.values import is_missing

#: Possible partners of a row, on average, from which a group of rows is divided further.
PARTNERS = 100


def _real(df: DataFrame, rule: Sequence[str], side: str = "") -> Column:
    """Whether all columns of ``rule`` hold real values."""
    return reduce(and_, [~is_missing(F.col(f"{side}`{c}`"), df.schema[c].dataType) for c in rule])


def candidate_links(
    source: DataFrame, target: DataFrame, columns: Sequence[str], rules: Sequence[Sequence[str]], least: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Pairs of rows that fulfil a rule and have at least ``least`` equal columns.

    Both sides have ``row`` (a unique number), ``left`` (how often the row may be paired) and
    the text ``columns``. A rule names columns that must be equal and hold real values; NULL
    equals NULL in all others. Returns distinct ``s``, ``t``, ``s_left``, ``t_left``, ``equal``,
    ``changes`` (name, source and target value of each unequal column), and the columns of
    ``keep`` from both sides, with ``source_`` and ``target_`` before their names.

    Rows first meet as short hashes of their values, which are equal wherever the values are.
    Only pairs with enough equal hashes fetch their values, and these decide.

    A value that very many rows share doesn't bring all of them together: at most ``u`` columns
    of a pair are unequal, so of ``u + 1`` sets of columns at least one is equal throughout.
    Large groups are divided by each of these sets in turn, which loses no pair.
    """
    unequal = len(columns) - least
    hashes = [F.xxhash64(column(c)).bitwiseAND(0x7FFF).cast("smallint").alias(c) for c in columns]
    sides = []
    for df in (source, target):
        keys = [
            F.when(_real(df, rule), F.struct(F.lit(n).alias("rule"), F.xxhash64(F.lit(n), *map(column, rule)).alias("key")))
            for n, rule in enumerate(rules)
        ]
        sides.append(df.select("row", *hashes, F.inline(F.array_compact(F.array(*keys)))))

    tagged = [df.select("key", F.lit(s).alias("ns"), F.lit(1 - s).alias("nt")) for df, s in zip(sides, (1, 0), strict=True)]
    sizes = tagged[0].unionByName(tagged[1]).groupBy("key").agg(F.sum("ns").alias("ns"), F.sum("nt").alias("nt"))
    large = sizes.where(F.col("ns") * F.col("nt") > PARTNERS * (F.col("ns") + F.col("nt"))).select("key", F.lit(True).alias("large"))
    # A large group has over 4 * PARTNERS rows, so few keys are sent to all tasks and the rows stay where they are.
    large = F.broadcast(large)
    keys = F.array("key")
    for n, rule in enumerate(rules):
        others = [c for c in columns if c not in rule]
        if len(others) > unequal:
            finer = [F.xxhash64("key", F.lit(i), *map(column, others[i :: unequal + 1])) for i in range(unequal + 1)]
            keys = F.when(F.col("large") & (F.col("rule") == n), F.array(*finer)).otherwise(keys)
    s, t = (df.join(large, "key", "left").select("row", *columns, F.explode(keys).alias("key")).alias(a) for df, a in zip(sides, "st", strict=True))
    alike = sum(((F.col(f"s.`{c}`") == F.col(f"t.`{c}`")).cast("int") for c in columns), F.lit(0))
    met = s.join(t, (F.col("s.key") == F.col("t.key")) & (alike >= least)).select(F.col("s.row").alias("s"), F.col("t.row").alias("t")).distinct()

    cells = [F.struct(F.lit(c).alias("name"), F.col(f"a.`{c}`").alias("source"), F.col(f"b.`{c}`").alias("target")) for c in columns]
    fulfilled = [reduce(and_, [F.col(f"a.`{c}`") == F.col(f"b.`{c}`") for c in rule], _real(source, rule, "a.")) for rule in rules]
    pairs = (
        met.join(source.alias("a"), F.col("s") == F.col("a.row"))
        .join(target.alias("b"), F.col("t") == F.col("b.row"))
        .where(reduce(or_, fulfilled))
        .select(
            "s",
            "t",
            F.col("a.left").alias("s_left"),
            F.col("b.left").alias("t_left"),
            F.filter(F.array(*cells), lambda x: ~x["source"].eqNullSafe(x["target"])).alias("changes"),
            *[F.col(f"{a}.`{c}`").alias(f"{side}_{c}") for c in keep for a, side in (("a", "source"), ("b", "target"))],
        )
    )
    return pairs.withColumn("equal", F.lit(len(columns)) - F.size("changes")).where(F.col("equal") >= least)


def best_first(links: DataFrame) -> DataFrame:
    """Form the pair with the most equal columns, then the best among the rows left, and so on.

    Ties go to the smaller ``s``, then the smaller ``t``. Returns ``s``, ``t``, ``equal`` and
    ``pairs``, the number of times both were paired. A pair that is the best for both of its
    rows comes first whatever happens elsewhere, so each pass forms all such pairs at once;
    there are as many passes as rows that wait for each other in a chain.
    """
    by_s, by_t = Window.partitionBy("s"), Window.partitionBy("t")
    first = lambda side, other: F.row_number().over(side.orderBy(F.desc("equal"), other)) == 1
    links, formed = links.select("s", "t", "s_left", "t_left", "equal").checkpoint(), None
    while formed is None or not links.isEmpty():
        pairs = F.when(F.col("s_first") & F.col("t_first"), F.least("s_left", "t_left")).otherwise(0)
        done = (
            links.withColumn("s_first", first(by_s, "t"))
            .withColumn("t_first", first(by_t, "s"))
            .withColumn("pairs", pairs)
            .withColumn("t_left", F.col("t_left") - F.max("pairs").over(by_t))
            .withColumn("s_left", F.col("s_left") - F.max("pairs").over(by_s))
            .drop("s_first", "t_first")
            .checkpoint()
        )
        now = done.where("pairs > 0").select("s", "t", "equal", "pairs")
        formed = now if formed is None else formed.unionByName(now)
        links = done.where("s_left > 0 AND t_left > 0").drop("pairs")
    return formed
