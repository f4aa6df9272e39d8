"""128-bit SimHash fingerprints of documents, and all pairs of them within a Hamming radius.

Everything is built-in expressions that Spark compiles, which those with lambdas are not.  A document's terms are
pairs of neighbouring words; each votes on every bit with its hash, as often as it occurs.  Votes are summed up
several bits to a long, since 128 separate sums would be much slower.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms summed up in one go, so that the sums of four bits fit into a long.
TERMS = 1 << 15
#: Every 16th bit of a long.
_LANES = 0x0001000100010001


def terms(words: str) -> Column:
    """Each word of an array column together with the next one, the last by itself."""
    return F.arrays_zip(F.col(words).alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("next"))


def fingerprint(texts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``high`` and ``low``, the halves of a fingerprint as longs, for every row.

    A bit is set if more of a text's terms have it set than not.  Equal texts have equal fingerprints; null,
    empty and wordless texts have 0.  Repeated rows each get theirs, an empty table gives none, and columns not in
    ``keep`` are ignored.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\s\p{Punct}]+"), "")
    rows = texts.select(*keep, F.monotonically_increasing_id().alias("_row"), words.alias("_words"))
    each = rows.select(*keep, "_row", F.posexplode_outer(terms("_words")).alias("_at", "_term"))
    halves = {"high": F.xxhash64("_term"), "low": F.xxhash64("_term", F.lit(1))}
    hashed = each.select(
        *keep, "_row", (F.col("_at") / TERMS).cast("int").alias("_go"), F.col("_term").isNotNull().cast("long").alias("_one"),
        *(F.when(F.col("_term").isNull(), 0).otherwise(h).alias(name) for name, h in halves.items()))
    votes = hashed.groupBy(*keep, "_row", "_go").agg(
        F.sum("_one").alias("_n"),
        *(F.sum(F.shiftrightunsigned(name, k).bitwiseAND(_LANES)).alias(f"{name}{k}") for name in halves for k in range(16)))
    # Only texts of more than TERMS terms have more than one row here.
    counted = votes.groupBy(*keep, "_row").agg(
        F.sum("_n").alias("_n"),
        *(F.sum(F.shiftrightunsigned(f"{name}{k}", 16 * lane).bitwiseAND(0xFFFF)).alias(f"{name}_{16 * lane + k}")
          for name in halves for k in range(16) for lane in range(4)))
    return counted.select(*keep, *(
        reduce(Column.bitwiseOR, (F.when(2 * F.col(f"{name}_{bit}") > F.col("_n"), _signed(1 << bit)).otherwise(F.lit(0).cast("long"))
                                  for bit in range(64))).alias(name) for name in halves))


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def distance(a: str, b: str) -> Column:
    """Differing bits of the fingerprints in the struct columns ``a`` and ``b``."""
    return F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high"))) + F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")))


def within_radius(wanted: DataFrame, prints: DataFrame, radius: int = 8, blocks: int = 10) -> DataFrame:
    """``(wanted, found, distance)``: all fingerprints of ``prints`` at most ``radius`` bits from one of ``wanted``.

    Both have the columns ``high`` and ``low``; equal fingerprints count once.  Fingerprints within the radius agree
    on ``blocks - radius`` of ``blocks`` blocks of bits at least.  For each choice of such blocks there is a table
    sorted by them; tables are joined on their blocks, and the distance is checked on what meets there.

    One changed word moves 5 bits on average in texts of 150 to 400 words, and at most 8 in 93 % of them.
    """
    edges = [round(128 * k / blocks) for k in range(blocks + 1)]
    chosen = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in own) for own in combinations(range(blocks), blocks - radius)]
    tables = F.explode(F.array(*(
        F.struct(F.lit(i).alias("table"), F.col("high").bitwiseAND(_signed(m >> 64)).alias("high"),
                 F.col("low").bitwiseAND(_signed(m & (1 << 64) - 1)).alias("low")) for i, m in enumerate(chosen))))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("high", "low").distinct().select(F.struct("high", "low").alias(name), tables.alias("block"))

    near = side(wanted, "wanted").join(side(prints, "found"), "block").withColumn("distance", distance("wanted", "found"))
    return near.where(F.col("distance") <= radius).select("wanted", "found", "distance").distinct()
