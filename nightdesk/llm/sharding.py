"""Put documents into shards of nearly equal bytes without splitting groups of equal texts.

Texts are ordered by a hash and summed up in a fixed number of cells, each an atomic stretch of that order.  The
smallest capacity with which the cells fit into the shards, filled one after another, is found by binary search;
the order is cut where shards of that capacity are full.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.llm.tables import read_table, stored

#: Stretches of the order that are never split; only their sums reach the driver.
CELLS = 1 << 16
#: A cell's rows are numbered in parts of about this many rows, or of a cell's mean number if that is more.
PART_ROWS = 1_024


def cuts_within(capacity: int, ends: list[int]) -> list[int]:
    """Where shards filled up to ``capacity`` begin, after the first: numbers of groups with sums ``ends``."""
    cuts, filled = [], 0
    while (at := bisect_right(ends, filled + capacity)) < len(ends):
        if at == (cuts[-1] if cuts else 0):
            raise ValueError("a group exceeds the capacity")
        cuts.append(at)
        filled = ends[at - 1]
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts of the ordered ``sizes`` into at most ``shards`` stretches whose largest sum is the least possible."""
    ends = list(accumulate(sizes))
    low, high = max(sizes, default=0), ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if len(cuts_within(middle, ends)) < shards:
            high = middle
        else:
            low = middle + 1
    return cuts_within(low, ends)


def place_cells(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """Groups that get a shard each, as they exceed what is left for a shard, and the cuts of the others."""
    alone, rest = [], sum(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        left = shards - len(alone)
        if left < 2 or sizes[k] * left <= rest:
            break
        alone.append(k)
        rest -= sizes[k]
    others = [0 if k in alone else size for k, size in enumerate(sizes)]
    return alone, minimax_cuts(others, shards - len(alone))


def _looked_up(found: dict[int, int], other: Column) -> Column:
    """The value of the cell in ``found``, or ``other``."""
    if not found:
        return other
    pairs = F.create_map(*(F.lit(x) for pair in found.items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, F.col("cell")), other)


def shard(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes and ``overhead``; ``slot`` numbers a shard's rows from 0 without gaps.  Rows
    with equal texts share a shard, null texts that of empty ones; a text that makes up more than one shard's part
    has a larger shard almost for itself.  Repeated rows each get a slot, shards may stay empty where there are few different
    texts, an empty table gives an empty result, and further columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"),
        F.xxhash64(F.col(id_col), F.length(text)).alias("_spread"))
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("cell").collect()
    alone, cuts = place_cells([c["size"] for c in cells], shards)
    # Cells with many rows, such as those of a text with many copies, are numbered in several parts.
    part_rows = max(PART_ROWS, 4 * sum(c["n"] for c in cells) // CELLS)
    parts = _looked_up({c["cell"]: -(-c["n"] // part_rows) for c in cells if c["n"] > part_rows}, F.lit(1))
    dealt = rows.withColumn("part", F.pmod("_spread", parts).cast("int"))
    begins = F.array(*(F.lit(cells[k]["cell"]) for k in cuts)).cast("array<int>")
    own_shard = _looked_up({cells[k]["cell"]: i for i, k in enumerate(alone)},
                           F.size(F.filter(begins, lambda begin: begin <= F.col("cell"))) + len(alone))
    # At most two rows a cell: the slots taken before each part.
    in_order = Window.partitionBy("shard").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(
        dealt.groupBy("cell", "part").agg(F.count("*").alias("n")).withColumn("shard", own_shard)
        .withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0))).select("cell", "part", "shard", "before"),
        "shards")
    place = F.row_number().over(Window.partitionBy("cell", "part").orderBy("_id", "text_crc32", "size")) - 1
    return dealt.withColumn("_place", place).join(before, ["cell", "part"]).select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("_place")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, one of 40 of nearly equal bytes, and its place there."""
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
