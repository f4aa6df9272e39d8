"""Keep one of all lines that are alike: MinHash over character shingles.

Lines that share a band of signature values are candidates.  Within each band's group their shingles are
compared exactly, and union-find over all that are alike enough gives components, of which the first line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightdesk.llm.components import components_within_groups
from nightdesk.llm.tables import read_table, stored

#: Characters in a shingle; a shorter line is one shingle.
SHINGLE = 8
#: Pairs with a Jaccard similarity of 0.8 share a band of 3 values, of 9, with a chance of 99.8 %.
BANDS, ROWS = 9, 3
SIMILARITY = 0.8
#: Different lines that a task remembers, to pass each on once.
REMEMBERED = 1 << 20
#: Lines, and characters, compared in one place; larger groups are split into parts that meet in several places.
TOGETHER = 1 << 11
CHARACTERS = 1 << 21
_FACTORS = np.random.default_rng(7).integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(8).integers(1 << 32, size=BANDS * ROWS, dtype=np.uint32)


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all lines' character shingles in a row, and where each line's begin."""
    padded = [line + " " * (SHINGLE - len(line)) for line in lines]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4")
    size = np.array([len(p) for p in padded])
    h = np.zeros(len(chars) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        h = h * np.uint64(0x100000001B3) + chars[k:len(h) + k]
    h = ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
    # Shingles that reach into the next line are none.
    inside = np.ones(len(h) + SHINGLE - 1, bool)
    for k in range(1, SHINGLE):
        inside[np.cumsum(size) - k] = False
    return h[inside[:len(h)]], np.r_[0, np.cumsum(size - SHINGLE + 1)[:-1]]


def band_keys(lines: list[str]) -> np.ndarray:
    """A row for each line with one 64-bit key for each band of its MinHash signature."""
    h, begins = shingles(lines)
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        least = np.minimum.reduceat((h ^ shift) * factor, begins)
        keys[:, k // ROWS] = (keys[:, k // ROWS] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k + 1)
        keys[:, k // ROWS] ^= keys[:, k // ROWS] >> np.uint64(31)
    return keys.view(np.int64)


def _new_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Digests and lines of the texts in the first column, each line about once a task."""
    seen: set[int] = set()
    ids, lines, size = [], [], 0
    for batch in batches:
        for text in batch.column(0):
            for line in (text.as_py() or "").split("\n"):
                if not line.strip(" "):
                    continue
                own = xxhash.xxh64_intdigest(line.encode(), 42)
                if own in seen:
                    continue
                if len(seen) < REMEMBERED:
                    seen.add(own)
                ids.append(own - (own >> 63 << 64))
                lines.append(line)
                size += len(line)
                if size >= 1 << 18:
                    yield ids, lines
                    ids, lines, size = [], [], 0
    if ids:
        yield ids, lines


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, lines in _new_lines(batches):
        keys = band_keys(lines)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel()), pa.array(np.repeat(np.array(ids, np.int64), BANDS)),
             pa.array(np.repeat(np.array([len(line) for line in lines], np.int32), BANDS))], ["band", "line", "size"])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, lines in _new_lines(batches):
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines)], ["line", "text"])


def alike(lines: list[str], similarity: float = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links by exact Jaccard similarity that connect what chains of similar lines connect, fewer than lines."""
    if len(lines) < 2:
        return
    h, begins = shingles(lines)
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(np.r_[begins, len(h)]))
    different = np.unique(owner << np.uint64(32) | h)
    begins = np.searchsorted(different, np.arange(len(lines), dtype=np.uint64) << np.uint64(32))
    sizes = np.diff(np.r_[begins, len(different)])
    names, gram = np.unique(different & np.uint64(0xFFFFFFFF), return_inverse=True)
    unseen = np.ones(len(lines), bool)
    for seed in range(len(lines)):
        queue = [seed] if unseen[seed] else []
        unseen[seed] = False
        while queue and unseen.any():
            line = queue.pop()
            own = np.zeros(len(names), np.uint8)
            own[gram[begins[line]:begins[line] + sizes[line]]] = 1
            shared = np.add.reduceat(own[gram], begins, dtype=np.int64)
            hit = np.flatnonzero(unseen & (shared >= similarity * (sizes + sizes[line] - shared)))
            unseen[hit] = False
            queue.extend(hit.tolist())
            yield from ((line, other) for other in hit.tolist())


def line_components(docs: DataFrame, text_col: str = "text", together: int = TOGETHER) -> DataFrame:
    """``(node, root)`` for lines that are like others: digests of a line and of one line for its component."""
    texts = docs.select(F.col(text_col).cast("string"))
    signed = texts.mapInArrow(_sign, "band bigint, line bigint, size int")
    group = Window.partitionBy("band")
    shared = stored(
        signed.select("*", F.min("line").over(group).alias("a"), F.max("line").over(group).alias("b"))
        .where("a < b").select("band", "line", "size").distinct(), "line-bands")
    # Similar lines meet in several bands; groups of the same lines are compared once.
    group = shared.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("line")).alias("x"),
        F.bit_xor(F.xxhash64("line", F.lit(1))).alias("y"))
    places = F.greatest(F.col("n") / together, F.col("size") / CHARACTERS)
    parts = F.when(places > 1, F.least("n", F.ceil(2 * places))).otherwise(1).cast("int").alias("parts")
    once = group.groupBy("n", "size", "x", "y").agg(F.min("band").alias("band")).select("band", parts)
    members = stored(shared.join(once, "band").select(F.col("band").alias("group"), F.col("line").alias("member"), "parts"),
                     "line-groups")

    def links(places: DataFrame) -> DataFrame:
        met = places.withColumnRenamed("member", "line")
        wanted = met.select("line").distinct()
        spelt = texts.mapInArrow(_spell, "line bigint, text string").join(wanted, "line", "left_semi").dropDuplicates(["line"])
        grouped = spelt.join(met, "line").select("place", "line", "text").repartition("place").sortWithinPartitions("place")
        return grouped.mapInArrow(_compare, "a bigint, b bigint")

    return components_within_groups(members, links)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[tuple[int, int]] = []
    band, ids, lines = None, [], []

    def links() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
        found.clear()
        return batch

    for batch in batches:
        for own, line, text in zip(*(c.to_pylist() for c in batch.columns)):
            if own != band:
                found += ((ids[a], ids[b]) for a, b in alike(lines))
                band, ids, lines = own, [], []
            ids.append(line)
            lines.append(text)
        yield links()
    found += ((ids[a], ids[b]) for a, b in alike(lines))
    yield links()


def _document(id_col: str, text_col: str) -> Column:
    """What tells documents apart: id and text; rows equal in both are one document."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def kept_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(document, kept)``: the places, from 0, of each document's lines that stay.

    Of all lines in a component, or equal lines, the one in the document with the smallest id stays, the first
    there.  Lines of blanks alone aren't compared and aren't listed; documents without a line that stays are missing.
    """
    lines = docs.select(_document(id_col, text_col).alias("document"), F.posexplode(F.split(text_col, "\n")).alias("at", "_line"))
    # Lines are known by 64 bits, which different lines share once in a great while; an unrelated hash tells these apart,
    # and both stay.
    second = F.hash("_line")
    each = lines.where(F.trim("_line") != "").groupBy(F.xxhash64("_line").alias("node")).agg(
        F.min(F.struct(second.alias("hash"), "document", "at")).alias("low"),
        F.min(F.struct(F.bitwise_not(second).alias("hash"), "document", "at")).alias("high"))
    low, high = (F.struct(f"{end}.document", f"{end}.at") for end in ("low", "high"))
    alone = F.col("low.hash") == F.bitwise_not("high.hash")
    firsts = F.when(alone, F.array(F.struct(F.lit(None).cast("int").alias("apart"), low.alias("first")))).otherwise(F.array(
        F.struct(F.col("low.hash").alias("apart"), low.alias("first")), F.struct(F.bitwise_not("high.hash").alias("apart"), high.alias("first"))))
    rooted = each.select("node", F.inline(firsts)).join(line_components(docs, text_col), "node", "left").groupBy(
        F.coalesce("root", "node").alias("root"), "apart").agg(F.min("first").alias("first"))
    return rooted.groupBy("first.document").agg(F.array_sort(F.collect_list("first.at")).alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with texts that keep one line of each component, and lines of blanks; null texts stay null.

    Repeated rows keep the same lines.  ``n_chars`` follows the text where there is such a column.
    """
    packed = docs.select(_document("doc_id", "text").alias("document"), F.struct("*").alias("_row"))
    joined = packed.join(kept_lines(docs), "document", "left")
    lines = F.split("_row.text", "\n")
    text = F.concat_ws("\n", F.filter(lines, lambda line, at: (F.trim(line) == "") | F.coalesce(
        F.array_contains("kept", at), F.lit(False))))
    text = F.when(F.col("_row.text").isNotNull(), text)
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return joined.select(*(changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its lines and which of them stay when one of all similar lines does."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", _document("doc_id", "text").alias("document"),
                          F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return counted.join(kept_lines(docs), "document", "left").select(
        "doc_id", "n_lines", F.coalesce("kept", F.array().cast("array<int>")).alias("kept_lines"))
