"""SimHash near-duplicates: 64-bit fingerprints of word shingles, compared bit plane by bit plane.

Fingerprints at most ``radius`` bits apart agree on at least ``blocks - radius`` of ``blocks`` bit blocks.
Every such choice of blocks gives a table keyed by the agreeing bits, so all links lie within buckets
that one shuffle brings together.  Inside a task the fingerprints are held as vertical bit planes: one
bitwise operation advances the distances of many pairs, a carry-save counter holds them, and a block of
pairs is abandoned as soon as all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.components import components_within_groups, local_roots
from nightdesk.llm.tables import read_table, row_key, stored

#: Buckets of up to this many fingerprints are compared side by side, larger ones member by member.
SMALL = 48
#: Fingerprints held at once by a task.
HELD = 1 << 20
#: Fingerprints compared in one place; larger buckets are split into parts that meet in several places.
TOGETHER = 1 << 16


def simhash(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is set in over half of the shingles' XXH64 (seed 42).

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words is one shingle; a null text
    or one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, 42)
    ends = ends[shingle - 1:]
    set_bits, step = np.zeros(64, np.int64), 1 << 16
    for k in range(0, len(ends), step):
        h = np.array([digest(joined[s:e], 42) for s, e in zip(starts[k:k + step], ends[k:k + step])], "<u8")
        set_bits += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(id_col, fingerprint)`` for every row; the fingerprint is the 64 bits as a signed long."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [id_col, "fingerprint"])

    return rows.mapInArrow(sign, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, fingerprint bigint")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit; a row holds that bit of every value, eight values to a byte."""
    bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T, axis=1, bitorder="little")


def within(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """One packed bit for each lane: whether the two fingerprints there differ in at most ``radius`` bits.

    ``left`` and ``right`` are bit planes; a ``left`` one byte wide is compared with every lane of ``right``.
    Two planes at a time go through a full adder, whose carries ripple into the higher counter planes.
    """
    width = max(1, (radius + 1).bit_length())
    count = [np.zeros(right.shape[1], np.uint8) for _ in range(width)]
    over = np.zeros(right.shape[1], np.uint8)
    for k in range(0, 64, 2):
        x, y = left[k] ^ right[k], left[k + 1] ^ right[k + 1]
        half = count[0] ^ x
        carry = (count[0] & x) | (half & y)
        count[0] = half ^ y
        for i in range(1, width):
            count[i], carry = count[i] ^ carry, count[i] & carry
        over |= carry
        if k % 8 == 6:
            above, equal = np.zeros_like(over), np.full_like(over, 255)
            for i in reversed(range(width)):
                if radius >> i & 1:
                    equal &= count[i]
                else:
                    above |= equal & count[i]
                    equal &= ~count[i]
            far = over | above
            if (far == 255).all():
                break
    return ~far


def bucket_links(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(value, smaller root)`` that connect, in each bucket, what chains of near pairs connect.

    ``keys`` is sorted; a bucket's values differ.  There are fewer links than values.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    some = (sizes > 1) & (sizes <= SMALL)
    first, size = starts[some], sizes[some]
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    rows = [bit_planes(values[first[size > r] + r]) for r in range(size.max(initial=0))]
    for s in range(1, len(rows)):
        n = int((size > s).sum())
        for r in range(s):
            near = within(rows[r][:, :rows[s].shape[1]], rows[s], radius)
            hit = np.flatnonzero(np.unpackbits(near, count=n, bitorder="little"))
            a.append(first[hit] + r)
            b.append(first[hit] + s)
    for start, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        own = values[start:start + n]
        planes = bit_planes(own)
        unseen = np.packbits(np.ones(n, np.uint8), bitorder="little")
        ones = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") * np.uint8(255)
        for seed in range(n):
            if not unseen[seed >> 3] >> (seed & 7) & 1:
                continue
            unseen[seed >> 3] &= ~np.uint8(1 << (seed & 7))
            queue = [seed]
            while queue:
                q = queue.pop()
                near = within(ones[q][:, None], planes, radius) & unseen
                if near.any():
                    unseen &= ~near
                    hit = np.flatnonzero(np.unpackbits(near, count=n, bitorder="little"))
                    a.append(np.full(len(hit), start + q))
                    b.append(start + hit)
                    queue.extend(hit.tolist())
    a, b = np.concatenate(a), np.concatenate(b)
    used, at = np.unique(np.r_[a, b], return_inverse=True)
    root = local_roots(len(used), at[:len(a)], at[len(a):])
    moved = root != np.arange(len(used))
    return values[used[moved]], values[used[root[moved]]]


def near_components(prints: DataFrame, radius: int = 4, blocks: int = 6, together: int = TOGETHER) -> DataFrame:
    """``(node, root)`` for fingerprints that chains of near pairs connect; the roots themselves are not listed.

    ``prints`` has one column ``fingerprint`` of different longs.  More ``blocks`` give more tables with
    longer keys: 6 suit up to some 10^9 fingerprints, 7 or 8 more.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in own) for own in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    tables = F.explode(F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed))))
    every = prints.select(value.alias("member"), tables.alias("group"))
    large = stored(every.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > together).select(
        "group", F.ceil(2 * F.col("n") / together).cast("int").alias("parts")), "large-buckets")
    members = every.join(large, "group", "left").select("group", "member", F.coalesce("parts", F.lit(1)).alias("parts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, held = [], [], 0

        def found(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_links(keys, values, radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            values.append(batch.column(0).to_numpy())
            keys.append(batch.column(1).to_numpy())
            held += batch.num_rows
            if held >= HELD and keys[-1][-1] != keys[0][0]:
                k, v = np.concatenate(keys), np.concatenate(values)
                cut = int(np.searchsorted(k, k[-1]))
                yield found(k[:cut], v[:cut])
                keys, values, held = [k[cut:]], [v[cut:]], len(k) - cut
        if held:
            yield found(np.concatenate(keys), np.concatenate(values))

    def links(places: DataFrame) -> DataFrame:
        met = places.select("member", "place").repartition("place").sortWithinPartitions("place")
        return met.mapInArrow(compare, "a bigint, b bigint")

    return components_within_groups(members, links)


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                       radius: int = 4) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: the smallest id reachable over fingerprints ``radius`` bits apart or less.

    Every row gets a result, repeated rows and rows with a null id as well; null ids count only where a
    component has no other.  Null and wordless texts have fingerprint zero and are linked by it like any
    other.  An empty table gives an empty result, and further columns are ignored.
    """
    signed = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    each = stored(signed.groupBy("fingerprint").agg(F.min(id_col).alias("_least")), "simhash")
    found = near_components(each.select("fingerprint"), radius)
    rooted = each.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("_root"))
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    of_print = rooted.join(least, "_root").select("fingerprint", "component_id")
    return signed.join(of_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the smallest document id of its group."""
    found = simhash_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each SimHash group the document with the smallest id stays, whole.

    Rows equal in id and text are one document, of which one row stays; null ids come last.
    """
    in_order = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")), 20, "0")
    keyed = docs.select(F.concat(in_order, row_key()).alias("key"), F.struct("*").alias("row"))
    kept = simhash_components(keyed.select("key", "row.text"), "key").where("key = component_id").select("key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
