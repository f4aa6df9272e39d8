"""Remove text that repeats, byte for byte, anywhere in a corpus, with suffix arrays built in many tasks.

A window is a string of ``length`` bytes.  Its anchor is the short string within it that has the least hash, so
equal windows have equal anchors, and neighbouring windows mostly share theirs.  The windows of one anchor form a
stretch of text.  Stretches whose anchor occurs once cannot repeat and are dropped; equal stretches repeat as a
whole and are represented by one of them.  What is left meets by anchor, and each task sorts its suffixes in two
stages: those smaller than their successors directly, the others by a scan over the buckets of first bytes.  Windows
that repeat are then neighbours with a common prefix of ``length`` bytes.

An anchor with very many different stretches is too much for one task.  Its stretches are cut into pieces of a few
windows, which meet by the longer string that all windows of a piece share, and at last into single windows, whose
digests tell everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.tables import read_table, stored

#: Bytes of text that a task hashes at once; places in it take 20 bits.
SLICE = 1 << 18
#: Bytes whose suffixes a task sorts together.
SORTED = 1 << 19
#: Different stretches of one anchor that may meet in one task.
CROWD = 2048
#: Windows of a piece when a crowd is divided, and when it is divided again.
PIECES = (16, 1)

#: Never part of UTF-8 text.
END = b"\xff"
BYTE_HASHES = np.random.default_rng(12).integers(0, 1 << 64, 256, np.uint64)
STRETCH = "a bigint, b bigint, lo int, hi int, until int, at int, core bigint, content binary"
NAMES = [field.split()[0] for field in STRETCH.split(", ")]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the strings of ``size`` bytes, a power of two, that start at each place."""
    h, have = BYTE_HASHES[data], 1
    while have < size:
        left = h[:-have] * np.uint64(0x9E3779B97F4A7C15)
        left ^= left >> np.uint64(29)
        h = (left + h[have:]) * np.uint64(0xBF58476D1CE4E5B9)
        have *= 2
    return h ^ (h >> np.uint64(32))


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` successive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _digest(text: bytes) -> bytes:
    return xxhash.xxh3_128_digest(text)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], NAMES)


def _stretches(parts: list[tuple], length: int, gram: int) -> list[tuple]:
    """Stretches of some texts ``(a, b, offset, text)``; windows ``lo`` to ``hi`` share the anchor at ``at``.

    A stretch that repeats at once, as in long runs of one character, gives two rows, the second up to ``until``.
    """
    text = b"".join(p[3] for p in parts)
    sizes = np.array([len(p[3]) for p in parts])
    ends = np.cumsum(sizes)
    hashes = gram_hashes(np.frombuffer(text, np.uint8), gram)
    places = np.arange(len(hashes), dtype=np.uint64)
    # By hash, then the first place: equal windows choose equal anchors.
    anchor = (least_within(hashes >> np.uint64(20) << np.uint64(20) | places, length - gram + 1) & np.uint64(0xFFFFF)).astype(int)
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= np.repeat(ends, sizes)[:len(anchor)])
    new = np.append(True, (np.diff(inside) > 1) | (np.diff(anchor[inside]) != 0))
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)]
    at = anchor[first]
    owner = np.searchsorted(ends, first, "right")
    rows: list[tuple] = []
    same = 0
    for part, lo, hi, place, core in zip(*(x.tolist() for x in (owner, first, last, at, hashes[at].view(np.int64)))):
        a, b, offset, _ = parts[part]
        shift = offset - int(ends[part] - sizes[part])
        lo, hi, content = lo + shift, hi + shift, _digest(text[lo:hi + length])
        before = rows[-1] if rows else None
        same = same + 1 if before and before[7] == content and before[:2] == (a, b) and before[4] + 1 == lo else 0
        if same > 1:
            rows[-1] = (*before[:4], hi, *before[5:])
        else:
            rows.append((a, b, lo, hi, hi, place + shift, core, content))
    return rows


def stretches(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The stretches of all texts ``(a, b, bytes)``, with a digest of each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for a, b, text in zip(*batch.columns):
                a, b, text = a.as_py(), b.as_py(), memoryview(text.as_buffer())
                for offset in range(0, len(text) - length + 1, SLICE):
                    part = text[offset:offset + SLICE + length - 1]
                    parts.append((a, b, offset, bytes(part)))
                    held += len(part)
                    if held >= SLICE:
                        yield _rows(_stretches(parts, length, gram))
                        parts, held = [], 0
        if parts:
            yield _rows(_stretches(parts, length, gram))

    return texts.mapInArrow(cut, STRETCH)


def pieces(rivals: DataFrame, length: int, windows: int) -> DataFrame:
    """Stretches cut into pieces of ``windows``, counted from the anchor; their core is what all windows share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, lo, hi, at, _, text in zip(*(c.to_pylist() for c in batch.columns)):
                start = lo
                while start <= hi:
                    full = at + (start - at) // windows * windows  # the piece's first window, were it complete
                    last = min(hi, full + windows - 1)
                    core = _digest(text[full + windows - 1 - lo:full + length - lo])
                    rows.append((a, b, start, last, last, at, int.from_bytes(core[:8], "little", signed=True),
                                 _digest(text[start - lo:last + length - lo])))
                    start = last + 1
            if rows:
                yield _rows(rows)

    return rivals.mapInArrow(cut, STRETCH)


def sorted_suffixes(text: bytes, depth: int) -> list[int]:
    """Starts of all suffixes in the order of their first ``depth`` bytes at least."""
    data = np.frombuffer(text, np.uint8)
    rise = np.append(np.sign(np.diff(data.astype(np.int16))), -1)  # the last suffix is greater than the empty one
    known = np.flatnonzero(rise)
    smaller = rise[known[np.searchsorted(known, np.arange(len(data)))]] > 0
    direct = sorted(np.flatnonzero(smaller).tolist(), key=lambda p: text[p:p + depth])
    counts = np.bincount(data, minlength=256)
    heads = (np.cumsum(counts) - counts).tolist()
    order = np.full(len(data), -1)
    # Within a bucket, suffixes smaller than their successor come last.
    few = np.bincount(data[smaller], minlength=256)
    order[np.concatenate([np.arange(e - n, e) for e, n in zip(np.cumsum(counts), few)]).astype(int)] = direct
    order, smaller = order.tolist(), smaller.tolist()
    order[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    for p in order:
        p -= 1
        if p >= 0 and not smaller[p]:
            bucket = text[p]
            order[heads[bucket]] = p
            heads[bucket] += 1
    return order


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows start elsewhere, too, in it or another one."""
    text = END.join(texts) + END
    ends = np.cumsum([len(t) + 1 for t in texts])
    real = np.ones(len(text), bool)
    for end in ends:
        real[max(0, end - length):end] = False
    again, before, window = np.zeros(len(text), bool), -1, b""
    flags = real.tolist()
    for p in sorted_suffixes(text, length):
        if flags[p]:
            following = text[p:p + length]
            if following == window:
                again[p] = again[before] = True
            before, window = p, following
    return [again[e - len(t) - 1:e - 1] for e, t in zip(ends.tolist(), texts)]


def sorted_matches(rivals: DataFrame, length: int) -> DataFrame:
    """Intervals of repeated windows ``(a, b, lo, until)``; stretches meet by their core."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, core = [], 0, None

        def found() -> pa.RecordBatch:
            rows = []
            for (a, b, lo, text), again in zip(held, repeated_windows([h[3] for h in held], length)):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], again, [0]]))).tolist()
                rows += [(a, b, lo + x, lo + y - 1) for x, y in zip(edges[::2], edges[1::2])]
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "lo", "until"])

        for batch in batches:
            for a, b, lo, _, _, own, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED and own != core:
                    yield found()
                    held, size = [], 0
                held.append((a, b, lo, text))
                size, core = size + len(text), own
        if held:
            yield found()

    return rivals.repartition("core").sortWithinPartitions("core").mapInArrow(match, "a bigint, b bigint, lo int, until int")


def repeated_intervals(texts: DataFrame, length: int, gram: int, crowd: int = CROWD) -> DataFrame:
    """``(a, b, lo, until)``: the first and last of successive windows of a text that also start elsewhere."""
    found, rows = [], stretches(texts, length, gram)
    for windows in (*PIECES, None):
        rows = stored(rows, "stretches")
        common = rows.groupBy("core").count().where("count > 1").select("core")
        rows = stored(rows.join(common, "core", "left_semi"), "shared_stretches")
        kinds = stored(rows.groupBy("core", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("a", "b", "lo", "hi", "at")).alias("one")), "stretch_kinds")
        found.append(rows.join(kinds.where("n > 1"), ["core", "content"], "left_semi").select("a", "b", "lo", "until"))
        if windows is None:  # single windows: equal digests are all there is to find
            break
        # Stored, so that the join below can split the stretches of one very common anchor over many tasks.
        sizes = stored(kinds.groupBy("core").agg(F.count("*").alias("rivals")).where("rivals > 1"), "stretch_rivals")
        wanted = kinds.join(sizes, "core").select("one.*", "core", "rivals")
        asked = wanted.groupBy("a", "b").agg(F.collect_list(F.struct("lo", "hi", "at", "core", "rivals")).alias("asked"))
        part = F.transform("asked", lambda s: F.struct(
            s["lo"].alias("lo"), s["hi"].alias("hi"), s["at"].alias("at"), s["core"].alias("core"), s["rivals"].alias("rivals"),
            F.substring("bytes", s["lo"] + 1, s["hi"] - s["lo"] + length).alias("text")))
        rivals = texts.join(asked, ["a", "b"]).select("a", "b", F.explode(part).alias("s")).select("a", "b", "s.*")
        columns = ["a", "b", "lo", "hi", "at", "core", "text"]
        found.append(sorted_matches(rivals.where(F.col("rivals") <= crowd).select(*columns), length))
        if sizes.where(F.col("rivals") > crowd).isEmpty():
            break
        rows = pieces(rivals.where(F.col("rivals") > crowd).select(*columns), length, windows)
    return reduce(DataFrame.union, found)


def without_repeated_text(docs: DataFrame, length: int = 400, gram: int = 128, crowd: int = CROWD, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes that also starts anywhere else.

    Columns: ``id_col``; ``n_bytes`` before; ``n_removed``; ``n_spans``, the removed runs; ``kept``, the remaining
    bytes, which may begin or end within a character.  All occurrences go, the first one too; those within one
    document and overlapping ones count.  ``gram``, the anchors' size, is a power of two below ``length``.

    Null texts count as empty; repeated rows are copies of each other; short texts stay; an empty table gives none;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Two hashes of id and text find a document again; equal rows share what is found.
    texts = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("bytes")).select(
        "id", F.xxhash64("id", "bytes").alias("a"), F.crc32("bytes").alias("b"), "bytes")
    long_texts = texts.where(F.octet_length("bytes") >= length).select("a", "b", "bytes")
    spans = repeated_intervals(long_texts, length, gram, crowd).distinct().groupBy("a", "b").agg(
        F.array_sort(F.collect_list(F.struct("lo", "until"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(*(c.to_pylist() for c in batch.columns[1:])):
                kept, removed, runs, end = [], 0, 0, 0
                for span in spans or ():
                    if not runs or span["lo"] > end:
                        kept.append(text[end:span["lo"]])
                        runs, start = runs + 1, span["lo"]
                    else:
                        start = end
                    end = max(end, span["until"] + length)
                    removed += end - start
                kept.append(text[end:])
                rows.append((len(text), removed, runs, b"".join(kept)))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.join(spans, ["a", "b"], "left").select("id", "bytes", "spans").mapInArrow(
        cut, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that repeat, as a digest."""
    rows = without_repeated_text(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
