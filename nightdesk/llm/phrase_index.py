"""Find benchmark passages in training documents with a positional inverted index.

The index is partitioned by documents: each row holds the postings of some documents' words, every word with
all positions where it stands.  A search meets every row with the wanted terms, looks at the rarest ones first
and intersects their positions, shifted by the terms' offsets, until a phrase is ruled out or found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.tables import read_table, row_key, stored

#: Words in a row of the index, more only where one document has more; such a row takes about 1 MB.
BLOCK_WORDS = 1 << 17
#: Benchmark items whose terms are sent to every task at once; larger benchmarks take several passes.
ITEMS_PER_PASS = 20_000
#: A-Z in lower case; every other byte below 128 that is no letter or digit separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

MATCHES = "block bigint, place int, item string, spans array<struct<start:int,end:int>>"
_MATCHES = pa.schema({"block": pa.int64(), "place": pa.int32(), "item": pa.string(),
                      "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, Latin letters and characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every word of every document, blocks of documents by rows.

    Columns: ``block``; ``ids`` and ``lengths`` of its documents; ``terms``, joined by line feeds; ``counts`` of
    their postings; ``positions``, all postings term by term, as differences.  Positions run on through the
    documents of a block with a gap of one after each.  Null texts have no words.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId() << 32, 0
        ids, lengths, code, codes = [], [], {}, []

        def block() -> pa.RecordBatch:
            nonlocal made
            own = np.array(codes, np.int32)
            at = np.argsort(own, kind="stable").astype(np.int32)
            counts = np.bincount(own, minlength=len(code))
            # The gaps' code is 0: their postings come first and are left out.
            at, (_, *terms), counts = at[counts[0]:], code, counts[1:]
            made += 1
            row = [[task + made], [pa.concat_arrays(ids).to_pylist()], [lengths[:]], [b"\n".join(terms)],
                   [counts.astype("<i4").tobytes()], [np.diff(at, prepend=np.int32(0)).astype("<i4").tobytes()]]
            types = [pa.int64(), pa.list_(ids[0].type), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, types)],
                ["block", "ids", "lengths", "terms", "counts", "positions"])

        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                words = words_of(text.as_py())
                code.setdefault(b"", 0)
                codes += [code.setdefault(w, len(code)) for w in words]
                codes.append(0)
                ids.append(batch.column(0)[i:i + 1])
                lengths.append(len(words))
                if len(codes) >= BLOCK_WORDS:
                    yield block()
                    ids, lengths, code, codes = [], [], {}, []
        if ids:
            yield block()

    return rows.mapInArrow(post, f"""block bigint, ids array<{kind}>, lengths array<int>, terms binary, counts binary,
        positions binary""")


@dataclass
class Phrases:
    """Terms of the phrases sought: ``rows`` holds each phrase's terms by number, -1 beyond its end."""

    width: int
    terms: dict[bytes, int] = field(default_factory=dict)
    rows: list[list[int]] = field(default_factory=list)
    items: list = field(default_factory=list)

    def add(self, item, words: list[bytes]) -> None:
        """Add every window of ``width`` consecutive words, or all words if there are fewer."""
        own = [self.terms.setdefault(w, len(self.terms)) for w in words]
        for k in range(max(1, len(own) - self.width + 1) if own else 0):
            window = own[k:k + self.width]
            self.rows.append(window + [-1] * (self.width - len(window)))
            self.items.append(item)


def phrase_starts(phrase: list[int], postings: list[np.ndarray]) -> np.ndarray:
    """Positions where the terms follow one another, by intersecting shifted postings from the rarest term on."""
    order = sorted(range(len(phrase)), key=lambda k: len(postings[phrase[k]]))
    starts = postings[phrase[order[0]]] - order[0]
    for k in order[1:]:
        own = postings[phrase[k]]
        at = np.searchsorted(own, starts + k)
        starts = starts[own[np.minimum(at, len(own) - 1)] == starts + k]
        if not len(starts):
            break
    return starts


def near_starts(phrase: list[int], postings: list[np.ndarray], span: int) -> np.ndarray:
    """Positions of a wanted term from which all terms occur, in any order, within ``span`` positions."""
    terms = sorted(set(phrase), key=lambda t: len(postings[t]))
    rare = postings[terms[0]]
    every = np.unique(np.concatenate([postings[t] for t in terms]))
    # Only what lies before an occurrence of the rarest term can begin such a stretch.
    after = np.searchsorted(rare, every)
    starts = every[rare[np.minimum(after, len(rare) - 1)] - every < span]
    for t in terms:
        own = postings[t]
        at = np.searchsorted(own, starts)
        ahead = own[np.minimum(at, len(own) - 1)] - starts
        starts = starts[(ahead >= 0) & (ahead < span)]
    return starts


def _search_block(phrases: Phrases, table: np.ndarray, row: dict, near: int | None) -> Iterator[tuple]:
    """``(document's place, item, start, end)`` of the matches in one row of the index."""
    counts = np.frombuffer(row["counts"], "<i4")
    ends = np.cumsum(counts)
    positions = np.cumsum(np.frombuffer(row["positions"], "<i4"), dtype=np.int32)
    known, postings = phrases.terms, [None] * (len(phrases.terms) + 1)
    for k, term in enumerate(row["terms"].split(b"\n")):
        if term in known:
            postings[known[term]] = positions[ends[k] - counts[k]:ends[k]]
    there = np.array([p is not None for p in postings])
    there[-1] = True
    begins = np.cumsum([0, *(n + 1 for n in row["lengths"])])
    for k in np.flatnonzero(there[table].all(axis=1)):
        phrase = [t for t in phrases.rows[k] if t >= 0]
        span = near or len(phrase)
        starts = phrase_starts(phrase, postings) if near is None else near_starts(phrase, postings, near)
        doc = np.searchsorted(begins, starts, "right") - 1
        for d, s in zip(doc.tolist(), (starts - begins[doc]).tolist()):
            # A stretch around a gap between documents is no match of either.
            if near is None or _all_within(phrase, postings, begins[d] + s, min(begins[d] + s + near, begins[d + 1])):
                yield d, phrases.items[k], s, min(s + span, row["lengths"][d])


def _all_within(phrase: list[int], postings: list[np.ndarray], start: int, end: int) -> bool:
    return all(np.searchsorted(postings[t], start) < np.searchsorted(postings[t], end) for t in set(phrase))


def search(index: DataFrame, items: DataFrame, width: int = 10, near: int | None = None, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """Where windows of ``width`` words of ``items`` occur in the indexed documents.

    Columns: ``block`` and ``place`` of a document in the index; ``item``, an item's id as text; ``spans``, the
    matched word ranges without overlaps.  With ``near``, a window's words may stand in any order within so many
    words.  Items without words match nothing; items that repeat, or have null ids, are sought like others.
    """
    spark, found = index.sparkSession, None
    texts = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator()
    while some := list(islice(texts, ITEMS_PER_PASS)):
        phrases = Phrases(width)
        for item, text in some:
            phrases.add(item, words_of(text))
        if not phrases.rows:
            continue
        one = index.mapInArrow(_finder(spark.sparkContext.broadcast(phrases), near), MATCHES)
        found = one if found is None else found.union(one)
    return found if found is not None else spark.createDataFrame([], MATCHES)


def _finder(sent, near: int | None):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        table = np.array(phrases.rows, np.int64).reshape(-1, phrases.width)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in ("block", "lengths", "terms", "counts", "positions")}
                spans: dict[tuple, list] = {}
                for place, item, start, end in _search_block(phrases, table, row, near):
                    spans.setdefault((place, item), []).append((start, end))
                yield pa.RecordBatch.from_pylist([
                    {"block": row["block"], "place": place, "item": item, "spans": _joined(own)}
                    for (place, item), own in spans.items()], _MATCHES)

    return find


def _joined(spans: list[tuple[int, int]]) -> list[dict]:
    """Word ranges in order, those that touch or overlap made one."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, how much of it ``items`` (``item_id``, ``text``) hold.

    Columns: ``id_col``; ``n_words``; ``n_hit``, its words inside a window of an item; ``items``, the ids of the
    items found there, as text and in order.  Null and wordless texts have no words and hit nothing, an item with
    a null id counts in ``n_hit`` alone, repeated rows each get a result, an empty table gives none, and
    further columns are ignored.
    """
    index = stored(build_index(docs, id_col, text_col), "phrase-index")
    hits = search(index, items, width).groupBy("block", "place").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
            F.greatest(s["end"], seen["end"]).alias("end")),
    )["n"]
    rows = index.select("block", F.posexplode(F.arrays_zip("ids", "lengths")).alias("place", "doc"))
    return rows.join(hits.select("block", "place", covered.alias("n_hit"), "items"), ["block", "place"], "left").select(
        F.col("doc.ids").alias(id_col), F.col("doc.lengths").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and a digest of the items found."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_passages_of(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``items``."""
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    hit = contamination(keyed.select("key", "row.text"), items, id_col="key").where("n_hit > 0").select("key").distinct()
    return keyed.join(hit, "key", "left_anti").select("row.*")
