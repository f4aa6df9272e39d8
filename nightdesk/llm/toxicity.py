"""Score toxicity with a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

A text's features are the shares of its hashed n-grams.  Each is multiplied by how much likelier the n-gram is in
toxic than in other training texts, then logistic regression weighs the products.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.compression_language import held_out
from nightdesk.llm.tables import read_table

SIZES = (3, 4, 5)
BITS = 18
#: Labelled texts that the classifier is fitted on, on average and at most: half of each label if there are enough.
TRAINING_TEXTS = 4_000
#: Characters hashed at once.
STRETCH = 1 << 16


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Hashes, ``BITS`` wide, of all character n-grams of a text in lower case with a blank at either end."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    for at in range(0, len(chars), STRETCH):
        part = chars[at:at + STRETCH + max(SIZES) - 1]
        h = np.zeros(len(part) + 1, np.uint64)
        for n in range(1, max(SIZES) + 1):
            if len(part) < n:
                break
            h = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + part[n - 1:]
            if n in SIZES:
                # An n-gram belongs to the stretch in which it begins.
                yield ((h[:STRETCH] ^ np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - BITS)).astype(np.int64)


def gram_counts(text: str) -> bytes:
    """The different n-gram hashes of a text and how often each occurs, packed: 2^BITS at most, however long it is."""
    counts = np.zeros(1 << BITS, np.int64)
    for grams in ngram_hashes(text):
        counts += np.bincount(grams, minlength=len(counts))
    found = np.flatnonzero(counts)
    return zlib.compress(np.array([np.diff(found, prepend=0), counts[found]], "<i4").tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zlib.decompress(packed), "<i4").reshape(2, -1)
    return np.cumsum(steps, dtype=np.int32), counts


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Weight of each hashed n-gram's share and the intercept, fitted with both labels counting the same.

    ``texts`` are given as their ``gram_counts``.  Without texts of both labels all weights are 0 and the score is the only
    label, or one half.
    """
    size, positive = 1 << BITS, int(toxic.sum())
    if not 0 < positive < len(texts):
        return np.zeros(size), 0.0 if not texts else 20.0 if positive else -20.0
    # Texts are held as groups of arrays, which keeps what a round makes besides them small.
    groups = []
    for k in range(0, len(texts), 256):
        counted = [_unpacked(t) for t in texts[k:k + 256]]
        row = np.repeat(np.arange(len(counted), dtype=np.int32), [len(own) for own, _ in counted])
        gram = np.concatenate([own for own, _ in counted]).astype(np.int32)
        share = np.concatenate([n / max(1, n.sum()) for _, n in counted]).astype(np.float32)
        groups.append((slice(k, k + len(counted)), row, gram, share))
    summed = [sum(np.bincount(gram, share * (toxic[at][row] == label), size) for at, row, gram, share in groups) + 1e-4
              for label in (1, 0)]
    scale = 30 * (np.log(summed[0] / summed[0].sum()) - np.log(summed[1] / summed[1].sum()))
    weight, steps = np.zeros(size), np.full(size, 1e-8)
    bias, bias_steps = 0.0, 1e-8
    own = np.where(toxic == 1, 0.5 / positive, 0.5 / (len(texts) - positive))
    for _ in range(rounds):
        slope, total, scaled = 1e-6 * weight, 0.0, weight * scale
        for at, row, gram, share in groups:
            z = np.bincount(row, share * scaled[gram], at.stop - at.start) + bias
            error = (1 / (1 + np.exp(-z)) - toxic[at]) * own[at]
            slope += np.bincount(gram, share * error[row], size) * scale
            total += error.sum()
        steps += slope**2
        weight -= 0.5 * slope / np.sqrt(steps)
        bias_steps += total**2
        bias -= 0.5 * total / np.sqrt(bias_steps)
    return weight * scale, float(bias)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """Fit on about ``most`` of the rows of ``docs`` whose ``doc_id`` has a label ``toxic`` of 0 or 1.

    Labels are drawn by a hash of the id, so the same rows come at every run; null texts are left out.  N-grams are
    counted in the tasks: only counts of a bounded size reach the driver, not texts.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) / float(1 << 30)
    chance = F.when(F.col("toxic") == 1, most / 2 / max(1, counts.get(1, 0))).otherwise(most / 2 / max(1, counts.get(0, 0)))
    # A sample of bounded size.
    drawn = F.broadcast(known.where(draw < chance))
    rows = docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([gram_counts(text.as_py()) for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), packed], ["doc_id", "toxic", "counts"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    counted = rows.mapInArrow(count, f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, counts binary")
    sample = sorted((r["doc_id"], bytes(r["counts"]), r["toxic"]) for r in counted.collect())
    return fit([r[1] for r in sample], np.array([r[2] for r in sample], np.int64))


def score(docs: DataFrame, weights: np.ndarray, bias: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``, the score from 0 to 1.

    Null texts score as empty ones.  Repeated rows each get a score, an empty table gives none, and further
    columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = sent.value
        for batch in batches:
            z = []
            for text in batch.column(1):
                total = n = 0
                for grams in ngram_hashes(text.as_py()):
                    total, n = total + weight[grams].sum(), n + len(grams)
                z.append(total / max(1, n) + bias)
            scores = 1 / (1 + np.exp(-np.clip(np.array(z, np.float64), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [id_col, "score"])

    return rows.mapInArrow(rate, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of the labelled ones."""
    docs, kept = read_table(spark, data_dir, "documents"), held_out(parts=5, part=0)
    weights, bias = train(docs, read_table(spark, data_dir, "labels").where(~kept))
    return score(docs, weights, bias).select(
        "doc_id", kept.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
