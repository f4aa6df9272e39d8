"""Tell a text's language by how well samples of each language help to compress it.

Each language has a raw-content zstandard dictionary of sample texts.  A text is compressed with every
dictionary; the smallest result names the language, unless another comes too close.  Case, digits and ASCII
punctuation are ignored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightdesk.llm.tables import read_table, row_key

log = logging.getLogger(__name__)

#: Bytes of sample text in each language's dictionary.
DICTIONARY_BYTES = 1 << 17
#: Bytes that one text adds to a dictionary at most, so that a mislabelled one does little harm.
EXCERPT = 500
#: Longer texts are compressed in parts of so many bytes, so that samples outweigh what a part repeats.
PART = 2_000
#: Of zstandard.
LEVEL = 5
#: A text is rejected if the second-best language needs less than this share more bytes.  Texts in a language without
#: samples mostly stay below it: of 2,499 documents in four languages it rejects 1 %, and 96 % if theirs is left out.
MARGIN = 0.05
#: The score falls to half where another language comes within no byte, and rises with this many bytes apart.
SOFTNESS = 4.0


_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Excerpts of about ``size`` bytes for each language, drawn evenly from all different ones by their hash.

    Each text gives one, from a place chosen by the text's hash, so that openings that many texts share do not fill
    a dictionary.  Rows without text or language are left out.  Only excerpts reach the driver, for a language three
    times ``size`` on average.
    """
    text = F.col(text_col).cast("string")
    start = F.pmod(F.xxhash64(text), F.greatest(F.char_length(text) - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    excerpts = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.substring(text, start, F.lit(EXCERPT)).alias("excerpt"))
    rows = excerpts.withColumn("draw", F.xxhash64("excerpt").bitwiseAND((1 << 40) - 1))
    # Equal excerpts count once; then one row for each language.
    different = rows.groupBy("lang", "draw").agg(F.max(F.octet_length("excerpt")).alias("volume"))
    volume = different.groupBy("lang").agg(F.sum("volume").alias("volume"))
    drawn = rows.join(F.broadcast(volume), "lang").where(F.col("draw") / float(1 << 40) * F.col("volume") < 3 * size)
    samples: dict[str, bytes] = {}
    for lang, _, excerpt in sorted(drawn.select("lang", "draw", "excerpt").distinct().collect()):
        own = samples.get(lang, b"")
        if len(own) < size:
            samples[lang] = own + _plain(excerpt) + b" "
    return samples


class LanguageModel:
    """Compressors for each language of ``samples``."""

    def __init__(self, samples: dict[str, bytes]):
        self.langs = sorted(samples)
        how = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=4, write_checksum=False, write_content_size=False, write_dict_id=False)
        self.compress = []
        for lang in self.langs:
            own = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=how)
            self.compress.append(zstandard.ZstdCompressor(dict_data=own, compression_params=how).compress)

    def __call__(self, text: str | None, margin: float = MARGIN) -> tuple[str, float, bool]:
        """Language, score and whether the text is rejected; ``und`` for texts without letters."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return "und", 0.0, True
        plain = _plain(text)
        parts = [plain[k:k + PART] for k in range(0, len(plain), PART)]
        sizes = [sum(len(compress(p)) for p in parts) for compress in self.compress]
        best = min(sizes)
        score = 1 / sum(math.exp((best - s) / SOFTNESS) for s in sizes)
        second = min((s for k, s in enumerate(sizes) if k != sizes.index(best)), default=math.inf)
        return self.langs[sizes.index(best)], score, second - best < margin * best


def identify(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, rejected)`` for every row of ``docs``.

    Null texts and texts without a letter are ``und``, score 0 and rejected; without samples all texts are.
    Equal sizes go to the language first in the alphabet and are rejected.  Repeated rows each get a result, an
    empty table gives none, and further columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(samples)
        for batch in batches:
            lang, score, rejected = zip(*(model(t.as_py()) for t in batch.column(1))) if batch.num_rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                [id_col, "lang_pred", "score", "rejected"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(tell, f"`{id_col}` {kind}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from training: by the checksum of its id, never null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, language_samples(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def with_known_language(docs: DataFrame, samples: dict[str, bytes] | None = None) -> DataFrame:
    """``docs`` without those whose language the compressors reject.

    ``samples`` (see ``language_samples``) are drawn from the column ``lang`` unless given.  If no document has a
    language, nothing can be told about any: all stay, and a warning is logged.
    """
    samples = language_samples(docs) if samples is None else samples
    if not samples:
        log.warning("no document has a language to learn from; none is rejected")
        return docs
    keyed = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    rejected = identify(keyed.select("key", "row.text"), samples, "key").where("rejected").select("key").distinct()
    return keyed.join(rejected, "key", "left_anti").select("row.*")
