"""Token ids of whole texts, word by word where the tokenizer allows it.

Byte-level BPE never joins what stands before a white-space character with what follows it, so such a text
is cut there and each word is encoded once for many occurrences.  Other tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by each worker process, at most; about 80 MB.
REMEMBERED = 300_000
#: Bytes of text whose words are looked up together.
TOGETHER = 1 << 23
_CUTS = re.compile(r"(?<=\S)(?=[ \t\n\r\f\v])")
#: Characters that every Unicode version puts into the same classes.
_PLAIN = re.compile(r"[\x00-ɏ]*")


def _byte_characters() -> dict[str, int]:
    """The printable stand-ins of the 256 byte values in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenIds:
    """Encodes texts as the library of the tokenizer file ``path`` does, without begin, end or added tokens."""

    def __init__(self, path: str):
        self.by_word = False
        if path.endswith(".model"):
            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self._library = lambda text: pieces.encode(text, num_threads=1)
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        self._library = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        spec = json.loads(tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        self.by_word = (
            spec["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"]
            and not split["add_prefix_space"] and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
                                                          for t in spec["added_tokens"])
        )
        if not self.by_word:
            return
        added = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._added = re.compile("|".join(added)) if added else None
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if not (added and self._added.fullmatch(t))}
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        byte = _byte_characters()
        # Where ids follow the order of merges, they serve as ranks for the faster of the two libraries.
        ranks = {bytes(byte[c] for c in t): i for t, i in vocab.items()}
        self._ranked = tiktoken.Encoding(
            "words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={},
        ).encode_ordinary if merged == sorted(merged) else None
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = list(map(len, ranks))
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        plain = self.by_word and self._ranked and _PLAIN.fullmatch(text) and not (self._added and self._added.search(text))
        return np.array(self._ranked(text) if plain else self._library(text), "<u4").tobytes()

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with what stands before it: its own newline, or else one blank."""
        words = [w if w[0] == "\n" else f" {w}" for w in words]
        plain = [w.isascii() or _PLAIN.fullmatch(w) is not None for w in words] if self._ranked else []
        together = "".join(w for w, p in zip(words, plain) if p)
        if not together or self._added and self._added.search(together):
            ids = list(map(self._encode, words))
        else:
            # One call for all; bytes of tokens and of words tell where each word's ids end.
            tokens = np.array(self._ranked(together), "<u4")
            ends = np.cumsum([len(w.encode()) for w, p in zip(words, plain) if p])
            cuts = (4 * (np.searchsorted(np.cumsum(self._bytes[tokens]), ends) + 1)).tolist()
            data, cut = tokens.tobytes(), zip([0, *cuts], cuts)
            ids = [data[slice(*next(cut))] if p else self._encode(w) for w, p in zip(words, plain)]
        for w, own in zip(words, ids):
            if len(self._known) >= REMEMBERED:
                break
            if len(w) <= 64 and not w[-1].isspace():
                self._known[w.removeprefix(" ")] = own
        return ids

    def _piece(self, piece: str) -> bytes:
        word = piece[1:] if piece[0] == " " and piece[1:2] != "\n" else piece
        if word and not word[-1].isspace() and (word is not piece or piece[0] == "\n"):
            return self._known.get(word) or self._words([word])[0]
        return self._encode(piece)

    def __call__(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        at = 0
        while at < len(texts):
            # As many texts as make up TOGETHER bytes, one at least.
            ends = np.frombuffer(texts.buffers()[1], "<i4", len(texts) + 1, 4 * texts.offset)
            n = max(1, int(np.searchsorted(ends, int(ends[at]) + TOGETHER)) - at)
            share = texts[at:at + n]
            yield from self._share(share) if self.by_word else map(self._encode, share.to_pylist())
            at += n

    def _share(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Look up each different word of all texts once, then put the ids of all words in a row."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        begin, coded = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        # Double white space is no cut; texts with it take the plain way.
        broken = [i for i in new if not words[i] or words[i][-1].isspace()]
        for i, ids in zip(new, self._words([words[i] or "-" for i in new])):
            found[i] = ids
        uncut = np.zeros(len(words), bool)
        uncut[broken] = True
        uncut = uncut[coded.indices.to_numpy()]
        ids = pa.array(found, pa.binary()).take(coded.indices)
        ends, data = np.frombuffer(ids.buffers()[1], "<i4", len(ids) + 1), ids.buffers()[2]
        plain = np.add.reduceat(np.r_[uncut, False], begin[:-1]) - uncut[begin[:-1]] == 0
        for i, (a, b) in enumerate(zip(begin[:-1], begin[1:])):
            first = words[coded.indices[a].as_py()]
            if plain[i] and not first[-1:].isspace():
                yield (self._encode(first) if first else b"") + data[int(ends[a + 1]):int(ends[b])].to_pybytes()
            else:
                yield b"".join(map(self._piece, _CUTS.split(texts[i].as_py())))


@lru_cache(maxsize=4)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, kept with its remembered words for as long as the worker process lives."""
    return TokenIds(path)
