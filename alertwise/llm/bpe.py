"""Byte-pair encoding and decoding of texts with a published vocabulary."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from alertwise.functions.shipping import ensure_on_executors

CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 256


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class BytePairEncoder:
    """Encodes text to ids as the tokenizer file states, and ids back to vocabulary strings.

    Covers byte-level vocabularies whose text is normalised by NFC, pattern
    replacement and lower-casing and split by one pattern.  Characters newer
    than Unicode 13 follow Python's character tables, which may order or lower-case
    them otherwise than another library's.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | special).items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = special
        self.special_pattern = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) + ")") if special else None
        # Replacing runs of white space by a space changes no word, since words hold none.
        self.steps = [s for s in definition["normalizer"]["normalizers"] if s.get("pattern") != {"Regex": r"\s+"}]
        self.word_pattern = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.known: dict[str, tuple[int, ...]] = {}

    def normalise(self, text: str) -> str:
        for step in self.steps:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Replace":
                text = regex.sub(step["pattern"]["Regex"], step["content"], text)
            elif step["type"] == "Lowercase":
                # Character by character: a sigma at the end of a word gets no special form.
                text = text.replace("Σ", "σ").lower()
            else:
                raise ValueError(f"unsupported normaliser {step['type']}")
        return text

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            words = self.word_pattern.findall(self.normalise(part))
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for word in set(words).difference(self.known):
                self.known[word] = self.encode_word(word)
            ids.extend(chain.from_iterable(map(self.known.__getitem__, words)))
        return ids

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Merge the symbols of one word, lowest rank first and leftmost among equals.

        The symbols form a doubly linked list, and a queue holds the possible
        merges.  A merge leaves outdated entries in the queue, which are
        recognised by their symbols and skipped.
        """
        symbols = [self.letters[b] for b in word.encode("utf-8")]
        symbols[-1] += self.suffix
        end = len(symbols)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(self.ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = right[i]
            if symbols[i] != pair[0] or j == end or symbols[j] != pair[1]:
                continue
            symbols[i], symbols[j] = pair[0] + pair[1], None
            right[i] = right[j]
            if right[i] != end:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b != end and (symbols[a], symbols[b]) in self.ranks:
                    heapq.heappush(queue, (self.ranks[symbols[a], symbols[b]], a, (symbols[a], symbols[b])))
        return tuple([self.ids[s] for s in symbols if s is not None])

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join([self.strings[i] for i in ids])


_ENCODERS: dict[str, BytePairEncoder] = {}


def shared_encoder(definition: str) -> BytePairEncoder:
    """The encoder of this worker process, which keeps its known words from task to task."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = BytePairEncoder(json.loads(definition))
    return _ENCODERS[definition]


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per document: doc_id, ids (token ids of the whole text) and decoded (their vocabulary strings).

    ``tokenizer`` is the path of a tokenizer file on the submitting machine;
    its content travels to the executors as a broadcast.  Special tokens are
    recognised in the text and none are added.  Null and empty texts give no
    ids.  Repeated rows each give a row; an empty table gives none.
    """
    spark = docs.sparkSession
    ensure_on_executors(spark)
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype="int32")
            values = np.fromiter(chain.from_iterable(ids), dtype="int32", count=ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(ends, values), pa.array(map(encoder.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded string")
