"""Packing of tokenised documents into training sequences along a space-filling curve.

Each document's tokens are hashed into a vector, projected to a few dimensions
and placed on a Hilbert curve.  Documents are sorted along the curve over the
whole corpus and laid end to end; the line of tokens is cut every 4096.  So
neighbours on the curve, which use similar words, share sequences, and only the
last sequence can have room left.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm.tables import read_table, running_total, stored
from creditscope.llm.words import binary_column, mix, slices

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
DIMENSIONS, BITS = 4, 12
_BUCKETS = 1 << 10
_CACHED_WORDS = 600_000
_LINE_WORDS = 500
_MARKS = string.punctuation.replace("'", "")   # an apostrophe and the letters after it are one token run
_DOTTED_I = "\u0130"                           # its small letter is an i and a mark

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f"[^{_SPACE}]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"   # str.split() parts words there, the tokenizer doesn't

_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, for a tokenizer that drops white space and joins nothing across it.

    Each word is encoded once per task while it stays in a cache of bounded
    size.  New words of letters only are encoded many to a line, which the ids
    that end a word part again.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [(_CHUNKS.findall(t) if any(c in t for c in _SEPARATORS) else t.split()) if t else [] for t in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        self._learn(self._new(set().union(*split)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _new(self, words: set[str]) -> set[str]:
        return set(filterfalse(self.known.__contains__, words))

    def _learn(self, words: set[str]) -> None:
        """Encode new words; marks after letters are a token run of their own."""
        letters = set(filter(str.isalpha, words))
        ended = {w: stem for w in words - letters if (stem := w.rstrip(_MARKS)).isalpha() and _DOTTED_I not in stem}
        letters = list(self._new(letters.union(ended.values())))
        lines = [letters[k:k + _LINE_WORDS] for k in range(0, len(letters), _LINE_WORDS)]
        for line, code in zip(lines, self._ids([" ".join(line) for line in lines])):
            ends = np.flatnonzero(self.ends_word[code]) + 1
            if len(ends) == len(line):
                data, cuts = code.tobytes(), [0, *(4 * ends).tolist()]
                self.known.update(zip(line, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
        single = self._new(words.union(letters, (w[len(stem):] for w, stem in ended.items())).difference(ended))
        self.known.update(zip(single, (code.tobytes() for code in self._ids(list(single)))))
        for word, stem in ended.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(code.ids, "<u4") for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points`` (whole coordinates from 0 to ``2**bits - 1``).

    Points that follow each other on the curve are neighbours in space.
    """
    x = [column.astype(np.int64) for column in np.asarray(points).T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            upper = (x[k] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[k] = x[k] ^ swap
            x[0] = x[0] ^ np.where(upper, low, swap)
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = turn ^ np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | (column ^ turn) >> level & 1
    return key


def _directions() -> np.ndarray:
    """Fixed pseudo-random direction of each bucket of the hashed vector."""
    numbers = mix(np.arange(1, _BUCKETS * DIMENSIONS + 1, dtype=np.uint64))
    return (numbers.astype(np.float64) / 2.0 ** 63 - 1).reshape(_BUCKETS, DIMENSIONS)


def curve_places(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents, from the tokens they use; ``ids[first[i]:first[i + 1]]`` are those of one."""
    directions = _directions()
    places = np.zeros((len(first) - 1, DIMENSIONS))
    for k, (low, high) in enumerate(zip(first, first[1:])):
        vector = np.bincount(mix(ids[low:high].astype(np.uint64)) % np.uint64(_BUCKETS), minlength=_BUCKETS)
        places[k] = np.sqrt(vector) @ directions
    length = np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-12)
    return hilbert_key(np.minimum((places / length + 1) / 2 * (1 << BITS), (1 << BITS) - 1))


def tokenise(documents: DataFrame, tokenizer: str, end: int = END_OF_TEXT) -> DataFrame:
    """``(doc_id, place, doc_tokens, ids)``: token ids with ``end`` after each text, and its place on the curve.

    ``ids`` holds little-endian unsigned 32-bit numbers; NULL counts as an empty
    text.  ``tokenizer`` is a file that every executor can read.
    """
    closing = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, size=1 << 20):
                codes = [code + closing for code in encoder.encode(part.column("text").to_pylist())]
                first = np.concatenate([[0], np.cumsum([len(code) // 4 for code in codes])])
                ids = np.frombuffer(b"".join(codes), "<u4")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(curve_places(ids, first)), pa.array(np.diff(first)),
                     binary_column(ids, first)], ["doc_id", "place", "doc_tokens", "ids"])
        encoder.known.clear()   # the process goes on to other work

    schema = documents.select("doc_id").schema.add("place", "long").add("doc_tokens", "long").add("ids", "binary")
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A piece is the part of one document in one sequence: its ``length`` ids from
    ``start`` on stand at ``offset`` of the sequence.  Every sequence but the
    last holds ``size`` ids.  Rows that repeat a document are packed again.
    """
    coded = stored(tokenise(documents, tokenizer).withColumn("row", F.monotonically_increasing_id()), "tokens")
    line = running_total(coded.select("place", "row", "doc_tokens"), ["place", "row"], "at", "doc_tokens")
    number = lambda value: F.floor(value / F.lit(size)).cast("long")
    cut = (coded.drop("place", "doc_tokens").join(line, "row")
           .withColumn("sequence_id", F.explode(F.sequence(number(F.col("at")), number(F.col("at") + F.col("doc_tokens") - 1)))))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * size)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * size)
    return (cut.withColumn("start", begin - F.col("at")).withColumn("length", end - begin)
            .withColumn("offset", begin - F.col("sequence_id") * size)
            .select("doc_id", "start", "length",
                    F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
                    "doc_tokens", "sequence_id", "offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids, documents)``: the whole sequences, with the start of each document's piece."""
    part = F.struct("offset", "doc_id", "start", "length", "ids")
    placed = pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(part)).alias("parts"))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda ids, p: F.concat(ids, p["ids"]))
    return placed.select("sequence_id", "length", joined.alias("ids"),
                         F.transform("parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["offset"].alias("offset"),
                                                                 p["start"].alias("start"), p["length"].alias("length")))
                         .alias("documents"))


def document_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of the corpus lies, with a checksum for each piece.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    pieces = pack(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
