"""Alignment of two tokenizers over a corpus: which tokens of one cover the bytes of which of the other.

Two tokens are linked where their byte ranges in a text overlap.  How often a pair
of token ids is linked in the whole corpus shows which token of one vocabulary
stands for which of the other.

1. Tasks tokenise words once each and look their links up.  The links of many
   documents are sorted by pair, with the second tokenizer's token first, and cut
   by that token into parts.  Each part is a compressed run: its pairs, and the
   documents that hold them.
2. The runs of a part are merged in pieces of bounded size, which gives the count
   of each pair.  Because a token's pairs follow each other, so does its highest count.
3. Each run looks the counts of its pairs up and adds them to its documents.

A very frequent token lies in one part, but the runs of a large part are dealt to
several tasks, so its rows are never in one place; only its counts are.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditscope.llm.tables import checkpointed, read_table, stored
from creditscope.llm.words import slices

PARTS = 32
_ID_BITS = 20                     # of a token id
_PLACES = (1 << _ID_BITS) // PARTS
_HELD_LINKS = 6_000_000
_HELD_DOCUMENTS = 1_000_000
_BLOCK = 1 << 16                  # pairs of a run that are unpacked at once
_TASK_BYTES = 32 << 20            # compressed runs that one task merges
_CACHED_WORDS = 400_000
_LINE_WORDS = 500
_SPACE_MARK = "▁"

#: A single space between two other characters.  Neither tokenizer has a token that goes on after it.
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")

_SIZES = ["n_a", "n_b", "n_groups", "n_links"]
_RUN = ["part", "base", "pairs", "counts", "holders", "docs", "times"]
_ALIGNERS: dict[tuple[str, str], "Aligner"] = {}


class Alignment(NamedTuple):
    """``documents`` has a row for each document, ``pairs`` one for each linked pair of ids in the corpus."""

    documents: DataFrame
    pairs: DataFrame


def _zip(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values))


def _unzip(data, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each pair of ids, by which the pairs of one ``b`` follow each other.

    A part holds every ``PARTS``-th ``b``, as low ids are the frequent ones.
    """
    return ((b % PARTS * _PLACES + b // PARTS) << _ID_BITS | a).astype(np.uint64)


def pair_ids(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of both sides that ``pair_key`` made ``key`` of."""
    place, a = np.divmod(key.astype(np.int64), 1 << _ID_BITS)
    return a, place % _PLACES * PARTS + place // _PLACES


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from letter 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(_SPACE_MARK, " ").encode()


class Aligner:
    """Tokens, groups and links of texts; words that come again are looked up while a cache of bounded size has them."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark fills the cores
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        letters, vocabulary = byte_of_letter(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        spelled = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = list(map(_piece_bytes, spelled))
        self.whole = any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in spelled)   # a piece goes on after a space
        self.lengths = [np.array(list(map(len, side))) for side in (self.a_bytes, self.b_bytes)]
        self.numbers = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.digits = np.array(list(map(len, self.numbers)))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((4, 0), np.int64)            # tokens of both sides, groups and links of each word
        self.first, self.links = np.zeros(1, np.int64), np.empty(0, np.uint64)

    def words_of(self, text: str) -> list[str]:
        return [text] if self.whole else _WORD_GAP.split(text)

    def learn(self, words: set[str]) -> None:
        """Align the words that aren't known yet, many to a line; one that a tokenizer changes gets no number."""
        if len(self.known) > _CACHED_WORDS:
            self.forget()
        new = [w for w in words if w not in self.known]
        alone = [w for w in new if self.whole or w[0].isspace() or w[-1].isspace()]
        together = list(set(new).difference(alone)) if alone else new
        lines = [together[k:k + _LINE_WORDS] for k in range(0, len(together), _LINE_WORDS)] + [[w] for w in alone]
        while lines:
            texts = [" ".join(line) for line in lines]
            a = [code.ids for code in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
            b = self.b.encode(texts, num_threads=1)
            same = [b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == (" " + t).encode()
                    for t, x, y in zip(texts, a, b)]
            self._add(*([x for x, ok in zip(side, same) if ok] for side in (lines, a, b)))
            changed = [line for line, ok in zip(lines, same) if not ok]
            self.known.update((line[0], -1) for line in changed if len(line) == 1)
            lines = [[w] for line in changed if len(line) > 1 for w in line]

    def _add(self, lines: list[list[str]], a: list[list[int]], b: list[list[int]]) -> None:
        """Lay all words end to end and align the tokens of both sides there."""
        words = list(chain.from_iterable(lines))
        if not words:
            return
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        ids = [np.array(list(chain.from_iterable(side))) for side in (a, b)]
        ends = [np.cumsum(length[x]) for length, x in zip(self.lengths, ids)]
        word = [np.searchsorted(word_ends, e) for e in ends]
        begins = [np.concatenate([[0], e])[:-1] for e in ends]
        low, high = np.searchsorted(ends[1], begins[0], "right"), np.searchsorted(begins[1], ends[0], "left")
        n = high - low
        left = np.repeat(np.arange(len(n)), n)
        other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[left]
        links = pair_key(ids[0][left], ids[1][other])
        common = ends[0][ends[1][np.searchsorted(ends[1], ends[0])] == ends[0]]
        # The tokens in printed order: by group, first those of side a.
        group = np.concatenate([np.searchsorted(common, e) for e in ends])
        side = np.repeat([0, 1], list(map(len, ids)))
        order = np.lexsort((side, group))
        group, side, token, owner = group[order], side[order], np.concatenate(ids)[order], np.concatenate(word)[order]
        mark = np.full(len(order), ",")
        mark[:-1][side[1:] > side[:-1]] = "|"
        mark[:-1][group[1:] > group[:-1]] = ";"
        text = "".join(chain.from_iterable(zip(map(self.numbers.__getitem__, token.tolist()), mark.tolist())))
        count = lambda of: np.bincount(of, minlength=len(words))
        cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, self.digits[token] + 1, len(words)))]).astype(np.int64).tolist()
        self.groups.extend(text[i:max(i, j - 1)] for i, j in zip(cuts, cuts[1:]))
        sizes = np.stack([count(word[0]), count(word[1]), count(np.searchsorted(word_ends, common)), count(word[0][left])])
        at = self.sizes.shape[1]
        self.known.update(zip(words, range(at, at + len(words))))
        self.sizes = np.concatenate([self.sizes, sizes], axis=1)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes[3])])
        self.links = np.concatenate([self.links, links])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Sizes and groups of each text, and all links with the number of their text."""
        split = [self.words_of(t) if t else [] for t in texts]
        self.learn(set().union(*split))
        codes = [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in split]
        codes = [code if len(code) and code.min() >= 0 else code[:0] for code in codes]   # one changed word: no tokens
        groups = [hashlib.sha256(";".join(map(self.groups.__getitem__, c.tolist())).encode()).hexdigest() if len(c) else ""
                  for c in codes]
        sizes = np.stack([self.sizes[:, code].sum(axis=1) for code in codes])
        code, text = np.concatenate(codes), np.repeat(np.arange(len(codes)), list(map(len, codes)))
        n = self.sizes[3][code]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[code], n)
        return sizes, groups, self.links[at], np.repeat(text, n)


def _aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each pair of files and process."""
    key = byte_level, pieces
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(*key)
    return _ALIGNERS[key]


def _runs(links: list[np.ndarray], rows: list[np.ndarray]) -> Iterator[tuple]:
    """One run for each part that the links fall in."""
    row = np.concatenate(rows)
    base = int(row.min())
    span = np.uint64(int(row.max()) - base + 1)
    key = np.concatenate(links) * span + (row - base).astype(np.uint64)
    key.sort()
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    times = np.diff(np.append(begins, len(key)))
    pair, doc = np.divmod(key[begins], span)
    first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
    part = (pair[first] >> np.uint64(_ID_BITS)).astype(np.int64) // _PLACES
    holders, counts = np.diff(np.append(first, len(pair))), np.add.reduceat(times, first)
    edges = np.searchsorted(part, np.arange(PARTS + 1))
    first = np.append(first, len(pair))
    for p, (i, j) in enumerate(zip(edges, edges[1:])):
        if j > i:
            docs = slice(first[i], first[j])
            yield (p, base, _zip(pair[first[i:j]]), _zip(counts[i:j].astype(np.int64)), _zip(holders[i:j].astype(np.uint32)),
                   _zip(doc[docs].astype(np.uint32)), _zip(times[docs].astype(np.uint32)))


def _records(schema: pa.Schema, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch with the given columns; the others are NULL."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in schema], schema=schema)


def _aligned(byte_level: str, pieces: str, schema: pa.Schema):
    """Rows of two kinds: the sizes of each document, and runs of links, which have no ``row``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        links, rows, held = [], [], 0

        def packed() -> pa.RecordBatch:
            found = zip(*_runs(links, rows))
            return _records(schema, {name: pa.array(values) for name, values in zip(_RUN, found)})

        for batch in batches:
            for part in slices(batch, size=2 << 20):
                row = part.column("row").to_numpy()
                sizes, groups, link, text = aligner.align(part.column("text").to_pylist())
                yield _records(schema, {"doc_id": part.column("doc_id"), "row": part.column("row"), "groups_sha256": pa.array(groups),
                                        **{name: pa.array(size) for name, size in zip(_SIZES, sizes.T)}})
                links.append(link)
                rows.append(row[text])
                held += len(link)
                if held >= _HELD_LINKS or row[-1] - rows[0][0] >= _HELD_DOCUMENTS:
                    yield packed()
                    links, rows, held = [], [], 0
        if held:
            yield packed()
        aligner.forget()   # the process goes on to other work
    return run


def _blocks(pairs, counts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A run unpacked piece by piece."""
    readers = [zstandard.ZstdDecompressor().stream_reader(x.as_buffer()) for x in (pairs, counts)]
    while data := readers[0].read(8 * _BLOCK):
        yield np.frombuffer(data, np.uint64), np.frombuffer(readers[1].read(len(data)), np.int64)


def merged(runs: list[Iterator[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of keys and counts; equal keys become one with the sum of their counts.

    A heap names the run whose piece ends first.  Every key up to that end is in
    the pieces at hand, so these keys can be summed and passed on.
    """
    held = {k: piece for k, run in enumerate(runs) if (piece := next(run, None)) is not None}
    heap = [(int(keys[-1]), k) for k, (keys, _) in held.items()]
    heapq.heapify(heap)
    while heap:
        end, taken = np.uint64(heap[0][0]), []
        for k, (keys, counts) in held.items():
            cut = int(np.searchsorted(keys, end, "right"))
            taken.append((keys[:cut], counts[:cut]))
            held[k] = keys[cut:], counts[cut:]
        while heap and heap[0][0] <= end:
            _, k = heapq.heappop(heap)
            if (piece := next(runs[k], None)) is None:
                del held[k]
            else:
                held[k] = piece
                heapq.heappush(heap, (int(piece[0][-1]), k))
        keys, counts = map(np.concatenate, zip(*taken))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        yield keys[first], np.add.reduceat(counts, first)


def _count(runs: pa.Table) -> pa.Table:
    """The runs of one group merged into one, without documents."""
    found = list(merged([_blocks(p, c) for p, c in zip(runs["pairs"], runs["counts"])]))
    pairs, counts = map(np.concatenate, zip(*found))
    return pa.table({"part": runs["part"][:1], "pairs": pa.array([_zip(pairs)], pa.binary()),
                     "counts": pa.array([_zip(counts)], pa.binary())})


def _highest(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair has the highest count of its second token; its pairs follow each other."""
    token = pairs >> np.uint64(_ID_BITS)
    first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))


def _contributions(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What each run adds to its documents: links with the highest count, and the sum of counts."""
    rows = []
    if runs.num_rows:
        pairs, counts = (_unzip(totals[c][0].as_buffer(), kind) for c, kind in (("all_pairs", np.uint64), ("counts", np.int64)))
        best = _highest(pairs, counts)
        for base, *packed in zip(*(runs[c] for c in ("base", "pairs", "holders", "docs", "times"))):
            own, holders, doc, times = (_unzip(x.as_buffer(), kind) for x, kind in zip(packed, (np.uint64, *[np.uint32] * 3)))
            at = np.repeat(np.searchsorted(pairs, own), holders)
            sums = np.zeros((2, int(doc.max()) + 1), np.int64)
            np.add.at(sums[0], doc, times * best[at])
            np.add.at(sums[1], doc, times * counts[at])
            rows.append((base.as_py(), _zip(sums[0]), _zip(sums[1])))
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                    ["base", "best", "sum"])


def _summed(added: pa.Table) -> pa.Table:
    """The contributions of all parts to the documents of one bunch."""
    totals = []
    for column in ("best", "sum"):
        arrays = [_unzip(x.as_buffer(), np.int64) for x in added[column]]
        total = np.zeros(max(map(len, arrays)), np.int64)
        for x in arrays:
            total[:len(x)] += x
        totals.append(total)
    row = added["base"][0].as_py() + np.arange(len(totals[0]))
    kept = totals[1] > 0
    return pa.table({"row": row[kept], "n_best": totals[0][kept], "count_sum": totals[1][kept]})


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed pair counts as one row for each pair."""
    for batch in batches:
        for packed in zip(batch.column("pairs"), batch.column("counts")):
            pairs, counts = (_unzip(x.as_buffer(), kind) for x, kind in zip(packed, (np.uint64, np.int64)))
            a, b = pair_ids(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(counts),
                                              pa.array(_highest(pairs, counts))], ["a_id", "b_id", "links", "best"])


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> Alignment:
    """Align a byte-level tokenizer (side a) with a piece tokenizer (side b) over ``documents``.

    Both read each text with a space before it; strings of special tokens are
    plain text.  Returns per document ``doc_id, n_a, n_b`` (tokens), ``n_groups``
    (stretches of bytes where tokens of both sides end together), ``n_links``,
    ``n_best`` (links whose pair has the highest count of its b token, ties
    included), ``count_sum`` (counts of the pairs over all links) and
    ``groups_sha256``; and per pair ``a_id, b_id, links, best``.

    A text that is NULL or empty, or that a tokenizer doesn't give back
    unchanged, has no tokens.  Each row is a document, also where ids repeat or
    are NULL.  Both paths are files that every executor can read.
    """
    numbered = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    schema = StructType().add("doc_id", documents.schema["doc_id"].dataType).add("groups_sha256", "string")
    for name in ["row", *_SIZES, "part", "base"]:
        schema = schema.add(name, "long")
    for name in _RUN[2:]:
        schema = schema.add(name, "binary")
    aligned = stored(numbered.mapInArrow(_aligned(byte_level, pieces, to_arrow_schema(schema)), schema), "aligned")

    runs = aligned.filter("row is null")
    size = sum((F.octet_length(c) for c in _RUN[2:]), F.lit(0))
    tasks = checkpointed(runs.groupBy("part").agg(F.ceil(F.sum(size) / _TASK_BYTES).cast("long").alias("tasks")))
    dealt = runs.join(F.broadcast(tasks), "part").withColumn("task", F.pmod(F.xxhash64("base"), "tasks"))   # PARTS rows
    counted = "part long, pairs binary, counts binary"
    totals = stored(dealt.select("part", "task", "pairs", "counts").groupBy("part", "task").applyInArrow(_count, counted)
                    .groupBy("part").applyInArrow(_count, counted), "pair_counts")

    every = totals.join(F.broadcast(tasks), "part").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    keys = ["part", "task"]
    added = (dealt.select(*keys, "base", "pairs", "holders", "docs", "times").groupBy(*keys)
             .cogroup(every.select(*keys, F.col("pairs").alias("all_pairs"), "counts").groupBy(*keys))
             .applyInArrow(_contributions, "base long, best binary, sum binary")
             .groupBy("base").applyInArrow(_summed, "row long, n_best long, count_sum long"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    results = (aligned.filter("row is not null").select("row", "doc_id", *_SIZES, "groups_sha256").join(added, "row", "left")
               .select("doc_id", *_SIZES, zero("n_best"), zero("count_sum"), "groups_sha256"))
    return Alignment(results, totals.mapInArrow(_spelled, "a_id int, b_id int, links long, best boolean"))


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document under two public tokenizers.

    ``tokenizers`` is the folder of their files; it defaults to the environment
    variable ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                            os.path.join(files, "piece_bpe_32k.model")).documents
