"""Substring deduplication: passages that documents share, also with small changes.

1. Each document is represented by seeds: hashes of five words in a row whose
   least word is the first or the last one.  Whether a run is a seed depends on
   its own words only, and two texts with eight equal words in a row share one.
2. Each seed is also joined with one 6 to 14 seeds further on, which the hashes of
   both choose.  Parts of a passage may stand in different earlier documents,
   which then are the first with all its seeds; the joined seeds across two parts
   lead to the first document that holds the passage as a whole.
3. All occurrences of a seed are matched with its first one in the corpus, so
   the number of matches follows the number of seeds, however often one occurs.
4. Matches of two documents are chained: in both texts they must come in the
   same order, and words between them cost.  A Fenwick tree finds the best
   predecessor of each match.
5. From each chain the words of both texts are aligned to both sides, past
   changed words, until the texts stop being alike.  A passage is kept when it is
   long enough and few words differ.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditscope.llm import postings
from creditscope.llm.tables import read_table, small_side, stored
from creditscope.llm.words import binary_column, mix, shingles, slices, words

SEED_WORDS = 5
#: How many seeds further on the second one of joined seeds is looked for.
JOINED = range(6, 15)
LEAST_WORDS = 50
#: Largest share of an aligned passage that may differ.
DIFFERENT = 0.2

_REACH = 64                       # words beyond the outer seeds of a chain in which its passage may end
_LEAST_SPAN = 12                  # words of the shortest chain that is aligned
_GAP_COST = 0.25                  # for each word between matches, in either text; a match is worth its words
_DROP = 20                        # an alignment ends when so many more words changed than stayed
_BLOCK_WORDS = 128
_CELLS = 1 << 20                  # words compared at once
_WORDS_AT_ONCE = 1 << 22          # of the chains that are aligned together, or one longer chain
_CHAIN = ["a", "b", "a_begin", "a_end", "b_begin", "b_end"]
_PASSAGE = ["doc_id", "begin", "end", "source_id", "source_begin", "source_end", "equal"]
_BYTES_PER_SEED = 7               # two in five words start a seed and joined seeds; for the number of index parts


def _seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and word position of every seed."""
    found = words(texts)
    value, first = shingles(found, SEED_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    place = np.arange(len(value)) - first[text]
    run = found.first[text] + place
    long = np.diff(found.first)[text] >= SEED_WORDS
    value, text, place, run = value[long], text[long], place[long], run[long]
    inner = np.full(len(run), np.iinfo(np.uint64).max, np.uint64)
    for k in range(1, SEED_WORDS - 1):
        np.minimum(inner, found.hashes[run + k], out=inner)
    at = np.flatnonzero(np.minimum(found.hashes[run], found.hashes[run + SEED_WORDS - 1]) <= inner)
    return value[at], text[at], place[at]


def _joined(value: np.ndarray, text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of all joined seeds.  Their hashes are odd, those of single seeds even."""
    n = max(len(value) - JOINED[0], 0)
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for k in JOINED:
        m = max(len(value) - k, 0)
        both = mix(value[:m] + (value[k:] << np.uint64(1)))
        np.minimum(least[:m], np.where(text[:m] == text[k:], both, least[:m]), out=least[:m])
    at = np.flatnonzero(text[:n] == text[JOINED[0]:])
    return mix(least[at]) | np.uint64(1), text[at], place[at]


def _seed_entries(ranges: int):
    def packed(held: list[tuple]) -> pa.RecordBatch:
        value, doc, place = map(np.concatenate, zip(*held))
        return postings.pack(value, doc, place, postings.range_of(value, ranges), ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part in slices(batch):
                single = _seeds(part.column("text"))
                value, text, place = map(np.concatenate, zip((single[0] & ~np.uint64(1), *single[1:]), _joined(*single)))
                held.append((value, part.column("doc_id").to_numpy()[text], place))
                n += len(value)
                if n >= postings.HELD:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)
    return run


def _matches(rows: pa.Table) -> pa.Table:
    """Every occurrence of a seed in another document than its first one, with a place in that first one.

    The second occurrence in a document goes to the second place, and so on;
    after the last place the first one follows again.
    """
    value, doc, place = postings.unpack(rows)
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])])
    value, doc, place = value[new], doc[new], place[new]
    at, edge = np.arange(len(value)), np.concatenate([[True], value[1:] != value[:-1]])
    head = np.flatnonzero(edge)[np.cumsum(edge) - 1]
    begins = np.flatnonzero(edge | np.concatenate([[True], doc[1:] != doc[:-1]]))
    counts = np.diff(np.append(begins, len(value)))
    again, held = at - np.repeat(begins, counts), counts[np.searchsorted(begins, head)]
    other, head = doc[head] != doc, head + again % held
    return pa.table({"a": doc[other], "b": doc[head][other], "x": place[other].astype(np.int32),
                     "y": place[head][other].astype(np.int32), "joined": (value[other] & np.uint64(1)).astype(bool)})


def chains(x: list[int], y: list[int]) -> list[tuple[int, int, int, int]]:
    """``(first x, last x, first y, last y)`` of the chains of matches ``(x, y)``, sorted by ``x``.

    A chain rises in both coordinates and is worth ``SEED_WORDS`` a match less
    ``_GAP_COST`` for each word passed in either text.  As this cost is the
    difference of two sums, the best predecessor is the largest value among
    smaller ``y``, which a Fenwick tree of maxima gives.  Each match goes to one
    chain, the most valuable first.
    """
    n = len(x)
    rank = [0] * n
    for r, i in enumerate(sorted(range(n), key=lambda i: (y[i], -x[i])), 1):
        rank[i] = r
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (n + 1)
    worth, before = [0.0] * n, [-1] * n
    for i in range(n):
        reach, best, r = _GAP_COST * (x[i] + y[i]), (-1e18, -1), rank[i] - 1
        while r > 0:
            if tree[r] > best:
                best = tree[r]
            r &= r - 1
        worth[i] = SEED_WORDS
        if best[0] > reach:
            worth[i] += best[0] - reach
            before[i] = best[1]
        entry, r = (worth[i] + reach, i), rank[i]
        while r <= n:
            if entry > tree[r]:
                tree[r] = entry
            r += r & -r
    used, found = [False] * n, []
    for last in sorted(range(n), key=lambda i: -worth[i]):
        i = last
        while i >= 0 and not used[i]:
            used[i], first = True, i
            i = before[i]
        if i != last:
            found.append((x[first], x[last], y[first], y[last]))
    return found


def _long_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains that can belong to a passage of the least length, as word ranges of both texts."""
    for batch in batches:
        rows = []
        for a, b, matches in zip(*(batch.column(c) for c in ("a", "b", "matches"))):
            inner = matches.values
            x, y = inner.field("x").to_pylist(), inner.field("y").to_pylist()
            joined = [i for i, far in zip(x, inner.field("joined").to_pylist()) if far]
            for x0, x1, y0, y1 in chains(x, y):
                if x1 - x0 + SEED_WORDS >= _LEAST_SPAN or bisect_left(joined, x0) < bisect_right(joined, x1):
                    rows.append((a.as_py(), b.as_py(), x0, x1 + SEED_WORDS, y0, y1 + SEED_WORDS))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(6)],
                                         _CHAIN)


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text as 32-bit hashes, in blocks."""
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            short = (found.hashes >> np.uint64(32)).astype(np.uint32)
            blocks = -(-np.diff(found.first) // _BLOCK_WORDS)
            text = np.repeat(np.arange(len(blocks)), blocks)
            number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            first = np.append(found.first[text] + number * _BLOCK_WORDS, len(short))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), pa.array(number), binary_column(short, first)],
                ["doc", "block", "words"])


def differences(a: np.ndarray, b: np.ndarray) -> int:
    """Words to insert and delete to turn ``a`` into ``b``.

    What remains equal is the longest common subsequence.  One row of its table
    is a whole number with a bit for each word of ``b``: a bit is clear where
    the length grows, so a row follows from the last one by a few operations.
    """
    if np.array_equal(a, b):
        return 0
    places: dict[int, int] = {}
    for j, word in enumerate(b.tolist()):
        places[word] = places.get(word, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for word in a.tolist():
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(a) + len(b) - 2 * (len(b) - row.bit_count())


def _equal_words(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words of ``a`` from each ``i`` on equal those of ``b`` from ``j`` on, up to the first other one."""
    length, going, step = np.zeros(len(i), np.int64), np.arange(len(i)), 4
    while len(going):
        ahead = np.arange(step)
        same = a[np.minimum((i + length)[going, None] + ahead, len(a) - 1)] == \
            b[np.minimum((j + length)[going, None] + ahead, len(b) - 1)]
        whole = same.all(axis=1)
        length[going] += np.where(whole, step, same.argmin(axis=1))
        going = going[whole]
        step = max(4, min(8 * step, _CELLS // max(len(going), 1)))
    return length


def alike(a: np.ndarray, b: np.ndarray, start: np.ndarray, size: np.ndarray, cost: int) -> np.ndarray:
    """How many words of ``a`` and of ``b`` are alike from each ``start`` on, past changed words.

    ``start`` and ``size`` have a row for each pair of texts, which lie in ``a`` and ``b``
    with a word after each that the other array lacks: the place in both and the words
    left there.  An equal word counts one, an inserted or deleted one takes ``cost``; the
    best total ends the passage.  For each number of changes only the furthest place on
    each diagonal is kept, and none that fell ``_DROP`` below the best.
    """
    best, end, changes = np.zeros(len(start), np.int64), np.zeros((len(start), 2), np.int64), 0
    pair, diagonal, i = np.arange(len(start)), np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    while len(pair):
        i = i + _equal_words(a, b, start[pair, 0] + i, start[pair, 1] + i - diagonal)
        total = (2 * i - diagonal - changes) // 2 - cost * changes
        order = np.lexsort((-total, pair))                  # stable: of equal totals the lowest diagonal
        top = order[np.flatnonzero(np.diff(pair[order], prepend=-1))]
        top = top[total[top] > best[pair[top]]]
        best[pair[top]] = total[top]
        end[pair[top], 0], end[pair[top], 1] = i[top], (i - diagonal)[top]
        kept = total > best[pair] - _DROP * cost
        pair, diagonal, i = pair[kept], diagonal[kept], i[kept]
        deleted, inserted = i < size[pair, 0], i - diagonal < size[pair, 1]
        pair = np.concatenate([pair[inserted], pair[deleted]])
        diagonal = np.concatenate([diagonal[inserted] - 1, diagonal[deleted] + 1])
        i = np.concatenate([i[inserted], i[deleted] + 1])
        key = pair << 32 | diagonal + (1 << 31)
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        i = np.maximum.reduceat(i[order], first) if len(first) else i
        pair, diagonal, changes = pair[order][first], diagonal[order][first], changes + 1
    return end


def _next_run(a: list[int], b: list[int]) -> tuple[int, int] | None:
    """The first run of ``SEED_WORDS`` words of ``a`` that is in ``b`` too, and its place there."""
    runs = lambda text: zip(*(text[k:] for k in range(SEED_WORDS)))
    places: dict[tuple, int] = {}
    for j, run in enumerate(runs(b)):
        places.setdefault(run, j)
    return next(((i, places[run]) for i, run in enumerate(runs(a)) if run in places), None)


def _in_line(texts: list[np.ndarray], between: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array with the word ``between`` around each, and where each begins."""
    parts = [np.array([between], np.uint64)]
    for text in texts:
        parts += [text.astype(np.uint64), parts[0]]
    return np.concatenate(parts), 1 + np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])


def passages_along(a: list[np.ndarray], b: list[np.ndarray], begin: list[tuple[int, int]],
                   end: list[tuple[int, int]]) -> list[tuple]:
    """``(chain, begin, end, begin in b, end in b, equal)`` of the passages on chains of two texts each."""
    (x, x_first), (y, y_first) = _in_line(a, 1 << 32), _in_line(b, 1 << 33)
    first, size = np.stack([x_first, y_first], 1), np.array([(len(p), len(q)) for p, q in zip(a, b)])
    place, found, going = np.array(begin), [], np.arange(len(a))
    while len(going):
        right, asked = np.zeros_like(place), going
        for cost in (1, 2):     # with 2, never more than a fifth differs
            at, unsettled = place[asked], []
            left = alike(x[::-1], y[::-1], (len(x), len(y)) - first[asked] - at, at, cost)
            right[asked] = alike(x, y, first[asked] + at, size[asked] - at, cost)
            for c, (i0, k0), (i1, k1) in zip(asked.tolist(), (at - left).tolist(), (at + right[asked]).tolist()):
                total = i1 - i0 + k1 - k0
                if total * (1 + DIFFERENT) / 2 < LEAST_WORDS:     # too short, and a higher cost only shortens it
                    continue
                if i1 - i0 >= LEAST_WORDS and abs((i1 - i0) - (k1 - k0)) <= DIFFERENT * total:
                    changes = differences(a[c][i0:i1], b[c][k0:k1])
                    if changes <= DIFFERENT * total:
                        found.append((c, i0, i1, k0, k1, 1 - changes / total))
                        continue
                unsettled.append(c)
            asked = np.array(unsettled, np.int64)
        place, further = place + np.maximum(right, 1), []
        for c in going.tolist():
            i, k = place[c].tolist()
            following = _next_run(a[c][i:end[c][0]].tolist(), b[c][k:end[c][1]].tolist())
            if following is not None:
                place[c] += following
                further.append(c)
        going = np.array(further, np.int64)
    return found


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each chain, with the share of equal words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        chained, texts, first = batch.select(_CHAIN).to_pylist(), {}, {}
        parts, lists = batch.column("parts").flatten(), batch.column("parts").offsets.to_numpy()
        held = parts.field("words")
        _, ends, content = held.buffers()
        word = np.frombuffer(ends, np.int32)[held.offset:held.offset + len(held) + 1] // 4
        begins = lists - lists[0]
        middle = begins[:-1] + np.add.reduceat(pc.equal(parts.field("side"), "a").to_numpy(False), begins[:-1], dtype=int)
        block, content = parts.field("block").to_numpy(), np.frombuffer(content, np.uint32)
        for s, low, high in (("a", begins[:-1], middle), ("b", middle, begins[1:])):
            texts[s] = [content[i:j] for i, j in zip(word[low], word[high])]
            first[s] = (block[low] * _BLOCK_WORDS).tolist()
        places = {e: [(r[f"a_{e}"] - i, r[f"b_{e}"] - k) for r, i, k in zip(chained, first["a"], first["b"])] for e in ("begin", "end")}
        cuts = [0, *(np.flatnonzero(np.diff(word[begins[1:]] // _WORDS_AT_ONCE)) + 1).tolist(), len(chained)]
        rows = []
        for low, high in zip(cuts, cuts[1:]):
            some = slice(low, high)
            for c, i, j, k, m, equal in passages_along(texts["a"][some], texts["b"][some], places["begin"][some], places["end"][some]):
                c += low
                rows.append((chained[c]["a"], first["a"][c] + i, first["a"][c] + j,
                             chained[c]["b"], first["b"][c] + k, first["b"][c] + m, equal))
        kinds = [pa.int64()] * 6 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds)], _PASSAGE)


def _each_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each document without those inside a passage from the same or an earlier source."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            open_ones: list[dict] = []
            for p in sorted(row["found"], key=lambda p: (p["begin"], -p["end"], p["source_id"])):
                open_ones = [q for q in open_ones if q["end"] > p["begin"]]
                if not any(p["end"] <= q["end"] and q["source_id"] <= p["source_id"] for q in open_ones):
                    open_ones.append(p)
                    rows.append({"doc_id": row["doc_id"], **p})
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.float64() if c == "equal" else pa.int64())
                                          for c in _PASSAGE], _PASSAGE)


def shared_passages(documents: DataFrame) -> DataFrame:
    """Passages of at least 50 words that stand in an earlier document too.

    Returns ``doc_id, begin, end`` (word positions), the same of the earlier
    document (``source_id, source_begin, source_end``; the one with the least id
    that has its seeds) and ``equal``, the share of words that agree.  Upper
    case A-Z and white space don't matter.  Rows without ``doc_id`` or words are
    left out; repeated rows are one document.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = postings.ranges_for(spark, size / _BYTES_PER_SEED)
    matches = (texts.mapInArrow(_seed_entries(ranges), postings.SCHEMA)
               .groupBy("part").applyInArrow(_matches, "a long, b long, x int, y int, joined boolean"))
    pairs = matches.groupBy("a", "b").agg(F.sort_array(F.collect_set(F.struct("x", "y", "joined"))).alias("matches"))
    bounds = ["a_begin", "a_end", "b_begin", "b_end"]
    long = stored(pairs.mapInArrow(_long_chains, ", ".join(f"{c} long" for c in ["a", "b", *bounds])), "chains")
    return _align(texts, long, bounds)


def _align(texts: DataFrame, long: DataFrame, bounds: list[str]) -> DataFrame:
    """Bring the words of both sides of each chain together, block by block, and align them."""
    block = lambda word: F.floor(word / F.lit(_BLOCK_WORDS)).cast("long")
    side = lambda s: long.select("a", "b", *bounds, F.lit(s).alias("side"), F.col(s).alias("doc"), F.explode(F.sequence(
        block(F.greatest(F.lit(0), F.col(f"{s}_begin") - _REACH)), block(F.col(f"{s}_end") + _REACH))).alias("block"))
    ids = stored(long.select("a").union(long.select("b")).distinct().withColumnRenamed("a", "doc_id"), "chained")
    blocks = (texts.join(small_side(ids, ids.count()), "doc_id", "left_semi")
              .mapInArrow(_word_blocks, "doc long, block long, words binary")
              .dropDuplicates(["doc", "block"]))
    schema = "doc_id long, begin long, end long, source_id long, source_begin long, source_end long, equal double"
    found = (side("a").unionByName(side("b")).join(blocks, ["doc", "block"])
             .groupBy("a", "b", *bounds).agg(F.sort_array(F.collect_list(F.struct("side", "block", "words"))).alias("parts"))
             .mapInArrow(_aligned, schema))
    return (found.groupBy("doc_id").agg(F.collect_set(F.struct(*_PASSAGE[1:])).alias("found"))
            .mapInArrow(_each_once, schema))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Shared passages of all documents."""
    return shared_passages(read_table(spark, folder, "documents"))
