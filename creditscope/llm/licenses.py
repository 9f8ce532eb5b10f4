"""License scan: find known license notices inside documents.

A notice of ``s`` word shingles lies whole in one of the overlapping windows of
``3 s`` shingles that start every ``s``, also when words were inserted that make
it up to twice as long.  Windows with enough shingles of any notice are compared
by MinHash bands, which retrieve the notices that may stand there; exact shingle
containment then decides.  Licenses share much of their wording, so of several
notices that fit one place the best-fitting one counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditscope.llm.tables import read_table
from creditscope.llm.words import distinct_shingles, mix, shingles, slices, words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Highest chance that the bands miss a notice with the least containment asked for.
MISS = 1e-6

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met")
_BSD_2 = (f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
          "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
          "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
          "distribution.")
_ENDORSE = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_GNU = (("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")),
        ("AGPL", "Affero General", ("3",)))
_CC = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, versions in _GNU:
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            terms = f"under the terms of the GNU {name} Public License"
            yield f"{spdx}-only", f"This work is licensed under the GNU {name} Public License, version {version}."
            yield f"{spdx}-only", f"{terms} version {version} as published by the Free Software Foundation"
            yield f"{spdx}-only", f"{terms} as published by the Free Software Foundation, version {version} of the License"
            yield f"{spdx}-or-later", (f"{terms} as published by the Free Software Foundation, either version {version} of the "
                                       "License, or (at your option) any later version")


#: Short notices by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *sorted(_gnu_notices(), key=lambda notice: not notice[0].startswith("GPL-3.0-only")),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_ENDORSE}"),
    ("BSD-3-Clause", _ENDORSE),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
      for short, name in _CC for version, scope in (("4.0", "International"), ("3.0", "Unported"))),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short, _ in _CC for version in ("4.0", "3.0")),
)


def bands_needed(least_similarity: float, miss: float = MISS) -> int:
    """Bands of one MinHash each, so that windows of that Jaccard similarity collide but for a chance of ``miss``."""
    return 1 if least_similarity >= 1 else math.ceil(math.log(miss) / math.log1p(-least_similarity))


class _Retrieval:
    """MinHash bands of the notices with the same number of shingles."""

    def __init__(self, size: int, notices: list[tuple[int, np.ndarray]]):
        self.size = size
        common = math.ceil(CONTAINMENT * size)
        self.common = common
        self.bands = bands_needed(common / (4 * size - common))
        self.factors = mix(np.arange(1, self.bands + 1, dtype=np.uint64)) | np.uint64(1)
        self.numbers = [k for k, _ in notices]
        self.minima = np.array([[(values * f).min() for f in self.factors] for _, values in notices])

    def candidates(self, values: np.ndarray, first: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Notice, and first and last shingle of each window that shares a band with it.

        ``known`` holds the places of shingles that any notice has.
        """
        text = np.searchsorted(first, known, "right") - 1
        block = (known - first[text]) // self.size
        begins = np.unique(np.concatenate([(first[text] + (block - k) * self.size)[block >= k] for k in range(3)]))
        ends = np.minimum(begins + 3 * self.size, first[np.searchsorted(first, begins, "right")])
        enough = np.searchsorted(known, ends) - np.searchsorted(known, begins) >= self.common
        for begin, end in zip(begins[enough].tolist(), ends[enough].tolist()):
            least = (values[begin:end, None] * self.factors).min(axis=0)
            for k in np.flatnonzero((self.minima == least).any(axis=1)):
                yield self.numbers[k], begin, end


def _places(common: np.ndarray, order: np.ndarray, values: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, int]]:
    """The shingles ``common`` to a window and a notice, for each place where the notice stands, and how many differ.

    ``order`` is their order in the notice: where it starts anew, so does the notice.
    """
    least, whole = math.ceil(CONTAINMENT * size), len(np.unique(values[common]))
    if whole < least:
        return
    parts = np.split(common, np.flatnonzero(np.abs(np.diff(common - order)) > size / 2) + 1)
    fitting = [(part, n) for part in parts if (n := len(np.unique(values[part]))) >= least]
    yield from fitting or [(common, whole)]


def find_notices(texts: pa.Array, notices: Sequence[tuple[str, str]] = NOTICES) -> list[tuple[int, int, float, str]]:
    """``(text, notice, containment, passage)`` of each place where a notice stands, in text order.

    Of places that overlap, also those of several notices, the one with the most
    shingles of its notice stays.
    """
    templates = words(pa.array([text for _, text in notices], pa.string()), "letters")
    value, at = distinct_shingles(templates, SHINGLE_WORDS)
    sets = [value[low:high] for low, high in zip(at, at[1:])]
    value, at = shingles(templates, SHINGLE_WORDS)
    orders = [{v: k for k, v in reversed(list(enumerate(value[low:high].tolist())))} for low, high in zip(at, at[1:])]
    found = words(texts, "letters")
    values, first = shingles(found, SHINGLE_WORDS)
    known = np.flatnonzero(np.isin(values, value))
    if not len(known):
        return []
    places = []
    for size in sorted({len(s) for s in sets if len(s)}):
        group = _Retrieval(size, [(k, s) for k, s in enumerate(sets) if len(s) == size])
        for notice, low, high in group.candidates(values, first, known):
            shared = low + np.flatnonzero(np.isin(values[low:high], sets[notice]))
            order = np.array([orders[notice][v] for v in values[shared].tolist()], np.int64)
            for common, n in _places(shared, order, values, size):
                text = int(np.searchsorted(first, low, "right")) - 1
                word = found.first[text] + common - first[text]
                last = min(word[-1] + SHINGLE_WORDS, found.first[text + 1]) - 1
                places.append((text, notice, int(found.begin[word[0]]), int(found.end[last]), n / size, n))
    best: list[tuple] = []      # in text order and without overlaps
    for place in sorted(set(places), key=lambda p: (-p[5], -p[4], p[3] - p[2], p)):
        k = bisect_left(best, place[2], key=lambda p: p[2])
        if (k == 0 or best[k - 1][3] <= place[2]) and (k == len(best) or place[3] <= best[k][2]):
            best.insert(k, place)
    return [(text, notice, share, bytes(found.data[begin:end]).decode()) for text, notice, begin, end, share, _ in best]


def scan_licenses(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """``(doc_id, license, notice, containment, passage)`` for every notice found in ``documents``.

    ``notices`` holds pairs of license and text, a short list that each task
    keeps.  Upper case, punctuation and line breaks don't matter, and up to a
    fifth of a notice's shingles may differ; of several notices that fit one
    place the best-fitting one counts.  A notice of fewer than five words
    is found only where it is the whole text.  NULL and empty texts have none.
    """
    notices = list(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = find_notices(part.column("text"), notices)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                     pa.array([notices[r[1]][0] for r in rows], pa.string()),
                     pa.array([notices[r[1]][1] for r in rows], pa.string()),
                     pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.string())],
                    ["doc_id", "license", "notice", "containment", "passage"])

    schema = documents.select("doc_id").schema
    for name, kind in (("license", "string"), ("notice", "string"), ("containment", "double"), ("passage", "string")):
        schema = schema.add(name, kind)
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
