"""Language of web pages: text likelihoods fused with what markup, address and host say.

The text model holds letter frequencies of each language, counted over all
labelled documents.  A page's text alone gives a first distribution over
languages.  Summing these by declared markup language, by address suffix and by
host shows what each of them is worth as evidence, also where pages declare a
wrong language.  Host priors are smoothed through a hierarchy: a host with few
pages leans on its domain, and a domain on the whole crawl.  Bayes' rule joins
all evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditscope.llm.tables import read_table, stored
from creditscope.llm.url_filter import url_host
from creditscope.llm.words import mix, slices, text_bytes

PLACES = 1 << 14
#: Pages that a host or domain must have to weigh as much as the level above it.
PRIOR_PAGES = 10.0
#: Share of a text's letter runs that counts as independent evidence (each letter is in three runs).
TEXT_WEIGHT = 1 / 3

_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
_LOWER = np.array([c + 32 if 65 <= c <= 90 else 32 if c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256)], np.uint32)


class TextModel(NamedTuple):
    """Log frequencies of hashed letter runs (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray


def _letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes, of which no two are blanks, and the text that each belongs to."""
    data, first = text_bytes(texts)
    letters = _LOWER[data]
    runs = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) if len(letters) > 2 else letters[:0]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    blanks = (letters == 32).astype(np.uint8)
    kept = (text[:len(runs)] == text[2:]) & (blanks[:-2] + blanks[1:-1] + blanks[2:] < 2) if len(runs) else np.zeros(0, bool)
    return (mix(runs[kept].astype(np.uint64)) % np.uint64(PLACES)).astype(np.int64), text[:len(runs)][kept]


def fit_text_model(documents: DataFrame) -> TextModel:
    """Letter frequencies from all documents with a ``lang``; the number of languages is taken as small."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                runs, text = _letter_runs(part.column("text"))
                code = part.column("lang").dictionary_encode()
                names = code.dictionary.to_pylist()
                at = code.indices.to_numpy()[text].astype(np.int64) * PLACES + runs
                for name, counts in zip(names, np.bincount(at, minlength=len(names) * PLACES).reshape(-1, PLACES)):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(place), pa.string()), pa.array(place), pa.array(counts[place])],
                                             ["lang", "place", "n"])

    counts = (documents.filter("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(counted, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")))
    table = counts.toArrow()   # at most PLACES rows a language
    languages = sorted(set(table["lang"].to_pylist()))
    number = np.ones((PLACES, max(1, len(languages))))
    at = {name: k for k, name in enumerate(languages)}
    number[table["place"].to_numpy(), [at[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    return TextModel(languages or ["und"], np.log(number / number.sum(axis=0)))


def text_evidence(texts: pa.Array, model: TextModel) -> np.ndarray:
    """Log likelihood of each text in each language, less that of the best one."""
    runs, text = _letter_runs(texts)
    total = np.stack([np.bincount(text, w, minlength=len(texts)) for w in model.weights.T[:, runs]], axis=1) * TEXT_WEIGHT
    return total - total.max(axis=1, keepdims=True)


def _normal(logs: Column) -> Column:
    """Shares of 1 from log weights."""
    top = F.array_max(logs)
    powers = F.transform(logs, lambda v: F.exp(v - top))
    return F.transform(powers, lambda v: v / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _sums(rows: DataFrame, key: str, languages: int, out: str) -> DataFrame:
    """Sum of the text-only distributions of all rows with the same key."""
    return rows.groupBy(key).agg(F.array(*[F.sum(F.get("by_text", F.lit(k))) for k in range(languages)]).alias(out))


def _smoothed(counts: str, above: str) -> Column:
    """Distribution of a level: its own counts, and the level above with the weight of ``PRIOR_PAGES`` pages."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, above, lambda n, p: (n + PRIOR_PAGES * p) / (total + PRIOR_PAGES))


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """``(page_id, host, declared, text_lang, lang, probability)``, one row per row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Whatever a page lacks (text,
    markup language, a readable address) is no evidence; a page that lacks all
    gets the most frequent language.
    """
    k, names = len(model.languages), F.array(*map(F.lit, model.languages))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                logs = text_evidence(part.column("text"), shared.value)
                lists = pa.ListArray.from_arrays(np.arange(len(logs) + 1, dtype=np.int32) * k, pa.array(logs.ravel()))
                yield part.drop_columns(["text"]).append_column("text_logs", lists)

    host = url_host(F.col("url"))
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    parts = pages.select("page_id", host.alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
                         F.regexp_replace("html", _HIDDEN, " ").alias("text"))
    schema = parts.drop("text").schema.add("text_logs", T.ArrayType(T.DoubleType()))
    rows = stored(parts.mapInArrow(read, schema), "languages").withColumn("by_text", _normal(F.col("text_logs")))
    rows = (rows.withColumn("domain", F.substring_index("host", ".", -2))
            .withColumn("suffix", F.substring_index("host", ".", -1)))

    whole = _sums(rows.withColumn("all", F.lit(0)), "all", k, "n")
    crawl = (whole.select("n").first() or [[1.0] * k])[0]
    overall = F.array(*[F.lit((n + 1) / (sum(crawl) + k)) for n in crawl])
    hosts = _sums(rows, "host", k, "host_n").withColumn("domain", F.substring_index("host", ".", -2))
    priors = (hosts.join(_sums(rows, "domain", k, "domain_n"), "domain").withColumn("overall", overall)
              .withColumn("domain_prior", _smoothed("domain_n", "overall"))
              .select("host", _smoothed("host_n", "domain_prior").alias("prior")))
    likelihood = lambda n: F.zip_with(_smoothed(n, "overall"), "overall", lambda p, q: F.log(p / q))
    said = lambda key: _sums(rows, key, k, "n").withColumn("overall", overall).select(
        key, F.when(F.col(key) == "", F.array_repeat(F.lit(0.0), k)).otherwise(likelihood("n")).alias(f"{key}_logs"))

    fused = rows.join(priors, "host").join(said("declared"), "declared").join(said("suffix"), "suffix")
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    logs = add(add(F.col("text_logs"), F.transform("prior", lambda p: F.log(p))), add(F.col("declared_logs"), F.col("suffix_logs")))
    best = lambda shares: F.get(names, F.array_position(shares, F.array_max(shares)).cast("int") - 1)
    return (fused.withColumn("shares", _normal(logs))
            .select("page_id", "host", "declared", F.when(F.array_min("text_logs") < 0, best(F.col("by_text"))).alias("text_lang"),
                    best(F.col("shares")).alias("lang"), F.array_max("shares").alias("probability")))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, with the text model of all documents."""
    model = fit_text_model(read_table(spark, folder, "documents"))
    return identify_languages(read_table(spark, folder, "pages"), model)
