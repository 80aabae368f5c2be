"""Identify the language of texts from the text and from where it came.

A text's letters give the likelihood of each language.  Three more pieces of
evidence join it by Bayes' rule: the language that the markup or the delivery
declares, as far as declarations prove right in this collection; the suffix of
the address; and the host, whose prior is smoothed towards that of its suffix,
and that towards the whole collection.  All of them are grouped counts over
every text, so no table of languages per host has to be supplied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrends.llm.sampling import hashed_sample
from viewtrends.llm.words import chunks, slices
from viewtrends.operators.sizing import broadcast_if_small, materialize

SAMPLE_PER_LANGUAGE = 400  # texts that the letter model is fitted on
SAMPLE_CHARS = 5_000  # of each of them

_BUCKETS = 1 << 16
_SMOOTHING = 0.05
# Letters repeat each other's evidence: the trigrams of a text count as this share of as many independent ones.
_TRIGRAM_WEIGHT = 0.2
_PRIOR_ROWS = 20.0  # rows at which a host's (or suffix's) own counts weigh as much as what they are smoothed towards

# A text is rejected if letters in random order explain it better by this many nats; a few odd words do not reach it.
_REJECTED_BELOW = -10.0

# ASCII letters in lower case; all else in ASCII parts words.  Other letters keep their UTF-8 bytes.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else 32 if b < 128 else b for b in range(256))


def _trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams of all texts, each within a word and its
    borders, and the text each belongs to."""
    encoded = [b" " + (t or "").lower().encode("utf-8", "replace").translate(_LETTERS) + b"  " for t in texts]
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(e) for e in encoded])[:-2]
    a, b, c = data[:-2], data[1:-1], data[2:]
    whole = b != 32
    grams = ((a * 961 + b * 31 + c) * np.uint32(2654435761) >> np.uint32(16))[whole]
    return grams, owner[whole]


@dataclass(frozen=True)
class LetterModel:
    """Log probabilities of trigram buckets: a row for each language, and one
    for letters without order, which a text must beat to count as language."""

    languages: tuple[str, ...]
    table: np.ndarray

    def score(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text in each language over that of letters
        without order, and how many trigrams it has."""
        scores, counts = [], []
        for first, last in chunks(texts):
            grams, owner = _trigrams(texts[first:last])
            counts.append(np.bincount(owner, minlength=last - first))
            scores.append(np.stack([np.bincount(owner, weights=row[grams], minlength=last - first) for row in self.table], axis=1))
        return np.concatenate([np.zeros((0, len(self.table))), *scores]), np.concatenate([np.zeros(0, np.int64), *counts])


def _letter_counts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each trigram bucket and each byte occurs."""
    letters = np.frombuffer(b" ".join(t.lower().encode("utf-8", "replace").translate(_LETTERS) for t in texts), dtype=np.uint8)
    return np.bincount(_trigrams(texts)[0], minlength=_BUCKETS), np.bincount(letters, minlength=256)


def _letter_model(names: tuple[str, ...], counted: Sequence[tuple[np.ndarray, np.ndarray]], single: np.ndarray) -> LetterModel:
    """The model from each language's buckets and their counts, and the counts of single bytes."""
    p = single / single.sum()
    rare = np.flatnonzero(p > 1e-5)
    a, b, c = np.meshgrid(rare.astype(np.uint32), rare.astype(np.uint32), rare.astype(np.uint32), indexing="ij")
    whole = b != 32
    buckets = ((a * 961 + b * 31 + c) * np.uint32(2654435761) >> np.uint32(16))[whole]
    noise = np.bincount(buckets, weights=(p[a] * p[b] * p[c])[whole], minlength=_BUCKETS)
    # A part of the noise is spread evenly, so that foreign letters count against every language.
    noise = 0.95 * noise / noise.sum() + 0.05 / _BUCKETS
    table = np.empty((len(names), _BUCKETS), dtype=np.float32)
    for row, (at, seen) in zip(table, counted):
        counts = np.full(_BUCKETS, _SMOOTHING)
        counts[at] += seen
        row[:] = np.log(counts / counts.sum()) - np.log(noise)
    return LetterModel(names, table)


def fit_from(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> LetterModel:
    """Fit on every label that occurs, each by a bounded sample of its rows:
    ``SAMPLE_PER_LANGUAGE`` texts, chosen by hash.  Letters are counted in
    tasks, so that no texts are gathered.  Without any labelled text the model
    knows no language."""
    rows = labelled.where(F.col(language_col).isNotNull() & (F.length(F.trim(text_col)) > 0)).select(
        F.col(language_col).cast("string").alias("language"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text")
    )

    def count(sample: pa.Table) -> pa.Table:
        grams, letters = _letter_counts(sample["text"].to_pylist())
        at = np.flatnonzero(grams)
        values = {"buckets": at.astype(np.uint16), "counts": grams[at].astype(np.uint32), "letters": letters.astype(np.uint32)}
        return pa.table({"language": sample["language"][:1]} | {name: pa.array([v.tobytes()], pa.binary()) for name, v in values.items()})

    sample = hashed_sample(rows, SAMPLE_PER_LANGUAGE, "language", "text")
    counted = sorted(sample.groupBy("language").applyInArrow(count, "language string, buckets binary, counts binary, letters binary").collect())
    if not counted:
        return LetterModel((), np.zeros((0, _BUCKETS), dtype=np.float32))
    return _letter_model(
        tuple(r.language for r in counted),
        [(np.frombuffer(r.buckets, np.uint16), np.frombuffer(r.counts, np.uint32)) for r in counted],
        1.0 + sum(np.frombuffer(r.letters, np.uint32).astype(np.int64) for r in counted),
    )


def declared_language(html: Column) -> Column:
    """The language code that a page's markup declares, without region."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z]{2,3})", 1)), F.lit(""))


def _counted(scored: DataFrame, *keys: str) -> DataFrame:
    """Rows of each key by language, as the map ``<key>_seen`` from the
    language's number, and their sum ``<key>_rows``."""
    each = scored.where(F.col("best") >= 0).dropna(subset=keys[:1]).groupBy(*keys, "best").agg(F.count(F.lit(1)).alias("rows"))
    return each.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("best", "rows"))).alias(f"{keys[0]}_seen"), F.sum("rows").alias(f"{keys[0]}_rows")
    )


def _rows_in(key: str, language: Column) -> Column:
    return F.coalesce(F.try_element_at(f"{key}_seen", language), F.lit(0))


def _share(key: str, language: Column, towards: Column) -> Column:
    """Share of a language in the key's rows, smoothed towards another."""
    return (_rows_in(key, language) + _PRIOR_ROWS * towards) / (F.coalesce(f"{key}_rows", F.lit(0)) + _PRIOR_ROWS)


def identify_languages(
    texts: DataFrame,
    model: LetterModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = None,
    address_col: str | None = None,
) -> DataFrame:
    """One row per row of ``texts``: its id, ``language``, ``probability``
    and ``accepted``.

    Not accepted, and of language ``und``, are texts without letters and
    texts whose letters fit letters in random order clearly better than any
    known language.  Rows without a declaration or an address do without that
    evidence.  Other columns are ignored.  A model that knows no language
    tells nothing: all texts are ``und`` then, and accepted.
    """
    n = len(model.languages)
    if not n:
        return texts.select(F.col(id_col), F.lit("und").alias("language"), F.lit(0.0).alias("probability"), F.lit(True).alias("accepted"))
    absent = F.lit(None).cast("string")
    address = F.lower(F.col(address_col)) if address_col else absent
    host = F.regexp_replace(address, r"^[a-z][a-z0-9+.-]*://|[/?#:].*$", "")
    rows = texts.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        (F.lower(F.col(declared_col)) if declared_col else absent).alias("declared"),
        host.alias("host"),
    )
    kind = rows.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, counts = model.score([t or "" for t in batch.column(1).to_pylist()])
            fits = pa.ListArray.from_arrays(pa.array(np.arange(len(scores) + 1) * n, pa.int32()), pa.array((scores * _TRIGRAM_WEIGHT).ravel()))
            known = (counts > 0) & (scores.max(axis=1) * _TRIGRAM_WEIGHT > _REJECTED_BELOW)
            best = pa.array(np.where(known, scores.argmax(axis=1), -1), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), fits, best], names=["id", "declared", "host", "fits", "best"])

    # Only scores go on from here, so the texts are read once and never exchanged.
    scored = materialize(
        rows.mapInArrow(score, f"id {kind}, declared string, host string, fits array<double>, best int").withColumn(
            "suffix", F.nullif(F.regexp_extract("host", r"\.([a-z]+)$", 1), F.lit(""))
        )
    )
    found = {r.best: r["count"] for r in scored.where("best >= 0").groupBy("best").count().collect()}
    totals = [found.get(i, 0) for i in range(n)]
    overall = [(total + 1.0) / (sum(totals) + n) for total in totals]

    # Only languages that occur at a host or suffix are in its map, so these tables stay small with many languages.
    hosts = _counted(scored, "host", "suffix").join(_counted(scored, "suffix"), "suffix", "left").drop("suffix")
    # How often texts of each language carry a declaration.
    joined = scored.join(broadcast_if_small(hosts), "host", "left").join(broadcast_if_small(_counted(scored, "declared")), "declared", "left")
    known = F.arrays_zip("fits", F.array(*map(F.lit, overall)).alias("share"), F.array(*map(F.lit, totals)).alias("total"))

    def log_weight(language: Column, i: Column) -> Column:
        prior = _share("host", i, _share("suffix", i, language["share"]))
        declaration = F.when(F.col("declared_seen").isNull(), 1.0).otherwise((_rows_in("declared", i) + 1.0) / (language["total"] + 2.0))
        return language["fits"] + F.log(prior) + F.log(declaration)

    weights = joined.withColumn("logs", F.transform(known, log_weight))
    weights = weights.withColumn("top", F.array_max("logs"))
    share = 1 / F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    accepted = F.col("best") >= 0
    names = F.array(*map(F.lit, model.languages))
    return weights.select(
        F.col("id").alias(id_col),
        F.when(accepted, F.element_at(names, F.array_position("logs", F.col("top")).cast("int"))).otherwise("und").alias("language"),
        F.when(accepted, share).otherwise(0.0).alias("probability"),
        accepted.alias("accepted"),
    )
