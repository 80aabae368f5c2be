"""Find licence notices in texts and name their licence family.

A logistic regression over the word pairs and triples of the templates below
classifies each notice: a line, or the lines of a paragraph over which it is
wrapped, without comment marks.  It is trained here, on altered templates and on lines of
the collection itself.  A prediction stands if the line also shares enough words with a template of that family.
Lines that read like a licence but fit no family are reported as ``unknown``.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrends.llm.sampling import hashed_sample
from viewtrends.llm.words import chunks, mix, word_hashes

# What stands for everything that is no licence: texts, characters of each, and lines of them all.
SAMPLE_TEXTS, SAMPLE_CHARS, SAMPLE_LINES = 2_000, 5_000, 20_000
UNKNOWN = "unknown"

# Notices as rights holders write them, by family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by"
        " the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "apache": (
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nd": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "cc-by-sa": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is marked with CC0 1.0 Universal.",
        "Released under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free"
        " Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above"
        " copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "lgpl": (
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the"
        " Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
        "Released under the MIT License.",
    ),
    "mpl": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "reserved": ("Copyright (c) 2020 The Authors. All rights reserved.", "All rights reserved."),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary.",
        "SPDX-License-Identifier: Unlicense",
    ),
}
# Licences of no family above; they teach the model what else reads like one.
_OTHER = (
    "Licensed under the terms of the accompanying agreement.",
    "This file is distributed under its own licence, see the notice below.",
    "Use of this work is subject to the licence terms of its publisher.",
    "Licensed under the Public Data Licence of the publisher.",
)

_VARIANTS = 60  # altered copies of each template to learn from
_STEPS, _RATE, _DECAY = 400, 4.0, 2e-4
_SHARED_WORDS = 0.6  # share of a line's words, or of a template's, that the other must hold

# Between two lines: the end of a sentence, or a line without words.
_ENDED = re.compile(rb"[.!?][\"')*/\s]*\n(?=[^A-Za-z0-9\x80-\xff]*[A-Z\x80-\xff])|\n[^A-Za-z0-9\x80-\xff\n]*\n")
_WIDEST = 200  # bytes of a line that is wrapped at a fixed width; a longer one is a paragraph of its own
_COMMENT = re.compile(rb"(?m)^[ \t]*(?://+|/?\*+/?|#+|--+|;+|%+|>+)?[ \t]*")
_MARKS = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def _grams(lines: Sequence[bytes]) -> list[np.ndarray]:
    """Hashes of the word pairs and triples of each line."""
    words, _, first = word_hashes([line.translate(_MARKS) for line in lines])
    pairs = mix(words[:-1] + mix(words[1:]))
    triples = mix(pairs[:-1] + words[2:])
    return [np.concatenate((pairs[a : max(a, b - 1)], triples[a : max(a, b - 2)])) for a, b in zip(first[:-1], first[1:])]


@dataclass(frozen=True)
class LicenseModel:
    """Weights for each known pair or triple (sorted ``grams``) and class.
    The first class is no licence, the last is a licence of no known family."""

    classes: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    surest: float  # probability of a family that no more than one of a thousand other lines reaches

    def probabilities(self, lines: Sequence[bytes]) -> np.ndarray:
        logits = _features(lines, self.grams) @ self.weights + self.bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def telling(self) -> np.ndarray:
        """The known pairs and triples that speak for any licence.  A line
        without one of them is no licence."""
        return self.grams[(self.weights[:, 1:] > self.weights[:, :1]).any(axis=1)]


def _features(lines: Sequence[bytes], grams: np.ndarray) -> np.ndarray:
    x = np.zeros((len(lines), len(grams)), dtype=np.float32)
    for row, own in zip(x, _grams(lines)):
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        row[at[grams[at] == own]] = 1
    return x / np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))


def fit_licenses(other_lines: Sequence[str], seed: int = 0) -> LicenseModel:
    """Train on altered templates against ``other_lines``."""
    chance = random.Random(seed)
    spare = [w for line in other_lines[:500] for w in line.split()] or ["and"]
    classes = ("", *TEMPLATES, UNKNOWN)
    lines, labels = [], []
    for name, templates in (*TEMPLATES.items(), (UNKNOWN, _OTHER)):
        for template in templates:
            for variant in range(_VARIANTS):
                words = [w for w in template.split() if not variant or chance.random() > 0.08]
                if variant % 3 == 1:
                    words = [*chance.choices(spare, k=3), *words, *chance.choices(spare, k=3)]
                lines.append(" ".join(words).encode())
                labels.append(classes.index(name))
    grams = np.unique(np.concatenate(_grams([t.encode() for templates in (*TEMPLATES.values(), _OTHER) for t in templates])))
    # Lines of the collection that are themselves notices would teach the opposite.
    other = [line for line in other_lines if not re.search(r"(?i)licen[cs]e|copyright|all rights", line)]
    lines += [line.encode() for line in other]
    labels += [0] * len(other)
    held = np.arange(len(lines)) % 5 == 0
    # Equal rows, such as those of the many lines without any known pair, are one row with a weight.
    rows, counts = np.unique(np.column_stack((_features(lines, grams), labels))[~held], axis=0, return_counts=True)
    x, y = rows[:, :-1], np.eye(len(classes), dtype=np.float32)[rows[:, -1].astype(int)]
    balance = (y * (counts[:, None] / np.maximum(1, counts @ y))).sum(axis=1, keepdims=True).astype(np.float32) / len(classes)
    weights, bias = np.zeros((len(grams), len(classes)), dtype=np.float32), np.zeros(len(classes), dtype=np.float32)
    for _ in range(_STEPS):
        logits = x @ weights + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - y) * balance
        weights -= _RATE * (x.T @ error + _DECAY * weights)
        bias -= _RATE * error.sum(axis=0)
    model = LicenseModel(classes, grams, weights, bias, 0.0)
    outside = [line for line, label, apart in zip(lines, labels, held) if apart and label in (0, len(classes) - 1)]
    reached = model.probabilities(outside)[:, 1:-1].max(axis=1) if outside else np.zeros(1)
    return LicenseModel(classes, grams, weights, bias, float(np.clip(np.quantile(reached, 0.999), 0.3, 0.9)))


def fit_from(docs: DataFrame, text_col: str = "text") -> LicenseModel:
    """Train against the first ``SAMPLE_LINES`` lines of ``SAMPLE_TEXTS`` texts,
    chosen by hash, of which ``SAMPLE_CHARS`` characters are read."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.lit(0).alias("all"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"))
    sample = sorted(r.text for r in hashed_sample(texts, SAMPLE_TEXTS, "all", "text").collect())
    random.Random(0).shuffle(sample)
    return fit_licenses([line for text in sample for line in text.split("\n") if line.strip()][:SAMPLE_LINES])


def _words(line: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", line.lower()))


_TEMPLATE_WORDS = {name: [_words(t) for t in templates] for name, templates in TEMPLATES.items()}


def similarity(family: str, line: str) -> float:
    """Greatest share of words that a line has in common with a template,
    of the line's words or of the template's."""
    own = _words(line)
    return max((len(own & t) / max(1, min(len(own), len(t))) for t in _TEMPLATE_WORDS.get(family, ())), default=0.0)


def find_notices(texts: Sequence[str], model: LicenseModel) -> Iterator[tuple[int, int, str, float, str]]:
    """Text, number of the first line, family, probability and words of every notice."""
    telling = model.telling()
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[(telling >> np.uint64(48)).astype(np.int64)] = True
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    for a, b in chunks(encoded):
        words, starts, first = word_hashes([e.translate(_MARKS) for e in encoded[a:b]])
        pairs = mix(words[:-1] + mix(words[1:]))
        at = np.flatnonzero(maybe[(pairs >> np.uint64(48)).astype(np.int64)])
        at = at[np.isin(pairs[at], telling)]
        begins = np.cumsum([0, *(len(e) + 1 for e in encoded[a:b])])
        found: dict[int, set[int]] = {}
        for word in at:
            text = int(np.searchsorted(first, word, side="right")) - 1
            for own in range(word, min(word + 2, first[text + 1])):  # a pair can stand across a line end
                found.setdefault(text, set()).add(encoded[a + text].rfind(b"\n", 0, int(starts[own] - begins[text]) + 1) + 1)
        if not found:
            continue
        spans = [(text, start, end) for text, lines in found.items() for start, end in _wrapped(encoded[a + text], sorted(lines))]
        notices = [_unwrapped(encoded[a + text][start:end]) for text, start, end in spans]
        before = None  # text and end of the notice before
        for (text, start, end), notice, p in zip(spans, notices, model.probabilities(notices)):
            kind = int(p.argmax())
            if not kind:
                continue
            family, shown = model.classes[kind], notice.decode("utf-8", "replace")
            if p[kind] < model.surest or similarity(family, shown) < _SHARED_WORDS:
                family = UNKNOWN
            goes_on = family == UNKNOWN and before == (text, start - 1)
            before = text, end
            if not goes_on:
                yield a + text, encoded[a + text].count(b"\n", 0, start), family, float(p[kind]), shown


def _wrapped(text: bytes, lines: Sequence[int]) -> list[tuple[int, int]]:
    """Start and end of each run of the lines that begin at ``lines``, where no
    sentence or paragraph ends in between."""
    spans: list[tuple[int, int]] = []
    last = 0
    for start in lines:
        end = text.find(b"\n", start)
        end = end if end >= 0 else len(text)
        if spans and text.find(b"\n", last) - last <= _WIDEST and not _ENDED.search(text, last, start + 10):
            spans[-1] = spans[-1][0], end
        else:
            spans.append((start, end))
        last = start
    return spans


def _unwrapped(notice: bytes) -> bytes:
    """A single line as it is; several as one, without comment marks."""
    return b" ".join(_COMMENT.sub(b"", notice).split()) if b"\n" in notice else notice


def license_notices(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: the id of its text, ``line`` (its first, from 0),
    ``family``, ``probability`` of the model's own prediction and ``notice``
    (the whole line, or its lines joined).  Null and empty texts have none; a repeated line is told
    each time."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find_notices(batch.column(1).to_pylist(), model))
            text, line, family, probability, notice = zip(*found) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(text, pa.int64())),
                    pa.array(line, pa.int32()),
                    pa.array(family, pa.string()),
                    pa.array(probability, pa.float64()),
                    pa.array(notice, pa.string()),
                ],
                names=["id", "line", "family", "probability", "notice"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, line int, family string, probability double, notice string").withColumnRenamed("id", id_col)
