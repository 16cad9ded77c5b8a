"""Find licence notices: MinHash bands retrieve templates, exact shingles confirm them.

Texts and templates are compared as five-word shingles. A template of ``n`` shingles is
looked for in overlapping windows of twice the next power of two, a power apart, so every
occurrence lies whole in one window. A window that holds 80 % of a template then has a
known least Jaccard similarity to it, and there are enough one-row bands for such a
window to share a MinHash value with the template with ``CATCH`` probability. Windows
retrieved in this way are confirmed by counting the template's shingles in them. Where a
template has a number, a shingle with it must be there, since it tells versions apart.
Templates under five words are looked up as they are, as one shingle of their own length.

Minima of long windows are built from those of short ones, in one pass over a text and
without any shuffle. The templates are a parameter of a few hundred short texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routewise.llm.common import texts_of

_GNU = (
    ("GPL", "General", ("2", "3")),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("LGPL", "Library General", ("2",)),
    ("AGPL", "Affero General", ("3",)),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, title, versions in _GNU:
        for version in versions:
            full = version if "." in version else f"{version}.0"
            name, licence = f"{short}-{full}", f"GNU {title} Public License"
            yield name, f"under the terms of the {licence} as published by the Free Software Foundation; either version {version} of the License"
            yield name, f"under the terms of version {version} of the {licence} as published by the Free Software Foundation"
            for number in dict.fromkeys((f"version {version}", f"version {full}", f"v{version}", f"v{full}")):
                yield name, f"under the {licence}, {number}"
                yield name, f"under the terms of the {licence}, {number}"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, title in _CREATIVE_COMMONS:
        for version, port in (("4.0", "International"), ("3.0", "Unported")):
            name = f"CC-{short}-{version}"
            yield name, f"licensed under a Creative Commons {title} {version} {port} License"
            yield name, f"licensed under the Creative Commons {title} {version} {port} License"
            yield name, f"under CC {short} {version}"
            yield name, f"under CC-{short}-{version}"


# Notices as they stand in files that carry them: (licence, text).
LICENCE_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 license"),
    ("MIT", "under the MIT license"),
    ("BSD", "under the BSD license"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("ISC", "under the ISC license"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v2.0"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    *_gnu_notices(),
    *_creative_commons_notices(),
)
SHINGLE_WORDS = 5
CONTAINED = 0.8
CATCH = 0.9999
_FILTER = 1 << 18  # entries of the table that most band values are looked up in
_FILTER_BITS = np.uint64(_FILTER - 1)
_TRIM = re.compile(r"^[^\w]+|[^\w]+$")
_SPDX_NAME = r"\(*[A-Za-z0-9][\w.+-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_SPDX_NAME})*)")
_SPDX_EXCEPTION = re.compile(r"\bWITH\s+\S+|\b(?:OR|AND)\b|[()]")
_SPDX_VARIANT = re.compile(r"(?:-only|-or-later|\+|(?<=^BSD)-[23]-Clause)$")
_KNOWN = {name.lower(): name for name, _ in LICENCE_NOTICES}
_NO_WORD = zlib.crc32(b"") << 32 | zlib.adler32(b"")  # hash of a word of punctuation alone


class _WordHashes(dict):
    """Hash of each word without case and outer punctuation, kept for words seen before."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        bare = (word if word.isalnum() else _TRIM.sub("", word)).lower().encode()
        self[word] = value = zlib.crc32(bare) << 32 | zlib.adler32(bare)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class _Words:
    """Hashes of the words of several texts, with each word's text and its place there.

    Words of punctuation alone, such as the marks that start comment lines, are left out.
    """

    def __init__(self, texts: list[str], known: _WordHashes) -> None:
        split = [text.split() for text in texts]
        counts = np.array([len(s) for s in split], np.int64)
        h = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.uint64, counts.sum())
        kept = np.flatnonzero(h != _NO_WORD)
        self.hashes, self.text = h[kept], np.repeat(np.arange(len(texts)), counts)[kept]
        self.place = kept - (np.cumsum(counts) - counts)[self.text]


class _Shingles:
    """Hashes of all runs of ``length`` words within each of several texts, one after the other.

    ``word`` and ``end`` are the places of a run's first word and behind its last in the
    whole text.
    """

    def __init__(self, words: _Words, length: int = SHINGLE_WORDS) -> None:
        h, text, place = words.hashes, words.text, words.place
        n = max(0, len(h) - length + 1)
        hashes = np.zeros(n, np.uint64)
        for i in range(length):
            hashes = _mixed(hashes + h[i : i + n])
        whole = np.flatnonzero(text[:n] == text[len(text) - n :])
        self.hashes, self.text, self.word = hashes[whole], text[whole], place[whole]
        self.end = place[whole + length - 1] + 1


class _Templates:
    """Templates of one window size with their MinHash values.

    A member has its licence, its shingles, and those of them that hold a number.
    """

    def __init__(self, size: int, members: list[tuple[str, np.ndarray, np.ndarray]]) -> None:
        self.size, self.members = size, members
        self.window = size if size == 1 else 2 * size
        smallest = min(len(s) for _, s, _ in members)
        hits = math.ceil(CONTAINED * smallest)
        least = hits / (self.window + smallest - hits)
        self.bands = 1 if least >= 1 else math.ceil(math.log(1 - CATCH) / math.log(1 - least))
        self.values = [np.unique([_band(s, b).min() for _, s, _ in members]) for b in range(self.bands)]
        self.filters = [np.zeros(_FILTER, bool) for _ in self.values]
        for passes, values in zip(self.filters, self.values):
            passes[values & _FILTER_BITS] = True

    def retrieved(self, band: int, low: np.ndarray) -> np.ndarray:
        """Windows, given their band values, that share one with a template."""
        likely = np.flatnonzero(self.filters[band][low & _FILTER_BITS])
        return likely[np.isin(low[likely], self.values[band])]


def _band(shingles: np.ndarray, band: int) -> np.ndarray:
    return shingles * np.uint64(2 * band + 1) ^ shingles >> np.uint64(band + 1)


class _Phrases:
    """Notices of one length under five words, each a single exact shingle."""

    def __init__(self, length: int, members: list[tuple[str, int]]) -> None:
        self.length, self.names = length, {}
        for name, value in members:
            self.names.setdefault(value, set()).add(name)
        self.passes = np.zeros(_FILTER, bool)
        self.passes[np.array(list(self.names), np.uint64) & _FILTER_BITS] = True

    def found(self, words: _Words) -> Iterator[tuple[int, int, int, str]]:
        """(text, first word, last word + 1, licence) of each occurrence."""
        runs = _Shingles(words, self.length)
        for at in np.flatnonzero(self.passes[runs.hashes & _FILTER_BITS]).tolist():
            for name in self.names.get(int(runs.hashes[at]), ()):
                yield int(runs.text[at]), int(runs.word[at]), int(runs.end[at]), name


def _templates(notices) -> tuple[list[_Templates], list[_Phrases]]:
    known, sizes, phrases = _WordHashes(), {}, {}
    for name, text in notices:
        words = _Words([text], known)
        length = len(words.hashes)
        if not length:
            raise ValueError(f"a notice needs words: {text!r}")
        if length < SHINGLE_WORDS:
            phrases.setdefault(length, []).append((name, int(_Shingles(words, length).hashes[0])))
            continue
        runs, split = _Shingles(words), text.split()
        numbered = [any(map(str.isdigit, "".join(split[a:b]))) for a, b in zip(runs.word, runs.end)]
        shingles = np.unique(runs.hashes)
        sizes.setdefault(1 << (len(shingles) - 1).bit_length(), []).append((name, shingles, runs.hashes[numbered]))
    return [_Templates(size, members) for size, members in sorted(sizes.items())], [
        _Phrases(length, members) for length, members in sorted(phrases.items())
    ]


def _pairwise_minima(values: np.ndarray) -> np.ndarray:
    """The smaller of every two neighbours; a last one without a neighbour stays."""
    minima = values[::2].copy()
    np.minimum(minima[: len(values) // 2], values[1::2], out=minima[: len(values) // 2])
    return minima


def _retrieved(hashes: np.ndarray, groups: list[_Templates]) -> set[tuple[int, int]]:
    """(first shingle, place of the group) of each window that shares a band value with a template."""
    found = set()
    for band in range(max((group.bands for group in groups), default=0) if len(hashes) else 0):
        low, size = _band(hashes, band), 1
        for place, group in enumerate(groups):
            while size < group.size:
                low, size = _pairwise_minima(low), 2 * size
            if band < group.bands:
                windows = low if size == 1 else np.minimum(low, np.append(low[1:], low[-1]))
                found.update((at * size, place) for at in group.retrieved(band, windows).tolist())
    return found


def _spdx_licences(text: str) -> Iterator[tuple[int, int, str]]:
    """(first word, last word + 1, licence) for each licence that an SPDX line names."""
    counted = end = 0
    for line in _SPDX.finditer(text) if "SPDX-License-Identifier:" in text else ():
        # The last line may have ended inside a word, which is then counted already.
        end += len(text[counted : line.end()].split()) - bool(counted and not text[counted].isspace())
        counted = line.end()
        first = end - len(line[0].split())
        for name in _SPDX_EXCEPTION.sub(" ", line[1]).split():
            name = _SPDX_VARIANT.sub("", name)
            known = _KNOWN.get(name.lower())
            if known or not (name.isalpha() and name.islower()):  # else it is prose about such lines
                yield first, end, known or name


def notices_in(texts: list[str], templates: tuple[list[_Templates], list[_Phrases]], known: _WordHashes) -> list[set[tuple[int, int, str]]]:
    """For each text, (first word, last word + 1, licence) of every notice held to at least 80 %."""
    groups, phrases = templates
    words, spans = _Words(texts, known), [set(_spdx_licences(text)) for text in texts]
    for phrase in phrases:
        for own, first, last, name in phrase.found(words):
            spans[own].add((first, last, name))
    shingles = _Shingles(words)
    for start, place in _retrieved(shingles.hashes, groups):
        group = groups[place]
        part = slice(start, start + group.window)
        hashes, text, word, end = shingles.hashes[part], shingles.text[part], shingles.word[part], shingles.end[part]
        for name, template, numbered in group.members:
            hit = np.isin(hashes, template)
            for own in np.unique(text[hit]).tolist():
                at = np.flatnonzero(hit & (text == own))
                enough = len(np.unique(hashes[at])) >= CONTAINED * len(template)
                if enough and (not len(numbered) or np.isin(numbered, hashes[at]).any()):
                    spans[own].add((int(word[at[0]]), int(end[at[-1]]), name))
    return spans


def _joined(spans: set[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Overlapping finds of one licence, as neighbouring windows give them, become one."""
    out: dict[str, list[tuple[int, int]]] = {}
    for first, end, name in sorted(spans):
        own = out.setdefault(name, [])
        if own and first < own[-1][1]:
            first, last = own.pop()
            end = max(end, last)
        own.append((first, end))
    return sorted((first, end, name) for name, own in out.items() for first, end in own)


def scan_licences(docs: DataFrame, notices=LICENCE_NOTICES) -> DataFrame:
    """Licence notices in every whole text.

    Returns one row per document: doc_id, licences (names in order, comma-joined, empty
    without any) and spans (``name:first:end`` in words, in text order). Null, empty and
    blank texts hold no notice. Repeated rows are scanned one by one. Besides ``notices``,
    lines that start with ``SPDX-License-Identifier:`` give the licences they name.
    """
    templates = _templates(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            licences, spans = [], []
            for _, texts in texts_of(batch.column("text")):
                for found in notices_in(texts, templates, words):
                    licences.append(",".join(sorted({name for _, _, name in found})))
                    spans.append(",".join(f"{name}:{a}:{b}" for a, b, name in _joined(found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(licences, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", "licences", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, licences string, spans string")
