"""License texts and notices inside documents.

Texts are looked at in overlapping windows.  A window whose MinHash values
collide with those of a license template is a candidate, and the share of
the template's five-word shingles that the window holds decides.  Windows are
at most four times as long as the templates they serve, which bounds the
similarity of a true match from below, and so the number of bands needed.
A notice of fewer than five words is a single shingle of its own length, which
is looked up directly.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.contamination import words_of
from wattlens.llm.text_batches import slices
from wattlens.session import table_path

#: Words of a shingle, and the share of a template's shingles that makes a match.
SHINGLE, CONTAINMENT = 5, 0.8

#: Chance that a true match collides in no band.
MISS = 1e-6

#: Notices and texts by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def bands_for(similarity: float, rows: int = 1, miss: float = MISS) -> int:
    """Bands of ``rows`` MinHash values with which a pair of this similarity collides but for a chance of ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-similarity**rows))


class Templates:
    """License templates indexed by the MinHash values of their shingles."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.vocabulary: dict[bytes, int] = {}
        self.names, self.shingles = [], []
        #: Words of a short template -> its shingle -> licenses.
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, text in templates:
            terms = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if not terms:
                raise ValueError(f"a template needs words: {text!r}")
            if len(terms) < SHINGLE:
                shingle = int(self.hashes(np.array(terms), len(terms))[1][0])
                self.short.setdefault(len(terms), {}).setdefault(shingle, set()).add(name)
                continue
            self.names.append(name)
            self.shingles.append(np.unique(self.hashes(np.array(terms))[1]))
        # The least similarity of a match: the window is four times as long and misses part of the template.
        bands = bands_for(CONTAINMENT / (4 + 1 - CONTAINMENT))
        self.factors = np.random.default_rng(1).integers(0, 1 << 63, bands, np.uint64) * np.uint64(2) + np.uint64(1)
        #: Half the window length -> (band, value) -> templates.
        self.bands: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, own in enumerate(self.shingles):
            half = 1 << (len(own) - 1).bit_length()
            for key in enumerate(self.values(own).min(1).tolist()):
                self.bands[half][key].append(i)
        self.known = {half: np.unique([v for _, v in table]) for half, table in self.bands.items()}

    @staticmethod
    def hashes(terms: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
        """Where ``width`` template words stand in a row, and a 64-bit hash of each such shingle."""
        if len(terms) < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        runs = np.lib.stride_tricks.sliding_window_view(terms, width)
        at = np.flatnonzero(runs.min(1) >= 0)
        mixed = np.zeros(len(at), np.uint64)
        for i in range(width):
            mixed = (mixed ^ runs[at, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return at, mixed

    def values(self, shingles: np.ndarray) -> np.ndarray:
        """A row of hash values for each band."""
        return ((shingles[None, :] * self.factors[:, None]) >> np.uint64(32)).astype(np.int64)

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """(license, first word, end word, containment) of each place that holds a template."""
        words = words_of(text)
        terms = np.fromiter(map(self.vocabulary.get, words, itertools.repeat(-1)), np.int64, len(words))
        return _joined(self._short_places(terms) + self._long_places(terms))

    def _short_places(self, terms: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Places of the templates that are one shingle."""
        found = []
        for width, known in self.short.items():
            at, shingles = self.hashes(terms, width)
            for i in np.flatnonzero(np.isin(shingles, np.array(list(known), np.uint64))).tolist():
                found += [(name, int(at[i]), int(at[i]) + width, 1.0) for name in known[int(shingles[i])]]
        return found

    def _long_places(self, terms: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Places of the templates of five words or more."""
        at, shingles = self.hashes(terms)
        if not len(at):
            return []
        values, found = self.values(shingles), []
        for half, table in self.bands.items():
            block = at // half
            start = np.flatnonzero(np.diff(block, prepend=-1))
            lowest = np.minimum.reduceat(values, start, axis=1)
            ends = np.append(start[1:], len(at))
            # A window is a block with the next one; where that holds no shingle, the block alone.
            paired = np.append(np.diff(block[start]) == 1, False)
            lowest[:, paired] = np.minimum(lowest[:, paired], lowest[:, 1:][:, paired[:-1]])
            ends[paired] = ends[1:][paired[:-1]]
            candidates = {(w, t) for band, w in np.argwhere(np.isin(lowest, self.known[half])).tolist()
                          for t in table.get((band, int(lowest[band, w])), ())}
            for w, t in candidates:
                held = np.isin(shingles[start[w]:ends[w]], self.shingles[t])
                share = len(np.unique(shingles[start[w]:ends[w]][held])) / len(self.shingles[t])
                if share >= CONTAINMENT:
                    places = at[start[w]:ends[w]][held]
                    found.append((self.names[t], int(places[0]), int(places[-1]) + SHINGLE, share))
        return _fullest(_joined(found))


def _joined(found: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Overlapping places of the same license as one."""
    out: list[tuple[str, int, int, float]] = []
    for name, start, end, share in sorted(found):
        if out and out[-1][0] == name and start < out[-1][2]:
            _, first, last, best = out.pop()
            start, end, share = first, max(last, end), max(best, share)
        out.append((name, start, end, share))
    return out


def _fullest(found: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Where licenses overlap, the fullest match."""
    # Versions of a license differ in a word, so a text that holds one holds most of the other.
    by_start, kept, open_ = sorted(found, key=lambda f: f[1]), [], []
    for place in by_start:
        open_ = [o for o in open_ if o[2] > place[1]]
        for other in open_:
            if other[3] < place[3]:
                kept = [k for k in kept if k != other]
        if all(o[3] <= place[3] for o in open_):
            kept.append(place)
        open_.append(place)
    return sorted(kept)


def scan_licenses(docs: DataFrame, keep: list[str], templates: list[tuple[str, str]] = TEMPLATES,
                  text_column: str = "text") -> DataFrame:
    """The columns ``keep`` with ``licenses``: each license found, the words it spans and
    the share of the template's shingles that stand there.

    Texts that are null, empty or hold no license get an empty list; each row is scanned by itself.
    """
    index = Templates(templates)
    index.bands = {half: dict(table) for half, table in index.bands.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found = [[dict(zip(("license", "start", "end", "containment"), f)) for f in index.scan(t)]
                     for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found, kind)], [*keep, "licenses"])

    kind = pa.list_(pa.struct({"license": pa.string(), "start": pa.int64(), "end": pa.int64(), "containment": pa.float64()}))
    none = F.array().cast("array<struct<license:string,start:bigint,end:bigint,containment:double>>")
    return docs.select(*keep, F.col(text_column).alias("_text")).mapInArrow(
        scan, docs.select(*keep, none.alias("licenses")).schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document carries or names, to keep out text that may not be used."""
    found = scan_licenses(spark.read.parquet(table_path(data_dir, "documents")), ["doc_id"])
    return found.withColumn("license_ids", F.array_sort(F.array_distinct("licenses.license")))
