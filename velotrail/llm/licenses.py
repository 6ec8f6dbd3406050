"""Licence notices in texts, by patience alignment with templates.

Where a stretch of text holds enough of a template's words, the two are aligned: words that
occur once in both are anchors, the longest increasing chain of anchors is kept, and the
gaps between them are aligned the same way. The share of the template's words that find
their place is its coverage, so notices with words changed, added or left out are found too.
The words that tell a licence from its relatives, such as its name and version, must be there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.decontaminate import words_of
from velotrail.llm.storage import small_batches

LONG_TEMPLATE = 60
# Words without which a whole text is another licence.
TEXT_KEYS = {
    "0BSD": "permission fee", "Apache-2.0": "apache", "BSD-2-Clause": "redistribution binary", "BSD-3-Clause": "redistribution neither endorse", "CC0-1.0": "waiver",
    "GPL-2.0": "gnu", "GPL-3.0": "gnu", "ISC": "permission fee provided appear", "LGPL-2.1": "gnu lesser", "LGPL-3.0": "gnu lesser", "MIT": "permission sublicense",
    "MPL-2.0": "mozilla", "Unlicense": "unencumbered",
}
GNU = {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY")
CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}


def _templates() -> list[tuple[str, str, str]]:
    """Whole texts, standard headers and one-line notices: (SPDX identifier, text, words that must be found)."""
    texts = {name: files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8") for name in TEXT_KEYS}
    found = [(name, text, TEXT_KEYS[name]) for name, text in texts.items()]
    # The Affero licence is the GPL with its own name in it and one section changed.
    found.append(("AGPL-3.0", re.sub(r"(?i)GNU\s+General", "GNU Affero General", texts["GPL-3.0"]), "gnu affero"))
    for name, version in [("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")]:
        spdx, kind = f"{name}-{version}" + ".0" * ("." not in version), GNU[name]
        found += [(spdx, GNU_HEADER.format(kind, version), f"gnu {kind} {version}"), (spdx, GNU_HEADER.format(kind, version).partition(", or (at")[0], f"gnu {kind} {version}"),
                  (spdx, f"This work is licensed under the GNU {kind}General Public License, version {version}.", f"gnu {kind} {version}"),
                  (spdx, f"Licensed under the GNU {kind}General Public License, version {version}.", f"gnu {kind} {version}"),
                  (spdx, f"Licensed under the {name}v{version}", f"{name}v{version}"), (spdx, f"Licensed under the {name} {version}", f"{name} {version}")]
    for parts in ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            long = "-".join(CC_PARTS[x] for x in parts.split("-"))
            found += [(f"CC-{parts}-{version}", f"Licensed under CC {parts} {version}.", f"cc {parts} {version}"),
                      (f"CC-{parts}-{version}", f"Licensed under a Creative Commons {long} {version} International License", f"commons {long} {version}")]
    return found + [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2"),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at', "apache 2"),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License", "bsd 2"),
        ("BSD-3-Clause", "Licensed under the BSD 3-Clause License", "bsd 3"),
        ("CC0-1.0", "Released under CC0 1.0 Universal", "cc0"),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "waived neighboring"),
        ("ISC", "Released under the ISC License.", "isc"),
        ("MIT", "Released under the MIT License.", "mit"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "permission charge"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla 2"),
        ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0.", "mozilla 2"),
    ]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of positions (in ``text``, in ``template``) with equal words, increasing in both."""
    pairs, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        # Equal words at either end need no anchor.
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {w: k for k, w in enumerate(text[a:b], a) if in_text[w] == 1}
        anchors = [(place[w], k) for k, w in enumerate(template[c:d], c) if in_template[w] == 1 and w in place]
        if not anchors:
            continue
        # Longest increasing chain: piles by the last position, each with a link to the pile before.
        tops, at, back = [], [], []
        for n, (p, _) in enumerate(anchors):
            k = bisect_left(tops, p)
            tops[k:k + 1], at[k:k + 1] = [p], [n]
            back.append(at[k - 1] if k else None)
        chain, n = [], at[-1]
        while n is not None:
            chain.append(anchors[n])
            n = back[n]
        pairs += chain
        edges = [(a - 1, c - 1), *reversed(chain), (b, d)]
        open_ += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:]) if p + 1 < q and r + 1 < s]
    return sorted(pairs)


class Scanner:
    def __init__(self, templates: list[tuple[str, ...]], coverage: float):
        self.vocabulary: dict[bytes, int] = {}
        self.coverage = coverage
        number = lambda text: [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
        self.templates = [(name, number(text), frozenset(number(" ".join(keys)))) for name, text, *keys in templates]
        # Long templates are looked for by their pairs of words, as most texts are full of their single words.
        self.marks = [np.unique(self._pairs(np.array(ids)) if len(ids) > LONG_TEMPLATE else np.array(ids, np.int64)) for _, ids, _ in self.templates]

    @staticmethod
    def _pairs(ids: np.ndarray) -> np.ndarray:
        return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] << 32 | ids[1:], 0)

    def scan(self, text: bytes | None) -> list[dict]:
        """The notices in ``text``, in order; where several overlap, the one with the most words, then the highest coverage, then the tightest."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        known = np.flatnonzero(ids)
        present, pairs_in = set(ids[known].tolist()), None
        found = []
        for (name, template, keys), marks in zip(self.templates, self.marks):
            size, long = len(template), len(template) > LONG_TEMPLATE
            need = int(np.ceil(self.coverage * size))
            if not 0 < need <= len(known) or not keys <= present:
                continue
            if long and pairs_in is None:
                pairs_in = self._pairs(ids)
            places = np.flatnonzero(np.isin(pairs_in, marks)) if long else known[np.isin(ids[known], marks)]
            # A word that is missing or changed breaks two pairs.
            least = max(1, int((2 * self.coverage - 1) * size * 0.7)) if long else need
            reach = size + size // 2 + 1  # a notice may have half as many words again put in
            if least > len(places):
                continue
            after = 0
            for first in places[:len(places) - least + 1][places[least - 1:] - places[:len(places) - least + 1] < reach].tolist():
                if first < after:
                    continue
                after = first + (size // 8 if long else 1)
                for end in (reach, size) if long else (reach,):  # a second copy close by would hide the first one's anchors
                    pairs = align(ids[first:first + end].tolist(), template)
                    if len(pairs) >= need and keys <= {template[c] for _, c in pairs}:
                        after = first + pairs[-1][0] + 1
                        found.append({"name": name, "coverage": len(pairs) / size, "first_word": first + pairs[0][0], "last_word": after - 1, "n": len(pairs)})
                        break
        kept: list[dict] = []
        for x in sorted(found, key=lambda x: (-x["n"], -x["coverage"], x["last_word"] - x["first_word"], x["first_word"], x["name"])):
            if all(x["last_word"] < y["first_word"] or x["first_word"] > y["last_word"] for y in kept):
                kept.append(x)
        return sorted(kept, key=lambda x: x["first_word"])


def find_licenses(docs: DataFrame, templates: list[tuple[str, ...]] | None = None, coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``notices``, an array of (name, coverage, first_word, last_word).

    Words are runs of letters and digits without regard to the case of A-Z, counted from 0.
    A text without a notice, null and empty ones included, has an empty array. Templates
    are (name, text) or (name, text, words that must be found); those without words are never
    found. An empty table gives an empty result; other columns are not read.
    """
    small_batches(docs)
    scanner = Scanner(_templates() if templates is None else templates, coverage)
    kind = "array<struct<name:string,coverage:double,first_word:int,last_word:int>>"
    arrow = pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{f: x[f] for f in ("name", "coverage", "first_word", "last_word")} for x in scanner.scan(t.as_py())] for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, arrow)], [id_col, "notices"])

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(rows, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, notices {kind}")
