"""Licence notices and licence texts inside documents.

Texts and templates are normalised (lower case, only ASCII letters and digits; all else
separates words) and compared by the Dice coefficient of their word pairs: twice the pairs
in common over the pairs of both. A passage that reaches a threshold t against a template of
n pairs holds between n * t / (2 - t) and n * (2 - t) / t pairs, and at least the lower of
these numbers in common. So a template is only compared where a text has that many of its
pairs that close together, which is nowhere in most texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadra.llm.texts import FACTOR, add_text_columns, mix, words
from cuadra.sources.tables import read_table

SIMILARITY = 0.8

# Names under which licences are cited, by their SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
}

# How a notice opens.
OPENINGS = ["Licensed under", "Released under", "This work is licensed under"]

# The operative paragraphs of short licences and the standard file headers of long ones, where
# they are like no other licence's.
PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "LGPL-3.0": """This version of the GNU Lesser General Public License incorporates the terms and
        conditions of version 3 of the GNU General Public License, supplemented by the additional
        permissions listed below.""",
    "CC0-1.0": """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer
        hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders
        all of Affirmer's Copyright and Related Rights and associated claims and causes of action""",
}

# The BSD licences differ in one condition. The disclaimer after it is part of the text, so that
# neither licence is a mere part of the other and the closer one is found.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE
    COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
BSD_CONDITIONS = {
    "BSD-2-Clause": "",
    "BSD-3-Clause": """3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
}

# The file header of the GNU licences: name and version of each.
GNU = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as
    published by the Free Software Foundation; either version {} of the License, or (at your option) any later
    version."""
GNU_VERSIONS = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# How a work is given to the public domain under CC0, and where the text of the other Creative
# Commons licences says which one it is.
CC0 = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
    rights to this {} to the public domain worldwide."""
CC = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
    conditions of this {} ("Public License")."""


def license_texts() -> list[tuple[str, str]]:
    """(licence, text) of the operative paragraphs and standard headers."""
    return [*PARAGRAPHS.items(),
            *((license, BSD.format(condition)) for license, condition in BSD_CONDITIONS.items()),
            *((license, GNU.format(work, *of)) for license, of in GNU_VERSIONS.items() for work in ("program", "library")),
            *(("CC0-1.0", CC0.format(work)) for work in ("software", "work")),
            *((license, CC.format(name.replace("International License", "International Public License")))
              for license, names in NAMES.items() for name in names if name.endswith("International License"))]


def standard_templates() -> list[tuple[str, str]]:
    """(licence, text) of every template: each opening with each name, and the licence texts."""
    notices = [(license, f"{opening} {'' if name.startswith('CC') else article}{name}")
               for license, names in NAMES.items() for name in names for opening in OPENINGS
               for article in (["the ", "a "] if name.startswith("Creative") else ["the "])]
    return list(dict.fromkeys(notices)) + license_texts()


_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def word_pairs(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Normalised text, first byte of every word, and hash of every two neighbouring words."""
    data = text.encode("utf-8", "replace").translate(_PLAIN)
    starts, single = words(np.frombuffer(data, np.uint8))
    return data, starts, mix(single[:-1] * np.uint64(FACTOR) + single[1:])


@dataclass
class Template:
    license: str
    pairs: np.ndarray       # distinct, sorted
    counts: np.ndarray
    size: int

    @classmethod
    def of(cls, license: str, text: str) -> Template:
        found = word_pairs(text)[2]
        return cls(license, *np.unique(found, return_counts=True), len(found))

    def passages(self, places: np.ndarray, pairs: np.ndarray, least: float) -> list[tuple[float, int, int]]:
        """(similarity, first pair, last pair) of the best passage from each possible start.

        ``places`` are the positions in the text of ``pairs``, those that any template has.
        """
        own = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = self.pairs[own] == pairs
        at, own = places[hit], own[hit]
        common = math.ceil(self.size * least / (2 - least) - 1e-9)
        longest = math.floor(self.size * (2 - least) / least + 1e-9)
        if len(at) < common:
            return []
        start = np.flatnonzero(at[common - 1:] - at[:len(at) - common + 1] < longest)
        if not len(start):
            return []
        # A pair adds to the pairs in common unless the passage already holds it as often as
        # the template does, that is, unless it holds the occurrence ``counts`` before.
        order = np.argsort(own, kind="stable")
        back = np.arange(len(at)) - self.counts[own[order]]
        same = (back >= 0) & (own[order][np.maximum(back, 0)] == own[order])
        earlier = np.full(len(at), -1)
        earlier[order[same]] = order[back[same]]
        shared = np.zeros(len(start))
        best, last = np.zeros(len(start)), start.copy()
        for k in range(longest):
            now = np.minimum(start + k, len(at) - 1)
            size = at[now] - at[start] + 1
            inside = (start + k < len(at)) & (size <= longest)
            if not inside.any():
                break
            shared += inside & (earlier[now] < start)
            likeness = np.where(inside, 2 * shared / (self.size + size), 0)
            better = likeness > best
            best[better], last[better] = likeness[better], now[better]
        good = best >= least - 1e-9
        return list(zip(best[good].tolist(), at[start[good]].tolist(), at[last[good]].tolist()))


class LicenseFinder:
    def __init__(self, templates: list[tuple[str, str]], least: float = SIMILARITY):
        made = [Template.of(*t) for t in templates]
        self.templates, self.least = [t for t in made if t.size], least
        self.pairs = np.unique(np.concatenate([t.pairs for t in self.templates] or [np.empty(0, np.uint64)]))
        self.possible = np.zeros(1 << 16, bool)
        self.possible[self.pairs & np.uint64(0xFFFF)] = True

    def __call__(self, text: str) -> list[dict]:
        """The passages of ``text`` that are like a template, in order.

        Passages do not overlap: the most similar goes first, then the longest, then the
        first licence by name.
        """
        data, starts, pairs = word_pairs(text)
        places = np.flatnonzero(self.possible[(pairs & np.uint64(0xFFFF)).view(np.int64)])
        places = places[np.isin(pairs[places], self.pairs)]
        if not len(places):
            return []
        found = [(-likeness, first - last, t.license, first, last) for t in self.templates
                 for likeness, first, last in t.passages(places, pairs[places], self.least)]
        taken, out = bytearray(len(starts)), []
        for likeness, _, license, first, last in sorted(found):
            if 1 not in taken[first:last + 2]:
                taken[first:last + 2] = b"\1" * (last + 2 - first)
                end = data.find(b" ", int(starts[last + 1]))
                out.append({"license": license, "similarity": -likeness, "begin": int(starts[first]),
                            "end": end if end >= 0 else len(data)})
        return sorted(out, key=lambda x: x["begin"])


ARROW_PASSAGES = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("begin", pa.int64()), ("end", pa.int64())]))
PASSAGES = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType()),
                                     T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())]))


def add_licenses(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] | None = None,
                 least: float = SIMILARITY, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: the passages of a text that are like a licence template,
    each with its licence, Dice coefficient and place in the text's UTF-8 bytes.

    Null and empty texts have none. A column ``licenses`` of ``docs`` is replaced.
    """
    templates = standard_templates() if templates is None else templates

    def prepare():
        find = LicenseFinder(templates, least)
        return lambda texts: [pa.array([find(t) for t in texts], ARROW_PASSAGES)]

    return add_text_columns(docs, text, [T.StructField("licenses", PASSAGES)], prepare, keep)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document: one row for each passage found."""
    found = add_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")
