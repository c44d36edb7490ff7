"""Find licences in texts by the sentences that state them.

Sentences are normalised (case, punctuation and spacing do not count) and looked
up among known licence sentences, which gives each text a sequence of sentence
identifiers.  Rules are such sequences in order, and a licence is found where
its rule's sentences follow one another, with few other sentences between.
The rule with the most sentences wins where several begin.

Covered are MIT, ISC, 0BSD, BSD-2-Clause, BSD-3-Clause, Apache-2.0, MPL-2.0, EPL-2.0,
BSL-1.0, Zlib, Unlicense, CC0-1.0, GPL-2.0, GPL-3.0, LGPL-2.1, LGPL-3.0, AGPL-3.0, and
the six Creative Commons licences CC-BY to CC-BY-NC-ND in versions 3.0 and 4.0.
Texts under other licences give no row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetday.sources.tables import read_table

#: Names by which texts refer to a licence, besides its identifier.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _short, _long, _versions in [("GPL", "General", ["2", "3"]), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", ["3"])]:
    for _v in _versions:
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            f"{gnu}{name}{version}" for gnu in ("GNU ", "") for name in (f"{_long} Public License", _short)
            for version in (f", version {_v}", f" v{_v}", f" {_v}", f", version {_v}.0", f" v{_v}.0", f" {_v}.0")]
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _v, _area in [("3.0", "Unported"), ("4.0", "International")]:
        NAMES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", *[
            f"Creative Commons {_long} {_v}{end}" for end in ("", " License", f" {_area}", f" {_area} License")]]
#: How texts say that they are under a licence.
_STATED = ["Licensed under", "Released under", "Distributed under", "Available under", *[
    f"{this} is {how} under" for this in ("This work", "This project", "This software", "This program", "This library", "This file",
                                          "This document", "This code") for how in ("licensed", "released", "distributed")]]


def _statements(licence: str) -> list[str]:
    """Sentences that name a licence as the text's own."""
    named = [f"{stated} {article}{name}" for stated in _STATED for article in ("", "the ", "a ") for name in [licence, *NAMES[licence]]]
    return [*named, *[f"SPDX-License-Identifier: {licence}{end}" for end in ("", "-only", "-or-later", "+")]]


def _gnu_terms(name: str, version: str) -> list[str]:
    """The notice that the GNU licences ask to put at the start of each file, for one version or later ones."""
    return [f"{this} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
            f"{terms}" for this in ("This program", "This library", "This software", "This file", "It") for terms in (
                f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
                f"as published by the Free Software Foundation, version {version}",
                f"as published by the Free Software Foundation, version {version} of the License",
                f"version {version} as published by the Free Software Foundation")]


#: Known sentences by identifier, each in the forms it comes in.
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License",
                 "This project is licensed under the MIT License", "The MIT License (MIT)", "MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
              "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"],
    "apache-name": ["Licensed under the Apache License, Version 2.0",
                    "Licensed under the Apache License, Version 2.0 (the \"License\")", "Apache License Version 2.0"],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "gpl3-name": ["This work is licensed under the GNU General Public License, version 3",
                  "Licensed under the GNU General Public License, version 3", "GNU General Public License version 3"],
    "gpl-terms": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation, either version 3 of the "
                  "License, or (at your option) any later version"],
    "cc-by-nc-name": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                      "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-name": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                   "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission"],
    "gpl2-terms": _gnu_terms("General", "2"), "lgpl21-terms": _gnu_terms("Lesser General", "2.1"),
    "lgpl3-terms": _gnu_terms("Lesser General", "3"), "agpl3-terms": _gnu_terms("Affero General", "3"),
    "gpl2-name": ["GNU General Public License version 2", "GNU General Public License Version 2, June 1991"],
    "lgpl21-name": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl3-name": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "agpl3-name": ["GNU Affero General Public License version 3", "GNU Affero General Public License Version 3, 19 November 2007"],
    "mpl-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "mpl-name": ["Mozilla Public License Version 2.0"],
    "epl-terms": [f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {v}{end}"
                  for v in ("2.0", "v2.0", "v. 2.0") for end in ("", *[f" which is available at {http}://www.eclipse.org/legal/epl-2.0{tail}"
                                                             for http in ("http", "https") for tail in ("", ".html")])],
    "isc-grant": [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies"
                  for both in ("and", "and/or")],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                   "hereby granted"],
    "isc-name": ["ISC License"], "bsd2-name": ["BSD 2-Clause License"], "bsd3-name": ["BSD 3-Clause License"],
    "boost-name": ["Boost Software License - Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                   "alter it and redistribute it freely, subject to the following restrictions"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain"],
    "cc0-name": ["CC0 1.0 Universal"],
}
SENTENCES["gpl-terms"] += _gnu_terms("General", "3")
SENTENCES["gpl3-name"].append("GNU General Public License Version 3, 29 June 2007")
#: Identifiers of the sentences that name a licence, where they are not the licence's own with "-name".
_NAMED = {"MIT": "mit-name", "Apache-2.0": "apache-name", "GPL-3.0": "gpl3-name", "CC-BY-4.0": "cc-by-name",
          "CC-BY-NC-4.0": "cc-by-nc-name", "GPL-2.0": "gpl2-name", "LGPL-2.1": "lgpl21-name", "LGPL-3.0": "lgpl3-name",
          "AGPL-3.0": "agpl3-name", "MPL-2.0": "mpl-name", "ISC": "isc-name", "BSD-2-Clause": "bsd2-name",
          "BSD-3-Clause": "bsd3-name", "BSL-1.0": "boost-name", "CC0-1.0": "cc0-name"}
_NAMED = {licence: _NAMED.get(licence, f"{licence.lower()}-name") for licence in NAMES}
for _licence, _name in _NAMED.items():
    SENTENCES[_name] = [*SENTENCES.get(_name, []), *_statements(_licence)]
#: Licences and the sentences that state them, in order.
RULES = [
    ("MIT", ["mit-name"]), ("MIT", ["mit-grant", "mit-notice"]), ("MIT", ["mit-name", "mit-grant", "mit-notice", "as-is"]),
    ("Apache-2.0", ["apache-name"]), ("Apache-2.0", ["apache-name", "apache-comply"]),
    ("GPL-3.0", ["gpl3-name"]), ("GPL-3.0", ["gpl-terms"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]), ("CC-BY-4.0", ["cc-by-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd2-name", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd3-name", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("GPL-2.0", ["gpl2-terms"]), ("LGPL-2.1", ["lgpl21-terms"]), ("LGPL-3.0", ["lgpl3-terms"]), ("AGPL-3.0", ["agpl3-terms"]),
    ("MPL-2.0", ["mpl-terms"]), ("EPL-2.0", ["epl-terms"]), ("ISC", ["isc-grant"]), ("ISC", ["isc-name", "isc-grant"]),
    ("0BSD", ["0bsd-grant"]), ("Zlib", ["zlib-grant"]), ("Unlicense", ["unlicense-grant"]),
]
RULES += [(licence, [name]) for licence, name in _NAMED.items() if (licence, [name]) not in RULES]
#: Characters of other text allowed between two sentences of a rule, such as copyright lines.
MAX_BETWEEN = 600
#: Words between which a known sentence holds a name of the text's own, and what the known form has there.
OWN_NAMES = [("neither the name of", "nor the names of its contributors", "the copyright holder"),
             ("", "is licensed under", "this work"), ("", "is released under", "this work"), ("", "is distributed under", "this work")]
#: Most words of such a name.
MAX_NAME = 12

_WORDS = re.compile(r"\w+")
_OWN_NAMES = [tuple(tuple(text.split()) for text in row) for row in OWN_NAMES]
_PART_END = re.compile(r"(?<![.!?:;,])[.!?:;,]+(?=\s|\Z)|\n|\Z")


class Sentence(NamedTuple):
    """A known sentence in a text: its last part, and where it stands in characters."""

    name: str
    last_part: int
    start: int
    end: int


def with_known_name(words: tuple[str, ...]) -> tuple[str, ...]:
    """The words of a sentence, or of its beginning, with a name of its own replaced by the one in the known form."""
    for before, after, known in _OWN_NAMES:
        if words[:len(before)] != before or not before and after[-1] not in words:
            continue
        for at in range(len(before) + 1, min(len(words) - len(after), len(before) + MAX_NAME) + 1):
            if words[at:at + len(after)] == after:
                return (*before, *known, *words[at:])
        if before and len(words) <= len(before) + MAX_NAME + len(after):
            return before  # the name may go on
    return words


class LicenceScanner:
    """The sentences and rules, prepared once for many texts."""

    def __init__(self, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES):
        self.known = {tuple(_WORDS.findall(s.lower())): name for name, forms in sentences.items() for s in forms}
        self.beginnings = {words[:n + 1] for words in self.known for n in range(len(words))}
        self.rules = sorted(rules, key=lambda r: -len(r[1]))

    def sentences(self, text: str) -> list[Sentence]:
        """Known sentences in order; one may span several parts, since it can hold commas and line breaks."""
        parts, at = [], 0
        for end in _PART_END.finditer(text):
            if words := _WORDS.findall(text[at:end.end()].lower()):
                parts.append((words, at, end.end()))
            at = end.end()
        found, i = [], 0
        while i < len(parts):
            words, match, j = tuple(parts[i][0]), None, i
            while (form := with_known_name(words)) in self.beginnings:
                if name := self.known.get(form):
                    match = Sentence(name, j, parts[i][1], parts[j][2])
                j += 1
                if j == len(parts):
                    break
                words += tuple(parts[j][0])
            if match:
                found.append(match)
                i = match.last_part
            i += 1
        return found

    def licences(self, text: str | None) -> list[tuple[str, list[str], int, int]]:
        """Licences that a text states: ``(licence, its sentences, start, end)``, places in characters."""
        sentences, found, i = self.sentences(text or ""), [], 0
        while i < len(sentences):
            for licence, rule in self.rules:
                own = sentences[i:i + len(rule)]
                near = all(b.start - a.end <= MAX_BETWEEN for a, b in zip(own, own[1:]))
                if near and [s.name for s in own] == rule:
                    found.append((licence, rule, own[0].start, own[-1].end))
                    i += len(rule) - 1
                    break
            i += 1
        return found


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences stated in each document's whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per statement found: ``doc_id``, ``licence``, ``sentences`` (identifiers, in
    order), ``start`` and ``end`` (in characters).  Null and empty texts have none.
    """
    types = {"doc_id": None, "licence": pa.string(), "sentences": pa.list_(pa.string()), "start": pa.int64(), "end": pa.int64()}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner()
        for batch in batches:
            found = [(i, *licence) for i, text in enumerate(batch["text"]) for licence in scanner.licences(text.as_py())]
            if found:
                rows, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), *[pa.array(c, t) for c, t in zip(columns, list(types.values())[1:])]],
                    list(types))

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {id_type}, licence string, sentences array<string>, start long, end long")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
