"""Licence detection by sentences: known sentences become identifiers, and rules match their order.

A text is cut into sentences and into lines, each is reduced to its letters and digits, and the
known ones are kept, also where they end a longer one, as after a line on copyright. The licence texts
are cut in the same way. A licence is found where the
sentences of one of its rules follow each other in the text, with no other known sentence between
them. Lines with an SPDX licence expression name their licences themselves.

Defined results: null, empty and licence-free texts give no rows; a licence that occurs several
times in a text is reported once, with its first place and how often it occurs; repeated documents
are each reported. The full text of a GNU licence, whose appendix shows how to allow later versions,
states its own version only. Only doc_id and text are read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import read_table

# Sentences of public licences and licence notices, by the identifier that the rules use.
SENTENCES = {
    "mit-title": "The MIT License",
    "mit-title-short": "MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-notice-next": (
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies "
        "or substantial portions of the Software."
    ),
    "mit0-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so."
    ),
    "apache-licensed-long": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-licenses-you": 'licenses this file to you under the Apache License, Version 2.0 (the "License");',
    "apache-licenses-it": 'licenses this file under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-terms": (
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 '
        "of this document."
    ),
    "gpl2-terms": (
        "This License applies to any program or other work which contains a notice placed by the copyright holder saying it may "
        "be distributed under the terms of this General Public License."
    ),
    "gpl3-terms": '"This License" refers to version 3 of the GNU General Public License.',
    "agpl3-terms": '"This License" refers to version 3 of the GNU Affero General Public License.',
    "lgpl2-terms": (
        "This License Agreement applies to any software library which contains a notice placed by the copyright holder or other "
        'authorized party saying it may be distributed under the terms of this Library General Public License (also called "this License").'
    ),
    "lgpl21-terms": (
        "This License Agreement applies to any software library or other program which contains a notice placed by the copyright "
        "holder or other authorized party saying it may be distributed under the terms of this Lesser General Public License "
        '(also called "this License").'
    ),
    "lgpl3-terms": (
        'As used herein, "this License" refers to version 3 of the GNU Lesser General Public License, and the "GNU GPL" refers to '
        "version 3 of the GNU General Public License."
    ),
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-terms": (
        '"Contributor" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software.'
    ),
    "bsd-conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-adverts": (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-released": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:"
    ),
    "boost-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and '
        "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
        "is furnished to do so, all subject to the following:"
    ),
    "epl2-notice": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0/"
    ),
    "epl2-notice-v": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is "
        "available at http://www.eclipse.org/legal/epl-2.0."
    ),
    "epl1-notice": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
        "accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"
    ),
    "bsd-style": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "mit-style": "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
    "cc0-waived": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "cc0-title": "CC0 1.0 Universal",
}

# Licence, and the sentences that state it in this order. Longer rules win where several begin alike.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice-next"]),
    ("MIT-0", ["mit0-grant"]),
    ("Apache-2.0", ["apache-licensed-long", "apache-compliance"]),
    ("Apache-2.0", ["apache-licenses-you", "apache-compliance"]),
    ("Apache-2.0", ["apache-licenses-it", "apache-compliance"]),
    ("Apache-2.0", ["apache-terms"]),
    ("Apache-2.0", ["apache-terms", "apache-licensed-long", "apache-compliance"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-terms"]),
    ("MPL-2.0", ["mpl2-terms", "mpl2-notice"]),
    ("BSD-4-Clause", ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-conditions", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-released"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("EPL-2.0", ["epl2-notice-v"]),
    ("EPL-1.0", ["epl1-notice"]),
    # The file that such a notice points to customarily holds the licence with three clauses.
    ("BSD-3-Clause", ["bsd-style"]),
    ("MIT", ["mit-style"]),
    ("CC0-1.0", ["cc0-waived"]),
    ("CC0-1.0", ["cc0-title"]),
]

# GNU licences by SPDX name: title, version, and the sentence by which the full text is known.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2", "gpl2-terms"),
    "GPL-3.0": ("GNU General Public License", "3", "gpl3-terms"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "agpl3-terms"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "lgpl2-terms"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "lgpl21-terms"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "lgpl3-terms"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# What one-line notices call a licence, without the word "License" at the end.
TITLES = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License v2.0"],
    "ISC": ["ISC"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
}


def _add(licence: str, *sentences: str) -> None:
    name = f"{licence} {len(SENTENCES)}"
    SENTENCES.update({f"{name} {n}": sentence for n, sentence in enumerate(sentences)})
    RULES.append((licence, [f"{name} {n}" for n in range(len(sentences))]))


for _licence, (_title, _version, _terms) in GNU.items():
    _free = "you can redistribute it and/or modify it under the terms of the"
    _by = "as published by the Free Software Foundation"
    RULES.append((f"{_licence}-only", [_terms]))
    for _mark in ",;":
        _add(f"{_licence}-or-later", f"{_free} {_title} {_by}{_mark} either version {_version} of the License, or (at your option) any later version.")
        RULES.append((f"{_licence}-only", [_terms, *RULES[-1][1]]))
        _add(f"{_licence}-only", f"{_free} {_title} {_by}{_mark} version {_version} of the License.")
    _add(f"{_licence}-only", f"{_free} {_title} version {_version} {_by}.")
    _short, _long = _licence.split("-")
    _numbers = [f"version {_version}", f"v{_version}", f"version {_long}", f"v{_long}", _long]
    TITLES[f"{_licence}-only"] = [f"{name} {n}" for name in (_title, f"GNU {_short}", _short) for n in _numbers] + [f"{_short}v{_version}"]
    TITLES[f"{_licence}-or-later"] = [f"{name} or {later}" for name in TITLES[f"{_licence}-only"] for later in ("later", "any later version")]
for _code, _title in CREATIVE_COMMONS.items():
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        _full = f"Creative Commons {_title.replace('NoDerivatives', 'NoDerivs') if _version == '3.0' else _title} {_version}"
        TITLES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", _full, f"{_full} {_scope}"]
    _add(
        f"CC-{_code}-4.0",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
        f'Creative Commons {_title} 4.0 International Public License ("Public License").',
    )

# Lines that hold only comment marks are blank.
SENTENCE_END = re.compile(r"(?<=[.:;!?])\s+|\n(?:[^\w\n]*\n)+")
LINE_END = re.compile(r"\n")
LIST_MARK = re.compile(r"^\W*(?:(?:\d{1,2}|[a-z])[.)]\s+)?")
# The holder's name differs from text to text, and may hold a full stop.
HOLDER = re.compile(r"^neither the names? of .*?(?=nor the names of )")
LETTER = re.compile(r"[^\W\d_]")
SPDX_NAME = r"[A-Za-z0-9](?:[\w.:+-]*[\w+])?"
SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t(]*({SPDX_NAME}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{SPDX_NAME})*)", re.IGNORECASE)
SPDX_EXCEPTION = re.compile(rf"\bWITH[ \t(]+{SPDX_NAME}", re.IGNORECASE)
NO_LICENCE = {"and", "or", "none", "noassertion"}
FOUND = "doc_id {}, license string, first_char long, times long"


def normalise(sentence: str) -> str:
    """Lower-case words with single spaces, without comment or list marks before them."""
    return HOLDER.sub("", " ".join(re.findall(r"\w+", LIST_MARK.sub("", sentence.lower()))))


def cut(text: str, end: re.Pattern[str]) -> Iterator[tuple[int, int]]:
    """(start, stop) of the parts of a text between the places where ``end`` matches."""
    start = 0
    for mark in end.finditer(text):
        yield start, mark.start()
        start = mark.end()
    yield start, len(text)


def sentences_of(text: str) -> list[str]:
    """The normalised sentences of a licence text; numbers alone are none."""
    return [normalise(text[start:stop]) for start, stop in cut(text, SENTENCE_END) if LETTER.search(text[start:stop])]


KNOWN = {sentence for text in SENTENCES.values() for sentence in sentences_of(text)}
# Known sentences by their last words. Short ones, such as titles, say nothing at the end of another.
LEAST_WORDS, LAST_WORDS = 8, 3
BY_END: dict[str, list[str]] = {}
for _sentence in sorted(KNOWN, key=len, reverse=True):
    if len(_sentence.split()) >= LEAST_WORDS:
        BY_END.setdefault(" ".join(_sentence.split()[-LAST_WORDS:]), []).append(_sentence)
NOTICE = re.compile(
    r"(?:(?:this|the|all) (?:\w+ ){1,3}(?:is|are) )?(?:licensed|released|distributed|available) under (?:the |an? )?"
    r"(.+?)(?: license)?(?: see (?:the )?license\b.*)?"
)
NAMED = {normalise(title): licence for licence, titles in TITLES.items() for title in titles}
LONGEST = max(map(len, SENTENCES.values())) * 2
SPDX_NAMES = {licence.lower(): licence for licence in [*(licence for licence, _ in RULES), *TITLES]}


def identifier(sentence: str) -> str | None:
    """The known sentence that this one is or ends with, or the licence that a one-line notice names."""
    if sentence in KNOWN:
        return sentence
    for ending in BY_END.get(" ".join(sentence.rsplit(" ", LAST_WORDS)[-LAST_WORDS:]), ()):
        if sentence.endswith(f" {ending}"):
            return ending
    notice = NOTICE.fullmatch(sentence) if " under " in sentence else None
    return NAMED.get(notice[1]) if notice else None


def sentence_rules(rules: list[tuple[str, list[str]]]) -> list[tuple[str, list[str]]]:
    """The rules by what ``identifier`` gives, the longest first."""
    stated = [(licence, [sentence for name in names for sentence in sentences_of(SENTENCES[name])]) for licence, names in rules]
    return sorted([*stated, *((licence, [licence]) for licence in TITLES)], key=lambda rule: -len(rule[1]))


def known_sentences(text: str) -> list[tuple[int, str]]:
    """(place, identifier) of the known sentences in order; a sentence may span lines or be a line of its own."""

    def known(end: re.Pattern[str]) -> list[tuple[int, int, str]]:
        parts = ((start, stop, identifier(normalise(text[start:stop]))) for start, stop in cut(text, end) if stop - start <= LONGEST)
        return [part for part in parts if part[2]]

    spans = known(SENTENCE_END)
    stops = [stop for _, stop, _ in spans]
    for start, stop, name in known(LINE_END):
        # A line that is in a known sentence, or that numbers one, is not a second find.
        after = bisect_right(stops, start)
        if after == len(stops) or spans[after][0] >= stop:
            spans.append((start, stop, name))
    return [(start, name) for start, _, name in sorted(spans)]


def spdx_licenses(text: str) -> Iterator[tuple[str, int]]:
    """(licence, place) of every licence that an SPDX line names."""
    for line in SPDX_LINE.finditer(text):
        for name in re.findall(SPDX_NAME, SPDX_EXCEPTION.sub("", line[1])):
            if name.lower() not in NO_LICENCE:
                # Older names of GNU licences end in the version or in a plus sign.
                old = name.upper().removesuffix("+")
                name = f"{old}-{'or-later' if name.endswith('+') else 'only'}" if old in GNU else name
                yield SPDX_NAMES.get(name.lower(), name), line.start()


def match_rules(found: list[tuple[int, str]], rules: list[tuple[str, list[str]]]) -> Iterator[tuple[str, int]]:
    """(licence, place) of every rule that the identifiers follow; at each place the first of ``rules`` counts."""
    names, at = [name for _, name in found], 0
    while at < len(names):
        licence, rule = next(((l, r) for l, r in rules if names[at : at + len(r)] == r), (None, names[at : at + 1]))
        if licence:
            yield licence, found[at][0]
        at += len(rule)


def find_licenses(docs: DataFrame, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """(doc_id, license, first_char, times) for every licence that a text of ``docs`` states."""
    ordered = sentence_rules(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                places: dict[str, list[int]] = {}
                text = text.as_py() or ""
                for licence, place in sorted([*match_rules(known_sentences(text), ordered), *spdx_licenses(text)], key=lambda find: find[1]):
                    places.setdefault(licence, []).append(place)
                rows += [(row, licence, at[0], len(at)) for licence, at in places.items()]
            if rows:
                owner, licence, first, times = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(owner)), pa.array(licence), pa.array(first), pa.array(times)],
                    ["doc_id", "license", "first_char", "times"],
                )

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND.format(docs.schema["doc_id"].dataType.simpleString()))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that the documents state."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
