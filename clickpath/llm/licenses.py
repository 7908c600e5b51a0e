"""Licence scans: known licence sentences, then rules over their order.

A text is cut into sentences, each is normalised to its lower-case words, and
known sentences get an identifier.  A rule is the sequence of identifiers that
makes up one licence notice; it matches where its sentences follow each other
with at most ``GAP`` other sentences between two of them.  Longer rules are
tried first, and a sentence serves one match only.  A known sentence that
completes no rule is reported as a fragment of its licence.  A known sentence may
hold a slot for a name.  Where a list of conditions goes on after the last one of a
rule, the licence isn't the rule's, so its match isn't whole.

Null and empty texts have no licences.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a name of up to ``NAME_WORDS`` words in a known sentence.
NAME = "<name>"
NAME_WORDS = 20

#: Licence sentences by identifier, as in the published notices.
SENTENCES = {
    "mit-short": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache-2-short": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-2-use": ["you may not use this file except in compliance with the License."],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl-3-short": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "gpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": [
        f"Neither the name of {NAME} nor the names of {whose} contributors may be used to endorse or promote products derived from this software without specific prior written permission."
        for whose in ("its", "his", "her", "their", "other", "the")
    ] + [
        f"{opening} {NAME} may not be used to endorse or promote products derived from this software without specific prior written permission."
        for opening in ("The name of", "The names of", "Neither the name of")
    ],
    "bsd-adverts": ["All advertising materials mentioning features or use of this software must display the following acknowledgement:"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "cc-by-nc-4-short": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-4-short": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-4-short": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}

#: Licence and the sentences of its notice, in order.
RULES = [
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-short", "apache-2-use", "apache-2-copy")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("Apache-2.0", ("apache-2-short",)),
    ("MIT", ("mit-short",)),
    ("GPL-3.0-only", ("gpl-3-short",)),
    ("ISC", ("isc-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-short",)),
    ("CC-BY-4.0", ("cc-by-4-short",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-short",)),
]

#: Names of licences in short notices such as "Licensed under the GPL v2."
SHORT_NAMES = {
    "MIT": ["the MIT License", "the MIT Licence", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0", "the MPL 2.0", "MPL-2.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0", "the Eclipse Public License 1.0", "the Eclipse Public License v1.0", "EPL-1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0", "the Eclipse Public License v2.0", "EPL-2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License", "a Creative Commons Zero v1.0 Universal License"],
    "Unlicense": ["the Unlicense"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
}
#: Licence, full name, short name and version of the GNU licences.
_GNU = [
    ("GPL-2.0", "General", "GPL", "2"), ("GPL-3.0", "General", "GPL", "3"), ("AGPL-3.0", "Affero General", "AGPL", "3"),
    ("LGPL-2.0", "Library General", "LGPL", "2"), ("LGPL-2.1", "Lesser General", "LGPL", "2.1"), ("LGPL-3.0", "Lesser General", "LGPL", "3"),
]
_WORKS = ["program", "library", "software", "file", "work", "project"]
_UNDER = ["Released under", "Licensed under", "Distributed under", *(f"This {work} is {done} under" for work in _WORKS for done in ("licensed", "released", "distributed"))]

for _licence, _name, _brief, _version in _GNU:
    _numbers = {_version, _licence.split("-")[1]}
    _names = [f"the GNU {_name} Public License{mark}{number}" for mark in (", version ", " version ", " v") for number in _numbers]
    _names += [f"the {gnu}{_brief}{mark}{number}" for gnu in ("", "GNU ") for mark in (" v", "v", " version ", " ") for number in _numbers]
    SHORT_NAMES[f"{_licence}-only"] = [*_names, f"{_licence}-only"]
    SHORT_NAMES[f"{_licence}-or-later"] = [*(f"{name}{later}" for name in _names for later in (" or later", " or any later version")), f"{_licence}-or-later"]
    _terms = [f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {_name} Public License" for work in _WORKS]
    _published = "as published by the Free Software Foundation"
    for _kind, _ends in {
        "only": [f" version {_version} {_published}.", f", version {_version}, {_published}.", f" {_published}; version {_version} of the License.", f" {_published}; version {_version}."],
        "or-later": [f" {_published}; either version {_version} of the License, or (at your option) any later version.", f" {_published}; either version {_version}, or (at your option) any later version."],
    }.items():
        _id = "gpl-free" if (_licence, _kind) == ("GPL-3.0", "or-later") else f"{_licence}-{_kind}-free".lower()
        SENTENCES[_id] = [*SENTENCES.get(_id, []), *(terms + end for terms in _terms for end in _ends)]
        RULES += [(f"{_licence}-{_kind}", (_id, "gpl-hope")), (f"{_licence}-{_kind}", (_id,))]

SENTENCES["gpl-hope"] += [f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;" for work in _WORKS]
SENTENCES |= {
    "mpl-2-subject": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "mpl-2-copy": [f"If a copy of the MPL was not distributed with this file, You can obtain one at {url}://mozilla.org/MPL/2.0/." for url in ("http", "https")],
    "epl-1-terms": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "epl-2-terms": [
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {version} which is available at {url}://www.eclipse.org/legal/epl-2.0"
        for version in ("2.0", "v2.0", "v. 2.0") for url in ("http", "https")
    ],
    "cc0-waiver": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."],
    "cc0-copy": ["You should have received a copy of the CC0 Public Domain Dedication along with this software."],
    "unlicense-free": ["This is free and unencumbered software released into the public domain."],
}
RULES += [
    ("MPL-2.0", ("mpl-2-subject", "mpl-2-copy")), ("MPL-2.0", ("mpl-2-subject",)), ("EPL-1.0", ("epl-1-terms",)), ("EPL-2.0", ("epl-2-terms",)),
    ("CC0-1.0", ("cc0-waiver", "cc0-copy")), ("CC0-1.0", ("cc0-waiver",)), ("Unlicense", ("unlicense-free",)),
]
for _licence, _names in SHORT_NAMES.items():
    _id = next((rule[0] for name, rule in RULES if name == _licence and len(rule) == 1 and rule[0].endswith("-short")), f"{_licence}-short".lower())
    SENTENCES[_id] = [*SENTENCES.get(_id, []), *(f"{under} {name}." for under in _UNDER for name in _names)]
    if (_licence, (_id,)) not in RULES:
        RULES.append((_licence, (_id,)))

#: Unknown sentences that may stand between two sentences of a rule, such as list numbers.
GAP = 2

_WORDS = re.compile(r"[a-z0-9]+")
#: A sentence ends at ". ", "; ", ": " or an empty line, but a single line break may be a wrapped line.
_END = re.compile(r"[.;:!?][\"')\]]*(?=\s|$)|\n[ \t]*\n")

#: The mark of a list's next item, and the end of a text in which one was just set.
_ITEM = r"(?:\(?(?:[0-9]{1,2}|[a-z])[.)]|[*•-])[ \t]+"
_MARK = re.compile(rf"[ \t]*\n\s*{_ITEM}", re.IGNORECASE)
_MARKED = re.compile(rf"(?:^|\s){_ITEM}$", re.IGNORECASE)


def normalised(sentence: str) -> str:
    return " ".join(_WORDS.findall(sentence.lower()))


#: Every known sentence holds one of these, so other texts need no closer look.
SIGNS = ("licen", "copyright", "permission", "redistribution", "warranty", "released", "distributed", "cc0", "advertising materials")


class Notices:
    """Sentences by identifier and rules over them, ready for the search."""

    def __init__(self, sentences: dict[str, list[str]], rules: list[tuple[str, tuple[str, ...]]]) -> None:
        pairs = [(sentence, name) for name, those in sentences.items() for sentence in those]
        self.known = {normalised(sentence): name for sentence, name in pairs if NAME not in sentence}
        self.known.pop("", None)
        #: The words before and after the slot of a name.
        self.named = [(*map(normalised, sentence.split(NAME)), name) for sentence, name in pairs if NAME in sentence]
        self.rules = sorted(rules, key=lambda rule: -len(rule[1]))
        fixed = [*self.known, *(f"{before} {after}" for before, after, _ in self.named)]
        openings = {r"\W+".join(sentence.split()[:3]) for sentence in [*self.known, *(before for before, *_ in self.named)]}
        self.openings = re.compile("|".join(sorted(openings)) or r"(?!)", re.IGNORECASE)
        self.longest = max(map(len, fixed), default=0) + (20 * NAME_WORDS if self.named else 0)
        self.signs = SIGNS if all(any(sign in sentence for sign in SIGNS) for sentence in fixed) else ("",)

    def identifier(self, sentence: str) -> str | None:
        """The identifier of a normalised sentence, if it is known."""
        if sentence in self.known:
            return self.known[sentence]
        for before, after, name in self.named:
            if sentence.startswith(f"{before} ") and sentence.endswith(f" {after}"):
                if 0 < len(sentence[len(before) : -len(after)].split()) <= NAME_WORDS:
                    return name
        return None


_STANDARD = Notices(SENTENCES, RULES)


def known_sentences(text: str, notices: Notices = _STANDARD) -> list[tuple[int, int, int, str]]:
    """``(number, start, end, identifier)`` of the known sentences of a text.

    A sentence is looked at from where the opening words of a known one stand,
    so a heading or list mark before it does no harm.
    """
    found: list[tuple[int, int, int, str]] = []
    lowered = text.lower()
    if not any(sign in lowered for sign in notices.signs):
        return found
    done = number = 0
    for opening in notices.openings.finditer(text):
        start = opening.start()
        if start < done or (start and text[start - 1].isalnum()):
            continue
        for end in _END.finditer(text, start):
            sentence = normalised(text[start : end.end()])
            name = notices.identifier(sentence)
            if name:
                number += sum(1 for _ in _END.finditer(text, done, start)) + 1
                done = end.end()
                found.append((number, start, done, name))
                break
            if len(sentence) > notices.longest:
                break
    return found


def licences(text: str, notices: Notices = _STANDARD) -> list[dict]:
    """Matches of the rules in a text, in order."""
    sentences = known_sentences(text, notices)
    found = []
    for name, rule in notices.rules if sentences else []:
        i = 0
        while i + len(rule) <= len(sentences):
            part = sentences[i : i + len(rule)]
            near = all(b[0] - a[0] <= GAP + 1 for a, b in zip(part, part[1:], strict=False))
            if near and tuple(sentence[3] for sentence in part) == rule:
                # A list of conditions that goes on holds one the rule doesn't know.
                goes_on = len(rule) > 2 and _MARKED.search(text[max(0, part[-1][1] - 12) : part[-1][1]]) and _MARK.match(text[part[-1][2] : part[-1][2] + 24])
                found.append({"licence": name, "start": part[0][1], "end": part[-1][2], "whole": not goes_on})
                del sentences[i : i + len(rule)]
            else:
                i += 1
    found += [{"licence": name, "start": start, "end": end, "whole": False} for _, start, end, name in sentences]
    return sorted(found, key=lambda match: match["start"])


def find_licences(text: Column, notices: Notices = _STANDARD) -> Column:
    """Licence notices of a string column: array of ``licence, start, end, whole``, offsets in code points.

    ``whole`` is false for a sentence that completes no rule; ``licence`` is then the sentence's identifier.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("whole", pa.bool_())]))

    @F.arrow_udf("array<struct<licence: string, start: bigint, end: bigint, whole: boolean>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([licences(text.as_py() or "", notices) for text in texts], kind)

    return scan(text)


def licence_matches(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    sentences: dict[str, list[str]] = SENTENCES,
    rules: list[tuple[str, tuple[str, ...]]] = RULES,
) -> DataFrame:
    """One row for each licence notice: ``key, licence, start, end, whole``.

    ``sentences`` and ``rules`` have the form of ``SENTENCES`` and ``RULES``, which they may extend or replace.
    """
    found = find_licences(F.col(text), Notices(sentences, rules))
    return docs.select(F.col(key), F.explode(found).alias("match")).select(key, "match.*")
