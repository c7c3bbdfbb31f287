"""Licence scan: known licence sentences are recognised, and their order tells which licence a text carries."""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import DataFrame

from candlewick.llm.batches import with_results
from candlewick.workspace import ship_package

#: SPDX identifier and the names under which notices refer to the licence; {v} stands for each version.
NAMES = [
    ("MIT", (), ["MIT License", "MIT"]),
    ("Apache-{v}", ("2.0",), ["Apache License, Version {v}", "Apache License {v}", "Apache {v} License", "Apache-{v}"]),
    ("GPL-{v}", ("2.0", "3.0"), ["GNU General Public License, version {v}", "GNU General Public License v{v}", "GNU GPL v{v}", "GPLv{v}", "GPL-{v}"]),
    ("LGPL-{v}", ("2.1", "3.0"), ["GNU Lesser General Public License, version {v}", "GNU Lesser General Public License v{v}", "GNU LGPL v{v}", "LGPLv{v}"]),
    ("AGPL-{v}", ("3.0",), ["GNU Affero General Public License, version {v}", "GNU Affero General Public License v{v}", "GNU AGPL v{v}", "AGPLv{v}"]),
    ("MPL-{v}", ("1.1", "2.0"), ["Mozilla Public License, version {v}", "Mozilla Public License {v}", "MPL {v}"]),
    ("BSD-2-Clause", (), ["BSD 2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", (), ["BSD 3-Clause License", "New BSD License", "Modified BSD License"]),
    ("ISC", (), ["ISC License"]),
    ("CC0-1.0", (), ["CC0 1.0", "Creative Commons Zero v1.0 Universal"]),
] + [
    (f"CC-{short}-{{v}}", ("2.0", "2.5", "3.0", "4.0"), [f"CC {short} {{v}}", f"CC-{short}-{{v}}", f"Creative Commons {long} {{v}} License",
                                                        f"Creative Commons {long} {{v}} International License",
                                                        f"Creative Commons {long} {{v}} International", f"Creative Commons {long} {{v}}",
                                                        f"Creative Commons {long} {{v}} Unported License", f"Creative Commons {long} {{v}} Unported"])
    for short, long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
]
#: How notices begin and what they say before a licence's name.
SUBJECTS = ["", "this work is", "this text is", "this software is", "this project is", "this document is", "this article is", "this file is", "content is", "code is"]
VERBS = ["licensed under", "released under", "distributed under", "available under", "made available under", "published under", "distributed under the terms of"]

#: Sentences of full licence texts and file headers.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public-domain": "This is free and unencumbered software released into the public domain",
}
#: Other wordings of these sentences, and the opening lines of full texts.
WORDINGS = [
    ("mit-condition", "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software"),
    ("mit-free-grant", SENTENCES["mit-grant"].removesuffix(", subject to the following conditions")),
    ("notice-Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("notice-GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("notice-GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("notice-LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("notice-LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("notice-AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]
#: Sentences that name a holder, whose name stands at {}.
OPEN_SENTENCES = [
    (f"{start} {{}} {may} be used to endorse or promote products derived from this software without specific prior written permission", "bsd-names")
    for start, may in (("Neither the", "may"), ("The name", "may not"), ("The names", "may not"))
]
#: Licences whose file headers differ only in the licence's name and version.
HEADERS = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
           ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
HEADER = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License"
PUBLISHED = "as published by the Free Software Foundation"
#: Which sentences, in this order, make which licence. The longest sequence that fits decides.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-grant"]), ("MIT-0", ["mit-free-grant"]), ("ISC", ["isc-grant"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]), ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-header", "apache-copy"]), ("Apache-2.0", ["apache-header"]), ("MPL-2.0", ["mpl-header"]),
    ("Unlicense", ["public-domain"]),
]

_WORD = re.compile(r"\w+")
_BEGINNING = re.compile(r"(?:\A|\n|[.:;!?]\s)(?=[ \t]*+[^\w\n]{0,8}(\w+)[^\w\n]{1,8}(\w+))")
_BOUNDARY = re.compile(r"[^\w]*?(?:[.:;!?\n]|\Z)")
#: What else may follow a licence's name: a comma, bracket, quotation mark or dash, or a word that begins a clause.
_CLAUSE_WORDS = ("and as at available because but by copyright except for found from if in included is licence license licences licenses on or please "
                 "provided regardless see since so subject terms that the this to unless when where which while with you your")
_CLAUSE = re.compile(rf"""\s*[,()\[\]"”/]|\s+[-–—&]|\s+(?:{_CLAUSE_WORDS.replace(" ", "|")})\b""", re.IGNORECASE)
#: What stands between two licences of one notice.
_FURTHER = re.compile(r"(?:\s+licen[cs]e)?(?:\s*[,/&]\s*|\s+)(?:(?:and/or|and|or)\s+)?(?:under\s+)?(?:(?:the|an?)\s+)?", re.IGNORECASE)
#: Ways to add later versions to a licence's name, or to rule them out.
_VERSIONS = {"": ("",), "-or-later": ("or later", "or newer", "or any later version", "or at your option any later version"), "-only": ("only",)}


def normalised(sentence: str) -> tuple[str, ...]:
    """The words of a sentence in lower case, without punctuation and line breaks."""
    return tuple(_WORD.findall(sentence.lower()))


@cache
def knowledge() -> tuple[dict, dict, dict, dict]:
    """(sentences by their first two words: [(words, identifier)], longest first; rules by their first identifier, longest first;
    names of licences, longest first; patterns of sentences with a holder by their first two words)."""
    known, rules, named = dict((normalised(s), name) for name, s in SENTENCES.items()), list(RULES), {}
    known |= {normalised(s): name for name, s in WORDINGS}
    for spdx, kind, version in HEADERS:
        for subject in ("program", "library", "software", "file", "package"):
            header = HEADER.format(subject, kind)
            known[normalised(f"{header} {PUBLISHED}; either version {version} of the License, or (at your option) any later version")] = f"header-{spdx}-or-later"
            for only in (f"version {version} {PUBLISHED}", f"{PUBLISHED}, version {version}", f"{PUBLISHED}, version {version} of the License"):
                known[normalised(f"{header} {only}")] = f"header-{spdx}-only"
        rules += [(spdx + more, [f"header-{spdx}{more}"]) for more in ("-or-later", "-only")]
    for spdx, versions, names in NAMES:
        for version in versions or ("",):
            for more, endings in _VERSIONS.items() if "GPL" in spdx else [("", ("",))]:
                licence = spdx.replace("{v}", version) + more
                rules.append((licence, [f"notice-{licence}"]))
                named[normalised(licence)] = f"notice-{licence}"
                for name in names:
                    for spelled in {version, version.removesuffix(".0")}:
                        for ending in endings:
                            named[normalised(f"{name.replace('{v}', spelled)} {ending}")] = f"notice-{licence}"
    for words, notice in named.items():
        for subject in SUBJECTS:
            for verb in VERBS:
                for article in ("", "the", "a"):
                    known[normalised(f"{subject} {verb} {article}") + words] = notice
        known[normalised("SPDX-License-Identifier") + words] = notice
    sentences: dict = {}
    for words, name in sorted(known.items(), key=lambda item: -len(item[0])):
        sentences.setdefault(words[:2], {}).setdefault(len(words), {})[words] = name
    by_length: dict = {}
    for words, name in sorted(named.items(), key=lambda item: -len(item[0])):
        by_length.setdefault(len(words), {})[words] = name
    by_first: dict = {}
    for licence, names in sorted(rules, key=lambda rule: -len(rule[1])):
        by_first.setdefault(names[0], []).append((licence, names))
    patterns: dict = {}
    for sentence, name in OPEN_SENTENCES:
        head, tail = map(normalised, sentence.split("{}"))
        pattern = r"\W+".join(head) + r"\W(?:(?!\n\s*\n).)+?\W" + r"\W+".join(tail) + r"\b"
        patterns.setdefault(head[:2], []).append((re.compile(pattern, re.IGNORECASE | re.DOTALL), name))
    return sentences, by_first, by_length, patterns


def _known_at(text: str, start: int, lengths: dict) -> tuple[int, str] | None:
    """(end, identifier) of the longest known sentence or name that begins at ``start`` and is complete there."""
    words, ends = [], []
    for word in _WORD.finditer(text, start):
        words.append(word[0].lower())
        ends.append(word.end())
        if len(words) == max(lengths):
            break
    for n, sentences in lengths.items():
        name = sentences.get(tuple(words[:n])) if n <= len(words) else None
        if name and (_BOUNDARY.match(text, ends[n - 1]) or name.startswith("notice-") and _CLAUSE.match(text, ends[n - 1])):
            return ends[n - 1], name
    return None


def sentence_ids(text: str) -> list[tuple[int, int, str]]:
    """(start, end, identifier) of every known licence sentence; sentences begin after a stop or on a new line and may be wrapped.

    A notice that names several licences counts once for each.
    """
    (known, _, names, patterns), found, free = knowledge(), [], 0
    for m in _BEGINNING.finditer(text):
        first = m[1].lower(), m[2].lower()
        if m.start(1) < free or first not in known and first not in patterns:
            continue
        start = m.start(1)
        hit = _known_at(text, start, known[first]) if first in known else None
        if not hit:
            hit = next(((p.end(), name) for pattern, name in patterns.get(first, []) if (p := pattern.match(text, start))), None)
        while hit:
            free, name = hit
            found.append((start, free, name))
            further = _FURTHER.match(text, free) if name.startswith("notice-") else None
            start = further.end() if further else free
            hit = _known_at(text, start, names) if further and text[start:start + 1].isalnum() else None
    return found


def licences(text: str) -> list[tuple[int, int, str]]:
    """(start, end, SPDX identifier) of every licence whose sentences follow each other in the order of its rule."""
    rules, sentences, found, at = knowledge()[1], sentence_ids(text), [], 0
    while at < len(sentences):
        names = [name for *_, name in sentences[at:at + 8]]
        licence, size = next(((rule, len(order)) for rule, order in rules.get(names[0], []) if names[:len(order)] == order), (None, 1))
        if licence:
            found.append((sentences[at][0], sentences[at + size - 1][1], licence))
        at += size
    return found


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, licences array<string>, spans string).

    ``licences`` has each SPDX identifier once, in order of appearance; ``spans`` lists ``licence:start:end``
    (code points, end exclusive), comma-joined. Both are empty for texts without a known licence, null and
    empty ones among them. An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)

    def scan(texts):
        found = [licences(t or "") for t in texts]
        return {"licences": [list(dict.fromkeys(x for *_, x in f)) for f in found], "spans": [",".join(f"{x}:{a}:{b}" for a, b, x in f) for f in found]}

    return with_results(docs, [id_col], text_col, scan, "licences array<string>, spans string")
