"""Licence notices in texts, found by conditional compression.

A notice compresses well when the compressor already knows the licence's
wording. Each sentence that mentions a licence, copyright or warranty is
compressed alone and with every template as a raw dictionary; the templates
that save most bytes are the likeliest licences.

The best ones are confirmed by their exact wording. The longest stretch of words
common to sentence and template is extended over small differences. It must name
the licence, or be long. Words that tell licences apart, such as "Lesser",
"NonCommercial" or a version, may not differ in it or right beside it. So a
notice is also found inside a longer sentence, and one of an unknown licence is
not taken for a similar one.

Null and empty texts, and sentences without such a word, give no notice. Equal
matches go to the licence that comes first in code-point order. Rows are scanned
one by one, repeated or not.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import map_rows

# Usual notices of public licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD-3-Clause": "Released under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without modification,"
    " are permitted provided that the following conditions are met:",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2. This program is free software; you can redistribute it"
    " and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software: you can redistribute it"
    " and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License.",
    "ISC": "Released under the ISC License. Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    ' associated documentation files (the "Software"), to deal in the Software without restriction',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. Licensed under the Mozilla Public License, version 2.0.",
}

_MENTION = re.compile(r"licen[sc]|copyright|permission is|warrant|redistribut", re.IGNORECASE)
_SENTENCE = re.compile(r"(?<=[.!?;])\s+(?=[A-Z])")
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# Words that name a licence, one of its variants or its version. Years are no versions.
_NAME = re.compile(
    r"mit|isc|bsd|apache|mozilla|mpl|gnu|gpl|lgpl|agpl|gplv|lgplv|agplv|gfdl|eclipse|epl|artistic|affero|lesser|library|creative|commons|cc"
    r"|attribution|noncommercial|commercial|sharealike|noderivatives|noderivs|nc|sa|nd|clause"
)
_VERSION = re.compile(r"\d{1,2}(?:\.\d+)*")
# Templates whose wording is compared, best first.
FINALISTS = 5
# Fewest bytes that a template saves, and fewest words in common, with and without the licence's name.
LEAST_SAVED = 8
LEAST_NAMED, LEAST_UNNAMED = 3, 12
# Words in a row that may differ inside a notice, and words beside it that are looked at.
GAP = 3
BESIDE = 2


def wording(text: str) -> list[str]:
    """Words of a text as they are compared; "licence" and "licensed" are spelt one way."""
    return ["license" if w == "licence" else "licensed" if w == "licenced" else w for w in _WORD.findall(text.lower())]


def _tells(words: list[str]) -> bool:
    return any(_NAME.fullmatch(w) or _VERSION.fullmatch(w) for w in words)


def common_wording(template: list[str], tokens: list[str]) -> int:
    """Words of a notice that agree with the template; 0 if there is no notice, or it is another licence's."""
    blocks = [m for m in SequenceMatcher(None, template, tokens, autojunk=False).get_matching_blocks() if m.size]
    if not blocks:
        return 0
    first = last = max(range(len(blocks)), key=lambda k: blocks[k].size)
    near = lambda one, other: max(other.a - one.a, other.b - one.b) - one.size <= GAP
    while first > 0 and near(blocks[first - 1], blocks[first]):
        first -= 1
    while last + 1 < len(blocks) and near(blocks[last], blocks[last + 1]):
        last += 1
    chosen = blocks[first : last + 1]
    for one, other in zip(chosen, chosen[1:]):
        if _tells(template[one.a + one.size : other.a]) or _tells(tokens[one.b + one.size : other.b]):
            return 0
    start, end = chosen[0].b, chosen[-1].b + chosen[-1].size
    if _tells(tokens[max(0, start - BESIDE) : start]) or _tells(tokens[end : end + BESIDE]):
        return 0
    same = [w for m in chosen for w in tokens[m.b : m.b + m.size]]
    named = any(_NAME.fullmatch(w) for w in same)
    return len(same) if len(same) >= (LEAST_NAMED if named else LEAST_UNNAMED) else 0


class Scanner:
    """Compressors for a set of templates."""

    def __init__(self, templates: dict[str, str]):
        raw = lambda text: zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.plain = zstandard.ZstdCompressor(level=19)
        self.primed = {name: zstandard.ZstdCompressor(level=19, dict_data=raw(text)) for name, text in sorted(templates.items())}
        self.wording = {name: wording(text) for name, text in templates.items()}
        self.known: dict[str, tuple[str, int, float] | None] = {}

    def match(self, block: str) -> tuple[str, int, float] | None:
        """Licence of a block, the bytes its template saves, and the share of words that agree; None if none is confirmed."""
        if block not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            self.known[block] = self._match(block)
        return self.known[block]

    def _match(self, block: str) -> tuple[str, int, float] | None:
        data, tokens = block.encode(), wording(block)
        alone = len(self.plain.compress(data))
        saved = sorted(((alone - len(c.compress(data)), name) for name, c in self.primed.items()), key=lambda x: (-x[0], x[1]))
        confirmed = []
        for bytes_saved, name in saved[:FINALISTS]:
            same = common_wording(self.wording[name], tokens) if bytes_saved >= LEAST_SAVED else 0
            if same:
                confirmed.append((same / len(tokens), bytes_saved, name))
        if not confirmed:
            return None
        share, bytes_saved, name = max(confirmed, key=lambda x: x[:2])
        return name, bytes_saved, share


def licence_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``licences``, ``lines``, ``bytes_saved``, ``agreement``) of every text: its notices in order, as equally long lists.

    ``lines`` are line numbers from 0.
    """

    def row(scanner: Scanner, row_key, value: str | None) -> tuple:
        found = []
        if value and _MENTION.search(value):
            for number, line in enumerate(value.split("\n")):
                for sentence in _SENTENCE.split(line.strip()) if _MENTION.search(line) else ():
                    if _MENTION.search(sentence) and (match := scanner.match(sentence)):
                        found.append((match[0], number, *match[1:]))
        return row_key, *([x[i] for x in found] for i in range(4))

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, licences array<string>, lines array<int>, bytes_saved array<int>, agreement array<double>"
    return map_rows(rows, row, schema, lambda: (Scanner(templates),)).withColumnRenamed("key", key)
