"""License notices in documents, found by their wording and ranked by compressing text with each notice as dictionary."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, product
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import read_table

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = [("GPL", "2", "2.0"), ("GPL", "3", "3.0"), ("LGPL", "2.1", "2.1"), ("LGPL", "3", "3.0"), ("AGPL", "3", "3.0")]
_CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Names of licenses as texts write them, by short name; one without a version stands for any.
NAMES = [
    *(("Apache-2.0", x) for x in ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0", "Apache License v2.0")),
    *(("MIT", x) for x in ("MIT License", "MIT/X11 License", "Expat License")),
    *(("ISC", x) for x in ("ISC License",)),
    *(("BSD-2-Clause", x) for x in ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License")),
    *(("BSD-3-Clause", x) for x in ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License")),
    ("BSD", "BSD License"),
    *(("MPL-2.0", x) for x in ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0")),
    *(("EPL-2.0", x) for x in ("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0")),
    *(("BSL-1.0", x) for x in ("Boost Software License, Version 1.0", "Boost Software License 1.0")),
    *(("Unlicense", x) for x in ("Unlicense",)),
    *(("CC0-1.0", x) for x in ("CC0 1.0", "CC0")),
    *(
        (f"{short}-{version}", name.format(v))
        for short, number, version in _GNU_VERSIONS
        for v in dict.fromkeys((number, version))
        for name in (
            f"GNU {_GNU[short]} Public License version {{}}", f"GNU {_GNU[short]} Public License v{{}}",
            f"GNU {_GNU[short]} Public License {{}}", f"{short} version {{}}", f"{short} v{{}}", f"{short}v{{}}", f"{short} {{}}",
        )
    ),
    *(
        (f"CC-{kind}-{version}", name)
        for (kind, long), version in product(_CC_KINDS.items(), ("1.0", "2.0", "2.5", "3.0", "4.0"))
        for name in (f"CC {kind} {version}", f"Creative Commons {long} {version}")
    ),
    *((short, f"GNU {long} Public License") for short, long in _GNU.items()),
    *((f"CC-{kind}", f"Creative Commons {long} License") for kind, long in _CC_KINDS.items()),
    *((f"GFDL-{v}", f"GNU Free Documentation License, Version {v}") for v in ("1.1", "1.2", "1.3")),
    ("GFDL", "GNU Free Documentation License"),
    ("Artistic-2.0", "Artistic License 2.0"),
]
_BSD = (
    "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that"
    " the following conditions are met"
)
_BSD_CLAUSES = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {{GNU {} Public License}} as"
    " published by the Free Software Foundation, either {{version {}}} of the License, or (at your option) any later version."
)
#: Wordings by which texts state their license, with its short name. Words in braces have to stand as they are.
NOTICES = [
    *(
        (short, f"{{{verb} under}}{the} {{{name}}}")
        for (short, name), verb, the in product(
            NAMES, ("This work is licensed", "licensed", "released", "available", "distributed"), ("", " the", " a")
        )
    ),
    *((short, f"{{under the terms of}} the {{{name}}}") for short, name in NAMES),
    *((short, f"{{{lead} {name}}}") for (short, name), lead in product([*NAMES, ("MIT", "MIT")], ("License:", "SPDX-License-Identifier:"))),
    *(("MIT", f"{{{verb} under {the}MIT}}") for verb, the in product(("licensed", "released", "available", "distributed"), ("", "the "))),
    ("MIT", "is {MIT licensed}"),
    ("MIT", "{Permission is hereby granted}, free of charge, to any {person obtaining} a copy of this software and"
            " associated documentation files, to deal in the software without restriction."),
    ("BSL-1.0", "{Permission is hereby granted}, free of charge, to any {person or organization obtaining} a copy of the"
                " software and accompanying documentation covered by this license"),
    ("ISC", "{Permission to use, copy, modify}, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "{Permission is granted to anyone} to use this software for any purpose, including commercial applications,"
             " and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is {free and unencumbered software} released into the public domain."),
    ("BSD", f"{_BSD}."),
    ("BSD-2-Clause", f"{_BSD_CLAUSES} {{This software is provided}} by"),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} 3. {{Neither the name}} of the copyright holder nor the names of its contributors may be"
                     " used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-4-Clause", f"{_BSD_CLAUSES} 3. {{All advertising materials}} mentioning features or use of this software must"
                     " display the following acknowledgement"),
    *((f"{short}-{version}", _GNU_HEADER.format(_GNU[short], number)) for short, number, version in _GNU_VERSIONS),
    ("GPL-2.0", "{GNU General Public License Version 2}, June 1991"),
    ("GPL-3.0", "{GNU General Public License Version 3}, 29 June 2007"),
    ("LGPL-2.1", "{GNU Lesser General Public License Version 2.1}, February 1999"),
    ("LGPL-3.0", "{GNU Lesser General Public License Version 3}, 29 June 2007"),
    ("AGPL-3.0", "{GNU Affero General Public License Version 3}, 19 November 2007"),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    ("MPL-2.0", "{Mozilla Public License Version 2.0} 1. Definitions"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("CC0-1.0", "To the extent possible under law, the author has {waived all copyright} and related rights to this work."),
    ("public-domain", "This work is in the {public domain}."),
    ("all-rights-reserved", "{All rights} {reserved}."),
]
#: Words that turn a notice into its opposite where it does not have them itself.
DENIALS = {"not", "no", "never", "isn", "nor"}
#: More than any number of words in a text; a difference weighs as much where places are compared.
FAR = 1 << 40


def _plain(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


class Notice(NamedTuple):
    """A wording as words; ``phrase`` numbers the unchangeable phrase that each is in, 0 for none."""

    license: str
    words: list[str]
    phrase: list[int]

    @classmethod
    def of(cls, name: str, wording: str) -> Notice:
        parts = [(_plain(part), i if i % 2 else 0) for i, part in enumerate(re.split(r"[{}]", wording))]
        return cls(name, [w for words, _ in parts for w in words], [i for words, i in parts for _ in words])

    @property
    def allowed(self) -> int:
        """Differing words with which it still counts: a tenth, but one at least, and two beside six free words."""
        return max(len(self.words) // 10, 1 + (self.phrase.count(0) > 5))

    def anchors(self) -> list[tuple[int, list[str]]]:
        """Runs of words with their places, of which every text that holds the notice has one unchanged."""
        if any(self.phrase):
            first = max(self.phrase, key=lambda i: (i > 0) * self.phrase.count(i))
            at = self.phrase.index(first)
            return [(at, self.words[at : at + self.phrase.count(first)])]
        pieces = self.allowed + 1
        cuts = [len(self.words) * i // pieces for i in range(pieces + 1)]
        return [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def placed(notice: list[str], block: list[str], phrase: list[int] | None = None) -> tuple[int, int, int]:
    """``(differences, start, end)`` of the place in the block that is nearest to the notice.

    Words are added, dropped or changed, but not within a phrase. Costs hold the
    differences times ``FAR``, less the start, so that the shortest place wins.
    """
    phrase = phrase or [0] * len(notice)
    costs = [-at for at in range(len(block) + 1)]
    for i, word in enumerate(notice):
        change = FAR * FAR if phrase[i] else FAR
        add = FAR * FAR if phrase[i] and phrase[i : i + 2] == [phrase[i]] * 2 else FAR
        before, costs = costs, [costs[0] + change]
        for at, other in enumerate(block):
            costs.append(min(before[at] + (0 if word == other else change), before[at + 1] + change, costs[at] + add))
    least = min(costs)
    return -(-least // FAR), -least % FAR, costs.index(least)


def differences(notice: list[str], block: list[str]) -> int:
    """Words to add, drop or change so that the notice stands in the block, other text around it aside."""
    return placed(notice, block)[0]


class NoticeRanking:
    """Finds notices in texts and ranks those in one place by how much better it compresses after them."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        self.anchors = defaultdict(list)
        for notice in (Notice.of(*n) for n in notices):
            for offset, words in notice.anchors():
                self.anchors[words[0]].append((words, offset, notice))
        self.names = defaultdict(list)
        for name in (Notice.of(short, f"{{{name}}}") for short, name in [*NAMES, ("MIT", "MIT")]):
            self.names[name.words[0]].append(name)
        self.alone = zstandard.ZstdCompressor(level=19)

    def saved(self, notice: Notice, block: list[str]) -> tuple[int, float]:
        """Bytes, and share of them, that a block saves when compressed after the notice."""
        raw = " ".join(block).encode()
        known = zstandard.ZstdCompressionDict(" ".join(notice.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        size, after = len(self.alone.compress(raw)), len(zstandard.ZstdCompressor(level=19, dict_data=known).compress(raw))
        return size - after, 1 - after / size

    def named_at(self, words: list[str], at: int) -> Notice | None:
        """The longest name of a license that stands at a place."""
        names = [n for n in self.names.get(words[at], ()) if words[at : at + len(n.words)] == n.words] if at < len(words) else []
        return max(names, key=lambda n: len(n.words), default=None)

    def _named(self, name: Notice, at: int) -> tuple[int, int, int, int, str, float]:
        size, share = self.saved(name, name.words)
        return -size, 0, at, at + len(name.words), name.license, share

    def in_words(self, words: list[str], headings: list[tuple[int, int]] = ()) -> list[tuple[int, str, float, int]]:
        """``(place, license, saved share, differences)`` of all notices; of overlapping ones, that which saves most bytes.

        A license's name alone counts as a notice if it fills one of the ``headings``,
        given by start and end, or is joined to a notice by "or" or "and".
        """
        found = {self._named(n, at) for at, end in headings if (n := self.named_at(words, at)) and at + len(n.words) == end > at + 1}
        for at, word in enumerate(words):
            for anchor, offset, notice in self.anchors.get(word, ()):
                if words[at : at + len(anchor)] != anchor:
                    continue
                first = max(0, at - offset - notice.allowed)
                block = words[first : at - offset + len(notice.words) + notice.allowed]
                differing, start, end = placed(notice.words, block, notice.phrase)
                if differing <= notice.allowed and not DENIALS.intersection(block[start:end]).difference(notice.words):
                    size, share = self.saved(notice, block[start:end])
                    found.add((-size, differing, first + start, first + end, notice.license, share))
        ends = {end for _, _, _, end, _, _ in found}
        while ends:
            joined = [end + 1 + (words[end + 1 : end + 2] == ["the"]) for end in ends if words[end : end + 1] in (["or"], ["and"])]
            others = {self._named(n, at) for at in joined if (n := self.named_at(words, at))} - found
            found |= others
            ends = {end for _, _, _, end, _, _ in others}
        kept = []
        for _, differing, start, end, name, share in sorted(found):
            near = bisect_right(kept, (start,))
            if (near == 0 or kept[near - 1][1] <= start) and (near == len(kept) or end <= kept[near][0]):
                kept.insert(near, (start, end, name, share, differing))
        return [(start, *rest) for start, _, *rest in kept]

    def in_text(self, text: str | None) -> list[tuple[int, str, float, int, str]]:
        """``(line number, license, saved share, differences, line)`` of each notice, by the line where it begins."""
        lines = (text or "").split("\n")
        ends = list(accumulate(len(_plain(line)) for line in lines))
        found = self.in_words(_plain(text or ""), list(zip([0, *ends], ends, strict=False)))
        return [(line := bisect_right(ends, at), *rest, lines[line]) for at, *rest in found]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``(doc_id, line_no, license, saved, differences, line)`` for each license notice, with the line where it begins.

    Letter case, punctuation, white space and line breaks within a notice don't
    count. Lines are numbered from 0; one with several notices is returned for
    each. A name alone counts where it fills a line. Null and empty texts state none; each of several repeated rows is
    reported; further columns are ignored.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranking = NoticeRanking(notices)
        for texts in batches:
            yield texts.map(ranking.in_text)

    found = F.pandas_udf(
        run, "array<struct<line_no int, license string, saved double, differences int, line string>>"
    )
    return docs.select("doc_id", F.inline(found("text")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of all documents."""
    return find_licenses(read_table(spark, base_dir, "documents"))
