"""License notices in documents, found by how well known wordings help to compress them.

Each wording has a few cue words of which at least one must stand in every notice that follows it. A cue makes a candidate
of the text around it: as many words on both sides as the longest wording has, within the paragraph. Where its words repeat a known wording, but for a few named differences, they are
compressed alone and with that wording as a raw dictionary. The wording that saves most bytes wins, and the search goes on
behind its words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wordings of public licences as they stand in files; the first line of each entry is its SPDX name.
WORDINGS = """
Apache-2.0
Licensed under the Apache License, Version 2.0.

Apache-2.0
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

MIT
Released under the MIT License.

MIT
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

GPL-2.0
This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.

GPL-3.0
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

GPL-3.0
This work is licensed under the GNU General Public License, version 3.

GPL-2.0
This work is licensed under the GNU General Public License, version 2.

LGPL-3.0
This work is licensed under the GNU Lesser General Public License, version 3.

AGPL-3.0
This work is licensed under the GNU Affero General Public License, version 3.

MPL-2.0
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.

BSD-3-Clause
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

BSD-3-Clause
Released under the BSD 3-Clause License.

ISC
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

CC-BY-4.0
Licensed under CC BY 4.0.

CC-BY-SA-4.0
Licensed under CC BY-SA 4.0.

CC-BY-NC-4.0
Licensed under CC BY-NC 4.0.

CC-BY-4.0
This work is licensed under the Creative Commons Attribution 4.0 International License.

CC-BY-SA-4.0
This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.

CC-BY-NC-4.0
This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.

CC0-1.0
This work is dedicated to the public domain under CC0 1.0.
"""

#: Words that turn a notice into its opposite, within it or right before it.
DENIALS = frozenset("no not never without except excluding neither nor non isn't aren't unlicensed".split())
EMPTY_LINE = re.compile(r"(?>\r\n?|\n)[^\S\r\n]*(?>\r\n?|\n)")
WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
CLOSING = re.compile(r"[^\w\s]*")
LEVEL = 9


@dataclass
class Wording:
    name: str
    text: bytes
    words: list[str]
    count: Counter
    pack: zstandard.ZstdCompressor
    telling: frozenset[str]  # words that set it apart from nearly the same wording of another licence


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def wordings(text: str = WORDINGS) -> list[Wording]:
    entries = [e.partition("\n")[::2] for e in text.strip().split("\n\n") if words_of(e.partition("\n")[2])]
    counts, out = [Counter(words_of(notice)) for _, notice in entries], []
    for (name, notice), own in zip(entries, counts):
        known = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        telling = {w for (other, _), c in zip(entries, counts) if other != name and 4 * (own & c).total() > 3 * max(own.total(), c.total())
                   for w in ((own - c) + (c - own))}
        out.append(Wording(name, notice.encode(), words_of(notice), own, zstandard.ZstdCompressor(level=LEVEL, dict_data=known), frozenset(telling)))
    return out


def cue_words(known: list[Wording], most: float) -> str:
    """A pattern of the words to look for: of each wording so many that a notice can't have changed all of them.

    Words that several wordings share come first, then long ones, which are rare in other text.
    """
    sharing, cues = Counter(w for k in known for w in k.count), set()
    for k in known:
        spare = int(most * len(k.words)) - sum(k.count[w] for w in cues)
        for w in sorted(k.count.keys() - cues, key=lambda w: (-len(w) - min(sharing[w], 5), w)):
            if spare < 0:
                break
            cues.add(w)
            spare -= k.count[w]
    return "(?iu)" + ("|".join(re.escape(w) for w in sorted(cues)) or "(?!)")


def paragraphs_of(text: str) -> list[tuple[int, int]]:
    gaps = [m.span() for m in EMPTY_LINE.finditer(text)]
    return list(zip([0, *(b for _, b in gaps)], [*(a for a, _ in gaps), len(text)]))


def align(known: list[str], block: list[str], most: float) -> tuple[int, int, list[tuple[str, str]]]:
    """First and last + 1 of the block's words that repeat the wording, and (words of the wording, words that stand instead).

    They lie around the longest run of words that both have; text before and after them doesn't count.
    """
    run = SequenceMatcher(None, known, block, autojunk=False).find_longest_match()
    spare = int(most * len(known))
    begin = max(0, run.b - run.a - spare)
    near = block[begin : run.b - run.a + len(known) + spare]
    steps = [s for s in SequenceMatcher(None, known, near, autojunk=False).get_opcodes()]
    if steps[0][0] == "insert":
        steps = steps[1:]
    if steps and steps[-1][0] == "insert":
        steps = steps[:-1]
    if not steps:
        return 0, 0, [(" ".join(known), "")]
    kind, a, b, c, d = steps[0]
    steps[0] = (kind, a, b, max(c, d - (b - a)), d)
    kind, a, b, c, d = steps[-1]
    steps[-1] = (kind, a, b, c, min(d, c + b - a))
    return begin + steps[0][3], begin + steps[-1][4], [(" ".join(known[a:b]), " ".join(near[c:d])) for kind, a, b, c, d in steps if kind != "equal"]


def find_notices(text: str, known: list[Wording], most: float = 0.1) -> list[tuple]:
    """(start, end, license, bytes saved, differences) of each notice that departs in at most ``most`` of its words.

    A changed number, such as another version, a denial, or a change of the words that tell two licences apart rules a
    wording out.
    """
    plain, cue, out = zstandard.ZstdCompressor(level=LEVEL), re.compile(cue_words(known, most)), []
    reach = int(max((len(w.words) for w in known), default=0) * (1 + most)) + 1
    for start, end in paragraphs_of(text):
        cues = [m.start() for m in cue.finditer(text, start, end)]
        if not cues:
            continue
        spans = [m.span() for m in WORD.finditer(text, start, end)]
        starts, done = [a for a, _ in spans], 0
        for i in [bisect_right(starts, c) - 1 for c in cues]:
            first, last = max(done, i - reach), min(len(spans), i + reach + 1)
            while i >= done and first <= i < last:
                found = best_wording(text, spans[first:last], known, plain, most)
                if not found:
                    break
                a, b = first + found[0], first + found[1]
                if a <= i < b:
                    stop = CLOSING.match(text, spans[b - 1][1]).end()
                    out.append((spans[a][0], stop, *found[2:]))
                    done = b
                elif b <= i:  # a notice beside this word, which its own words lead to
                    first = b
                else:
                    last = a
    return out


def best_wording(text: str, spans: list[tuple[int, int]], known: list[Wording], plain: zstandard.ZstdCompressor, most: float) -> tuple | None:
    """First and last + 1 of the words that repeat a wording, its name, the bytes it saves and the differences."""
    words = [text[a:b].lower() for a, b in spans]
    have = Counter(words)
    able = [w for w in known if (w.count - have).total() <= most * len(w.words)]  # no other can be confirmed
    if not able:
        return None
    found = []
    for i, w in enumerate(able):
        a, b, odd = align(w.words, words, most)
        changed = [x for pair in odd for x in " ".join(pair).split()]
        if sum(max(len(x.split()), len(y.split())) for x, y in odd) > most * len(w.words) or DENIALS & {*changed, *words[max(0, a - 1) : a]}:
            continue
        if not any(x in w.telling or any(c.isdigit() for c in x) for x in changed):
            own = text[spans[a][0] : CLOSING.match(text, spans[b - 1][1]).end()].encode()
            found.append((len(plain.compress(own)) - len(w.pack.compress(own)), len(w.words), i, a, b, odd))
    if not found:
        return None
    saved, _, i, a, b, odd = max(found)
    return a, b, able[i].name, saved, [f"{x} -> {y}" for x, y in odd]


def scan_licenses(docs: DataFrame, known: str = WORDINGS) -> DataFrame:
    """doc_id, start, end, license, saved_bytes and differences of every license notice in ``docs``.

    start and end count characters. Null texts have no notices; repeated rows give their notices again.
    """

    @F.arrow_udf("array<struct<start: int, end: int, license: string, saved_bytes: int, differences: array<string>>>")
    def scan(texts: pa.Array) -> pa.Array:
        templates = wordings(known)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("license", pa.string()), ("saved_bytes", pa.int32()), ("differences", pa.list_(pa.string()))]))
        names = ("start", "end", "license", "saved_bytes", "differences")
        return pa.array([[dict(zip(names, n)) for n in find_notices(t.as_py() or "", templates)] for t in texts], kind)

    return (docs.select("doc_id", "text").where(F.col("text").rlike(cue_words(wordings(known), 0.1)))
            .select("doc_id", F.explode(scan.asNondeterministic()(F.col("text"))).alias("notice")).select("doc_id", "notice.*"))
