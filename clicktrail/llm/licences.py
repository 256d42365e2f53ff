"""Licence notices found in documents with a suffix automaton of licence texts.

One automaton holds every run of words of all known notices. A document streams
through it word by word; the automaton always knows the longest run that ends at
the current word and where in which notices it stands. Long runs that follow each
other both in the document and in a notice are chained into a span, and the share
of the notice that the span covers says how surely the licence is meant. Licences
of one family share most of their words, so a span also needs the words that tell
its licence and version from others, and of overlapping spans the best covered wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import text_bytes
from clicktrail.llm.decontaminate import words

#: Words that name a licence wherever they stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}}} as"
    " published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any"
    " later version."
)
CC_KINDS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def gnu_notices(name: str, version: str, date: str) -> tuple[str, ...]:
    """The header of source files, a short notice and the title of a GNU licence."""
    return (
        GNU_NOTICE.format(name=name, version=version),
        f"This work is licensed under the {{GNU {name}}}, {{version {version}}}",
        f"Licensed under the {{GNU {name} v{version}}}",
        f"{{GNU {name} version {version}}}, {date}",
    )


def cc_notices(kind: str, version: str) -> tuple[str, ...]:
    """Notices of a Creative Commons licence by its short name, its full name and its address."""
    scope = "International" if version == "4.0" else "Unported"
    return (
        f"Licensed under {{CC {kind} {version}}}",
        f"This work is licensed under a {{Creative Commons {CC_KINDS[kind]} {version}}} {scope} License",
        f"http://{{creativecommons.org/licenses/{kind}/{version}}}",
    )


#: Short notices and the standard wording of longer ones, by label. Words in braces tell the
#: licence from its relatives: without them a span gives no label.
NOTICES = {
    "apache-2.0": (
        "Licensed under the {Apache License, Version 2.0}",
        "you may not use this file except in compliance with the License. You may obtain a copy of the"
        " License at http://www.{apache.org/licenses/LICENSE-2.0} Unless required by applicable law or agreed"
        " to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "mit-notice": (
        "Licensed under the {MIT License}",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software",
    ),
    "gpl-2.0": gnu_notices("General Public License", "2", "June 1991"),
    "gpl-3.0": gnu_notices("General Public License", "3", "29 June 2007"),
    "lgpl-2.0": gnu_notices("Library General Public License", "2", "June 1991"),
    "lgpl-2.1": gnu_notices("Lesser General Public License", "2.1", "February 1999"),
    "lgpl-3.0": gnu_notices("Lesser General Public License", "3", "29 June 2007"),
    "agpl-3.0": gnu_notices("Affero General Public License", "3", "19 November 2007"),
    **{f"cc-{kind}-{version}": cc_notices(kind, version) for kind in CC_KINDS for version in ("2.0", "2.5", "3.0", "4.0")},
    "cc0-1.0": (
        "Licensed under {CC0 1.0} Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring"
        " rights to this work",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    "bsd-3-clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission",
    ),
    "mpl-1.1": (
        "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you"
        " may not use this file except in compliance with the License.",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the"
        " MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the {Mozilla Public License Version 2.0}",
    ),
    "epl-1.0": (
        "made available under the terms of the {Eclipse Public License v1.0} which accompanies this distribution",
    ),
    "epl-2.0": ("made available under the terms of the {Eclipse Public License 2.0} which is available at",),
    "isc": (
        "Licensed under the {ISC License}",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    "bsl-1.0": (
        "Distributed under the {Boost Software License, Version 1.0}",
        "Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the software"
        " and accompanying documentation covered by this license",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and"
        " to alter it and redistribute it freely, subject to the following restrictions",
    ),
}

#: Words that a run needs to count towards a span, unless it holds a phrase.
LONG_RUN = 4
#: Words of other text that a span may contain between two runs.
LARGEST_GAP = 12
#: Share of a notice that a span must cover to give its label.
LEAST_COVER = 0.6


@dataclass
class State:
    length: int = 0
    link: int = -1
    step: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))


class SuffixAutomaton:
    """All runs of words of several texts; `ends` of a state says where its runs end in each text."""

    def __init__(self, texts: list[list[bytes]]) -> None:
        self.states = [State()]
        for text in texts:
            last = 0
            for word in text:
                last = self._add(last, word)
        for number, text in enumerate(texts):
            at = 0
            for end, word in enumerate(text, 1):
                at = state = self.states[at].step[word]
                while state > 0:
                    self.states[state].ends[number].append(end)
                    state = self.states[state].link

    def _add(self, last: int, word: bytes) -> int:
        states = self.states
        if (known := states[last].step.get(word)) is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        states.append(State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].step:
            states[at].step[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            known = states[at].step[word]
            fits = states[known].length == states[at].length + 1
            states[new].link = known if fits else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """A state for the shorter runs of `known`, those that end in a run of `at` and the word."""
        states = self.states
        states.append(State(states[at].length + 1, states[known].link, dict(states[known].step)))
        copy = len(states) - 1
        states[known].link = copy
        while at >= 0 and states[at].step.get(word) == known:
            states[at].step[word] = copy
            at = states[at].link
        return copy

    def runs(self, text: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Runs that cannot go on: (end in the text, words, state)."""
        states, at, length, before = self.states, 0, 0, -1
        alphabet = states[0].step
        for i in [i for i, word in enumerate(text) if word in alphabet]:
            if i != before + 1 and length:
                yield before + 1, length, at
                at = length = 0
            word, before = text[i], i
            if word not in states[at].step:
                if length:
                    yield i, length, at
                while word not in states[at].step:
                    at = states[at].link
                length = states[at].length
            at, length = states[at].step[word], length + 1
        if length:
            yield before + 1, length, at


class LicenceScanner:
    """Finds phrases and notice spans in the words of a text."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, tuple[str, ...]]) -> None:
        self.phrases = {tuple(words(p.encode())): label for p, label in phrases.items()}
        self.notices = [(label, words(n.encode())) for label, texts in notices.items() for n in texts]
        self.telling = [
            [b" %b " % b" ".join(words(part.encode())) for part in re.findall(r"\{(.*?)\}", notice)]
            for texts in notices.values()
            for notice in texts
        ]
        self.automaton = SuffixAutomaton([list(p) for p in self.phrases] + [text for _, text in self.notices])

    def places(self, text: list[bytes], end: int, length: int) -> Iterator[tuple[int, str]]:
        """Phrases within a run: where each starts, and its label."""
        for start in range(end - length, end - 1):
            for phrase, label in self.phrases.items():
                if start + len(phrase) <= end and tuple(text[start : start + len(phrase)]) == phrase:
                    yield start, label

    def scan(self, text: list[bytes]) -> tuple[dict[int, str], list[tuple[str, int, int, float]]]:
        """Phrases by where they start, and the spans: label, first word, word after the last, share covered.

        Well-covered spans without the words that tell their licence are left out.
        """
        found: dict[int, str] = {}
        chains: dict[int, tuple[int, int, int, int]] = {}
        spans: dict[tuple[int, int], tuple[str, int, int, float]] = {}
        for end, length, state in self.automaton.runs(text):
            if length < 2:
                continue
            named = dict(self.places(text, end, length))
            found |= named
            if length < LONG_RUN and not named:
                continue
            for number, ends in self.automaton.states[state].ends.items():
                if (notice := number - len(self.phrases)) < 0:
                    continue
                label, whole = self.notices[notice]
                first, last, reached, covered = chains.get(notice, (0, -LARGEST_GAP - 1, 0, 0))
                place = next((e for e in ends if e - length >= reached), None)
                if place is None or end - length - last > LARGEST_GAP:
                    first, covered, place = end - length, 0, ends[0]
                chains[notice] = (first, end, place, covered + length)
                spans[notice, first] = label, first, end, (covered + length) / len(whole)
        return found, [s for (notice, _), s in spans.items() if s[3] < LEAST_COVER or self.tells(notice, text[s[1] : s[2]])]

    def tells(self, notice: int, span: list[bytes]) -> bool:
        """Whether the span has the words that tell the notice's licence from others."""
        joined = b" %b " % b" ".join(span)
        return all(part in joined for part in self.telling[notice])


def best_spans(spans: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """The spans that give labels, in order: of those that overlap, the best covered, then the longest."""
    best: list[tuple[str, int, int, float]] = []
    for span in sorted(spans, key=lambda s: (-min(1.0, s[3]), s[1] - s[2], s[0])):
        if span[3] >= LEAST_COVER and all(span[2] <= kept[1] or kept[2] <= span[1] for kept in best):
            best.append(span)
    return sorted(best, key=lambda s: s[1])


def licence_notices(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, tuple[str, ...]] = NOTICES,
) -> DataFrame:
    """One row per document with the licences it names.

    `base_labels` come from the phrases alone, `labels` from notices as well. `score` is
    the largest share of a notice that one span covers, 0 without any. A NULL or empty
    text has no words and no labels. Repeated rows are scanned each; other columns are
    ignored.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score,
    spans (label, first word, word after the last, share of the notice).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(phrases, notices)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = words(text.as_py())
                found, spans = scanner.scan(tokens)
                sure = best_spans(spans)
                base = set(found.values())
                rows.append({
                    "doc_id": doc_id, "n_words": len(tokens), "n_base": len(found),
                    "first_word": min(found, default=None), "last_word": max(found, default=None),
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {s[0] for s in sure})),
                    "score": min(1.0, max((s[3] for s in spans), default=0.0)),
                    "spans": [dict(zip(("label", "start", "end", "cover"), s)) for s in sure],
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])
    schema = pa.schema([
        *[(name, pa.int64()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")],
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span)),
    ])
    return documents.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text")).mapInArrow(
        scan,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string,"
        " labels string, score double, spans array<struct<label: string, start: bigint, end: bigint, cover: double>>",
    )
