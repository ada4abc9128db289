"""Licence scan: a positional index over the rarest words of licence templates.

How rare a licence word is follows from the corpus itself.  Each file looks up
only its rarest licence words; where one stands about as far from the template's
key phrase as it should, the words on both sides of the phrase are aligned with the
template's, so that a word too many or too few costs no more than itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ALPHANUMERIC, Words, slices


@dataclass(frozen=True)
class Template:
    """A licence's wording: its label, its text, and the phrase that must be in the matched place.

    ``least`` is the share of the words that must match; 1 asks for the text as it stands.
    None of the words ``never`` may stand right before or after the phrase, where they
    would make it another licence.
    """

    label: str
    text: str
    key: str
    least: float = 0.8
    never: str = ""


# Short notices that count wherever their words stand consecutively.
NOTICES = (
    Template("mit", "under the mit license", "mit", 1.0),
    Template("apache-2", "apache license version 2", "apache", 1.0),
    Template("cc-by-nc", "cc by nc", "cc", 1.0),
)

# Opening words of common licences and of the notices that refer to them.
WORDINGS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license"),
    Template("gpl-3", "gnu general public license version 3", "general public license version 3", never="lesser affero library"),
    Template("gpl-2", "gnu general public license version 2", "general public license version 2", never="lesser affero library"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "lesser general public"),
    Template("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "affero general public"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    Template("lgpl", "gnu lesser general public license version", "lesser general public license version"),
    Template("lgpl", "gnu library general public license version", "library general public license version"),
    Template("agpl", "gnu affero general public license version", "affero general public license version"),
    Template("cc-by", "creative commons attribution", "creative commons attribution", never="sharealike share noncommercial non noderivs noderivatives no"),
    Template("cc-by-sa", "creative commons attribution sharealike", "attribution sharealike"),
    Template("cc-by-nd", "creative commons attribution noderivs", "attribution noderivs"),
    Template("cc-by-nd", "creative commons attribution noderivatives", "attribution noderivatives"),
    Template("cc-by-nc", "creative commons attribution noncommercial", "attribution noncommercial", never="sharealike share noderivs noderivatives no"),
    Template("cc-by-nc", "creative commons attribution non commercial", "attribution non commercial", never="sharealike share noderivs noderivatives no"),
    Template("cc-by-nc-sa", "creative commons attribution noncommercial sharealike", "attribution noncommercial sharealike"),
    Template("cc-by-nc-nd", "creative commons attribution noncommercial noderivs", "attribution noncommercial noderivs"),
    Template("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives", "attribution noncommercial noderivatives"),
    Template("cc0", "cc0 1 0 universal", "cc0"),
)


def _hashed(text: str) -> np.ndarray:
    return Words(pa.array([text]), ALPHANUMERIC).hashes()


# Words that begin comment lines; they may stand even within a key phrase.
LEADERS = np.concatenate([_hashed("rem"), _hashed("dnl")])


@dataclass(frozen=True)
class _Entry:
    template: int
    words: np.ndarray
    key: np.ndarray
    place: int  # of the key phrase
    anchors: np.ndarray  # places of the rarest words
    never: np.ndarray


class Index:
    """Templates with the places of their rarest words, as many as one damaged match still leaves."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[int, int]):
        self.templates, self.entries = templates, []
        for number, template in enumerate(templates):
            words = _hashed(template.text)
            # With at most this many words wrong, one of the anchors is right.
            wrong = int((1 - template.least) * len(words) + 1e-9)
            rarity = np.array([frequency.get(int(w), 0) for w in words])
            anchors = np.argsort(rarity, kind="stable")[: wrong + 1]
            key = _hashed(template.key)
            place = next(i for i in range(len(words)) if np.array_equal(words[i : i + len(key)], key))
            self.entries.append(_Entry(number, words, key, place, anchors, _hashed(template.never)))
        self.rare = np.unique(np.concatenate([e.words[e.anchors] for e in self.entries]))

    def find(self, hashes: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(row, template, first matching word, share of matching words) of every place that fits.

        ``hashes`` are the words of several texts in turn, text ``i`` from ``rows[i]``.
        """
        at = np.flatnonzero(np.isin(hashes, self.rare))
        found, values = [], hashes[at]
        for entry in self.entries:
            size, width, wrong = len(entry.words), len(entry.key), len(entry.anchors) - 1
            starts = np.unique(np.concatenate([at[values == entry.words[a]] - a for a in entry.anchors]))
            # Words too many or missing between an anchor and the key phrase shift them against each other.
            reach = wrong + width - 1 if wrong else 0
            first = np.unique(starts[:, None] + entry.place + np.arange(-reach, reach + 1))
            first = first[(first >= 0) & (first < len(hashes))]
            first = first[hashes[first] == entry.key[0]]
            row = np.searchsorted(rows, first, side="right") - 1
            last, good = first, np.ones(len(first), dtype=bool)
            for word in entry.key[1:]:
                last = np.minimum(last + 1, len(hashes) - 1)
                if wrong:
                    last = np.minimum(last + np.isin(hashes[last], LEADERS), len(hashes) - 1)
                good &= hashes[last] == word
            good &= last < rows[row + 1]
            if len(entry.never):
                good &= (first == rows[row]) | ~np.isin(hashes[first - 1], entry.never)
                good &= (last + 1 >= rows[row + 1]) | ~np.isin(hashes[np.minimum(last + 1, len(hashes) - 1)], entry.never)
            first, last, row = first[good], last[good], row[good]
            if not len(first):
                continue
            before, back = _aligned(entry.words[: entry.place][::-1], hashes, first, rows[row], -1, wrong)
            after, _ = _aligned(entry.words[entry.place + width :], hashes, last, rows[row + 1] - 1, 1, wrong)
            share = (before + width + after) / size
            good = share >= self.templates[entry.template].least
            found += zip(row[good].tolist(), [entry.template] * good.sum(), (first - back - rows[row])[good].tolist(), share[good].tolist())
        return found


def _aligned(words: np.ndarray, hashes: np.ndarray, places: np.ndarray, ends: np.ndarray, step: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``words`` follow each place in their order, and how far the last of them is away.

    ``step`` is the direction, ``ends`` the last place of each text that way.  At most
    ``shift`` more words may be inserted than missing up to any point, or the reverse.
    """
    room, none = (ends - places) * step, np.full(len(places), -1)
    best = {j: np.zeros(len(places), dtype=np.int64) for j in range(shift + 1)}  # by the number of words passed
    for i, word in enumerate(words, 1):
        now: dict[int, np.ndarray] = {}
        for j in range(max(0, i - shift), i + shift + 1):
            now[j] = np.maximum(best.get(j, none), now.get(j - 1, none))
            if j:
                same = (j <= room) & (hashes[np.clip(places + j * step, 0, len(hashes) - 1)] == word)
                now[j] = np.maximum(now[j], best.get(j - 1, none) + same)
        best = now
    table = np.stack(list(best.values()))
    return table.max(0), np.array(list(best))[table.argmax(0)]


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[int, int]:
    """In how many documents each word of the templates occurs; at most one count a template word."""
    known = np.unique(np.concatenate([_hashed(t.text) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for part in (p for b in batches for p in slices(b, "text")):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            hit = np.isin(hashes, known)
            once = np.unique(words.row_of_word()[hit] * len(known) + np.searchsorted(known, hashes[hit]))
            total += np.bincount(once % len(known), minlength=len(known))
        yield pa.record_batch([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    counts = docs.select(docs[text].alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(known[r["word"]]): r["n"] for r in counts.collect()}


def scan(docs: DataFrame, templates: tuple[Template, ...] = NOTICES + WORDINGS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every licence found in every whole text: ``doc_id``, ``n_words`` and ``matches``.

    ``matches`` lists the label, the template's number, the first word (from 0) and
    the share of matching words, in order of place.  One row per input row; a null
    or empty text has no words and no matches.
    """
    index = Index(templates, word_frequencies(docs, templates, text))
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    fields = pa.struct([("label", pa.string()), ("template", pa.int32()), ("first_word", pa.int64()), ("share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            matches: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for row, template, first, share in sorted(index.find(words.hashes(), words.rows), key=lambda m: (m[0], m[2], m[1])):
                matches[row].append({"label": templates[template].label, "template": template, "first_word": first, "share": share})
            yield pa.record_batch([part.column("doc_id"), pa.array(words.counts()), pa.array(matches, pa.list_(fields))], ["doc_id", "n_words", "matches"])

    return rows.mapInArrow(run, "doc_id long, n_words long, matches array<struct<label string, template int, first_word long, share double>>")
