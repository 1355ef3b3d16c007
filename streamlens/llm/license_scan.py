"""Find licence texts and notices in documents.

An inverted index picks candidates, and an alignment of the template with the words around
a candidate tells how much of it is there, and where. Long templates are indexed by winnowed
fingerprints. Short ones are indexed by single words, one more than may be missing, so that
every text with enough of the template has one of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.words import LOWER_ASCII, shingles, word_hashes

#: Words of a fingerprint, and fingerprints of which the least is kept: runs of 4 equal words always meet.
GRAM, WINDOW = 3, 2
#: Least number of words that may be added or missing before the alignment loses the template.
BAND = 8
#: Least share of a template's words that must be found.
MIN_COVERAGE = 0.8

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_SPACED = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in LOWER_ASCII)
RESULT = "license string, template int, coverage double, start int, end int, matched string"


#: Licence notices and opening texts as commonly published, by SPDX identifier. All BSD licences open alike.
_NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
}

#: Names that notices give to licences, and runs of words that tell a licence from others much like it.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "0BSD": ["Zero-Clause BSD License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "Artistic-1.0": ["Artistic License 1.0"],
}
_TELLING = {
    "MIT": ["mit", "subject to the following conditions", "shall be included in all"],
    "ISC": ["isc", "appear in all copies"],
    "Zlib": ["zlib"],
    "Unlicense": ["unlicense"],
    "0BSD": ["zero clause bsd", "0bsd"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "endorse or promote products"],
    "Apache-2.0": ["apache", "2 0", "version 2"],
    "MPL-1.1": ["mozilla public license", "mpl", "1 1"],
    "MPL-2.0": ["mozilla public license", "mpl", "2 0"],
    "CC0-1.0": ["cc0 1 0"],
    "Artistic-1.0": ["artistic license"],
}
#: The GNU licences: short name, full name, versions.
_GNU = [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _common_licenses() -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """Notices and whole texts of the common licences, and the runs of words that tell them apart."""
    templates = {name: list(texts) for name, texts in _NOTICES.items()}
    telling = {name: list(runs) for name, runs in _TELLING.items()}

    def add(name: str, texts: list[str], runs: list[str]) -> None:
        known = templates.setdefault(name, [])
        known.extend(text for text in [*texts, f"SPDX-License-Identifier: {name}"] if text not in known)
        telling.setdefault(name, []).extend([*runs, "identifier " + re.sub("[^a-z0-9]+", " ", name.lower())])

    for name, titles in _NAMES.items():
        add(name, [f"Licensed under the {title}" for title in titles], [])
    for short, title, versions in _GNU:
        for version in versions:
            number, spaced = version if "." in version else f"{version}.0", version.replace(".", " ")
            program = "library" if short == "LGPL" else "program"
            texts = [
                f"Licensed under the {title}, version {version}",
                f"Licensed under the {title} v{version}",
                f"under the {short}v{version}",
                f"under the {short} v{version}",
                f"under the {short} version {version}",
                f"under the {short}-{number}",
                f"This {program} is free software; you can redistribute it and/or modify it under the terms of the {title} "
                f"as published by the Free Software Foundation; either version {version} of the License",
            ]
            runs = [title.lower(), f"version {spaced}", f"v{spaced}", f"{short.lower()}v{spaced}", f"{short.lower()} v{spaced}"]
            runs += [f"{short.lower()} version {spaced}", f"{short.lower()} {number.replace('.', ' ')}"]
            add(f"{short}-{number}", texts, [*runs, f"refers to version {spaced} of the {title.lower()}"])
    for short, title in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"4.0": " International", "3.0": " Unported"}.get(version, "")
            texts = [f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {title} {version}{scope} License."]
            runs = [f"{name} {version}".lower().replace("-", " ").replace(".", " ") for name in (f"CC {short}", title)]
            add(f"CC-{short}-{version}", texts, runs)
    for file in sorted((files(__package__) / "licenses").iterdir(), key=lambda file: file.name):
        if file.name.endswith(".txt"):
            templates.setdefault(file.name[:-4], []).append(file.read_text(encoding="utf-8").strip())
    # These terms differ from the GPL's in their name, the preamble and one section.
    templates["AGPL-3.0"].append(re.sub("(?i)GNU General Public", "GNU Affero General Public", templates["GPL-3.0"][-1]))
    return templates, telling


#: Texts by licence, and runs of words by licence: a template that has such a run matches only where the run is whole.
TEMPLATES, TELLING = _common_licenses()


def fingerprints(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints and their places: the least in every run of ``WINDOW`` word runs."""
    grams = shingles(hashes, GRAM)
    if len(grams) <= WINDOW:
        return grams, np.arange(len(grams))
    least = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    at = np.unique(least.argmin(axis=1) + np.arange(len(least)))
    return grams[at], at


def align(places: dict[int, int], backward: dict[int, int], size: int, words: list[int]) -> tuple[int, int, int]:
    """Most template words found in order in ``words``, and the first and end word of that match.

    ``places`` has the template places of each word as bits, ``backward`` the same from its end.
    """

    def grown(bits: dict[int, int], row: list[int]) -> list[int]:
        left, found, counts = (1 << size) - 1, 0, []
        for word in row:
            if word in bits:  # longest common subsequence, a row of the table at once
                equal = left & bits[word]
                left = ((left + equal) | (left - equal)) & ((1 << size) - 1)
                found = size - left.bit_count()
            counts.append(found)
        return counts

    counts = grown(places, words)
    if not counts or not counts[-1]:
        return 0, 0, 0
    end = counts.index(counts[-1]) + 1
    return counts[-1], end - 1 - grown(backward, words[:end][::-1]).index(counts[-1]), end


class Template:
    """Words of a licence text, and how to find and align it."""

    def __init__(self, text: str, min_coverage: float, telling: list[str]):
        self.words = word_hashes(text.encode().translate(_SPACED).split())
        runs_of_words = [word_hashes(run.encode().split()).tobytes() for run in telling]
        self.telling = [run for run in runs_of_words if _has_run(self.words, run)]
        self.size = len(self.words)
        self.least = max(1, math.ceil(min_coverage * self.size - 1e-9))
        self.band = max(BAND, self.size // 64)
        self.places: dict[int, int] = {}
        self.backward: dict[int, int] = {}
        for at, word in enumerate(self.words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << at
            self.backward[word] = self.backward.get(word, 0) | 1 << (self.size - 1 - at)
        # Missing and added words break the text into runs; those of 4 words and more share fingerprints.
        runs = self.size - self.least + self.band + 1
        #: Fingerprints that a match has at least; short templates can't be sure of any.
        self.shared = (self.least - (GRAM + WINDOW - 2) * runs) // WINDOW

    def keys(self, text: str) -> list[tuple[int, int]]:
        """Words that the index has for a short template, with their places: the longest ones."""
        lengths = [len(word) for word in text.encode().translate(_SPACED).split()]
        longest = sorted(range(self.size), key=lambda at: -lengths[at])
        return [(int(self.words[at]), at) for at in longest[: self.size - self.least + 1]]


    def told(self, words: np.ndarray) -> bool:
        """Whether all runs that tell the licence from others are there."""
        return all(_has_run(words, run) for run in self.telling)


class LicenseIndex:
    """Inverted index of template words and fingerprints."""

    def __init__(self, templates: dict[str, list[str]], min_coverage: float, telling: dict[str, list[str]] = TELLING):
        self.names = [(name, number) for name, texts in templates.items() for number in range(len(texts))]
        self.templates = [Template(text, min_coverage, telling.get(name, [])) for name, texts in templates.items() for text in texts]
        self.by_word: dict[int, list[tuple[int, int]]] = {}
        self.by_print: dict[int, list[tuple[int, int]]] = {}
        for number, (template, text) in enumerate(zip(self.templates, (t for texts in templates.values() for t in texts), strict=True)):
            if template.shared > 0:
                for value, at in zip(*fingerprints(template.words), strict=True):
                    self.by_print.setdefault(int(value), []).append((number, int(at)))
            else:
                for value, at in template.keys(text):
                    self.by_word.setdefault(value, []).append((number, at))
        self.word_values, self.print_values = (np.array(sorted(index), np.uint64) for index in (self.by_word, self.by_print))

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """Templates that may be there, each with the first and end word of the stretch to align."""
        found = set()
        places = np.flatnonzero(_among(hashes, self.word_values))
        for value, place in zip(hashes[places].tolist(), places.tolist(), strict=True):
            for number, at in self.by_word[value]:
                template = self.templates[number]
                found.add((number, max(0, place - at - template.band), place - at + template.size + template.band))
        values, places = fingerprints(hashes)
        hits = _among(values, self.print_values)
        shifts: Counter[tuple[int, int]] = Counter()
        for value, place in zip(values[hits].tolist(), places[hits].tolist(), strict=True):
            shifts.update({(number, (place - at) // self.templates[number].band) for number, at in self.by_print[value]})
        for (number, shift), n in shifts.items():
            template = self.templates[number]
            if 3 * n >= template.shared:  # a match spreads over three neighbouring shifts at most
                found.add((number, max(0, (shift - 1) * template.band), (shift + 2) * template.band + template.size))
        return found

    def find(self, text: bytes) -> list[dict]:
        """Matches in order of their place; of overlapping ones, the one with most words found."""
        hashes = word_hashes(text.translate(_SPACED).split())
        matches = set()
        for number, low, high in self.candidates(hashes):
            template, near = self.templates[number], hashes[low:high].tolist()
            if len(near) < template.least or not template.told(hashes[low:high]):
                continue
            found, first, end = align(template.places, template.backward, template.size, near)
            if found >= template.least and template.told(hashes[low + first : low + end]):
                matches.add((-found, template.size, number, low + first, low + end))
        chosen: list[tuple[int, int, int, int]] = []
        for found, _, number, first, end in sorted(matches):
            if all(end <= other[0] or first >= other[1] for other in chosen):
                chosen.append((first, end, -found, number))
        if not chosen:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        rows = []
        for first, end, found, number in sorted(chosen):
            (a, _), (_, b) = spans[first], spans[end - 1]
            start, matched = len(text[:a].decode()), text[a:b].decode()
            name, template = self.names[number]
            rows.append({"license": name, "template": template, "coverage": found / self.templates[number].size, "start": start, "end": start + len(matched), "matched": matched})
        return rows


def _has_run(words: np.ndarray, run: bytes) -> bool:
    data, at = words.tobytes(), -1
    while (at := data.find(run, at + 1)) >= 0:
        if at % 8 == 0:
            return True
    return False


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in ``wanted``, a sorted array."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def find_licenses(
    docs: DataFrame, *, text_col: str = "text", templates: dict[str, list[str]] = TEMPLATES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Add ``licenses``, an array of matches with their licence, coverage and character span.

    Case and punctuation don't matter. Texts without a match, null and empty ones have an
    empty array. All rows and other columns stay; a column named ``licenses`` is replaced.
    """
    kept = docs.drop("licenses")
    kind = f"array<struct<{RESULT.replace(' ', ':').replace(',:', ',')}>>"
    schema = kept.withColumn("licenses", F.lit(None).cast(kind)).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates, min_coverage)
        fields = [("license", pa.string()), ("template", pa.int32()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32()), ("matched", pa.string())]
        for batch in batches:
            found = [index.find((text.as_py() or "").encode()) for text in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.struct(fields)))], names=[*batch.schema.names, "licenses"])

    return kept.mapInArrow(scan, schema)
