"""Licence notices in documents, found by a trained paragraph classifier.

Each line of a text is a paragraph, and is read in overlapping windows, so that a notice
counts as much within a long line as alone.  A logistic regression over hashed words and word
pairs gives the probability of each licence family, of a licence outside the
families, and of no licence.  It is trained on notices of each family and parts of
them, on notices that name invented licences, and on ordinary lines of the corpus; its
probabilities are calibrated on notices kept from the training.  A family counts only if
the window's word pairs are largely those of a notice of that family, and if it has the words
that tell this family from others with nearly the same notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import among_least
from tidemark.llm.words import mix64, text_blocks, word_hashes, word_spans

#: Names and SPDX identifiers of each family's licences, and notices that are worded in their own way.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache 2.0 license"],
    "apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "mit": ["MIT License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL v3"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "agpl": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "mpl": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD License"],
}
SPDX = {
    "apache": ["Apache-2.0"],
    "apache-1.1": ["Apache-1.1"],
    "mit": ["MIT"],
    "gpl": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "lgpl": ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "mpl": ["MPL-2.0"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}
WORDINGS = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "public-domain": ["This work is dedicated to the public domain under CC0 1.0.", "This is free and unencumbered software released into the public domain."],
}
#: Terms of the Creative Commons licences, as in their short and long names.
CC_TERMS = {"": "", "-sa": "-ShareAlike", "-nc": "-NonCommercial", "-nd": "-NoDerivatives", "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}
FRAMES = ["Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "This project is released under the {}."]


def _notices() -> dict[str, list[str]]:
    """Usual notices of each family."""
    found = {
        family: [frame.format(name) for name in NAMES.get(family, ()) for frame in FRAMES]
        + [f"SPDX-License-Identifier: {name}" for name in SPDX[family]]
        + WORDINGS.get(family, [])
        for family in SPDX
    }
    for short, long in CC_TERMS.items():
        found[f"cc-by{short}"] = [
            f"Licensed under CC BY{short.upper()} 4.0.",
            f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License.",
            f"SPDX-License-Identifier: CC-BY{short.upper()}-4.0",
        ]
    return found


NOTICES = _notices()
#: Notices of licences outside the families; {} takes an invented name.
OTHER = [
    "Licensed under the {} License, Version 1.1.",
    "This work is licensed under the {} Licence.",
    "Released under the {} license.",
    "Released under the {} Public License, version 2.",
    "SPDX-License-Identifier: {}",
    "Use is subject to the {} terms of service.",
    "All rights reserved by {}.",
]
#: Sentences that use the notices' words and state no licence.
ORDINARY = """The driver showed a valid license to the officer.
Her nursing license was renewed for two years.
The city issued a license to sell food at the market.
A hunting license is required in the northern counties.
The new version was released to the public in March.
The permit was released by the office under the new rules.
The general public is free to use the library.
He works as a licensed electrician under the terms of a contract.
The report is subject to approval and was released on Friday.
The license was released by the public office after a long delay.
Version 2.0 of the plan was released under pressure.
They lost their license to broadcast last year.
The fishing season opened and every boat needs a license.
The institute and the foundation share the work on this project.""".split("\n")
#: Families whose notices differ in a few words only; the classifier knows them as one.
KIN = {"apache-1.1": "apache", "lgpl": "gpl", "agpl": "gpl"} | {f"cc-by{short}": "cc-by" for short in CC_TERMS}
#: Parts of words that tell a family from its kin, and parts that a notice with them can't do without.
TELLING = {"lesser": "lesser", "lgpl": "lesser", "affero": "affero", "agpl": "affero", "1.1": "1.1"}
TELLING |= {"sharealike": "sa", "sa": "sa", "noncommercial": "nc", "nc": "nc", "noderivatives": "nd", "nd": "nd"}
NAMING = {"apache": "apache", "mit": "mit", "gnu": "gnu", "gpl": "gnu", "mozilla": "mozilla", "mpl": "mozilla", "bsd": "bsd", "cc": "cc", "creative": "cc", "cc0": "cc0"}
#: Words of which a notice outside the families has one.
STATING = "license licence licenses licences licensed spdx-license-identifier rights terms permission permitted".split()
UNKNOWN, NONE = "unknown", "none"
CLASSES = [*dict.fromkeys(KIN.get(family, family) for family in NOTICES), UNKNOWN, NONE]
BUCKETS = 1 << 14
#: Words of a window, and words from one window to the next; the same for notices of a few words.
SPAN, STEP = 20, 5
SHORT_SPAN, SHORT_STEP = 6, 3
#: Words beside a window that may still tell a family from its kin.
BESIDE = 3
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b"\"'()[]<>{},.;:!?*_#/")] = True


def plain_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Word hashes without the punctuation around words, up to three characters on either side."""
    for _ in range(3):
        first = first + (_MARKS[data[first]] & (end - first > 1))
        end = end - (_MARKS[data[end - 1]] & (end - first > 1))
    return word_hashes(data, first, end)


def _grams(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of single words and of pairs, a row each; a paragraph's last word is paired with its end."""
    after = np.append(hashes[1:], np.uint64(0))
    after[np.maximum(bounds[1:], 1) - 1] = 0
    return hashes, mix64(hashes * np.uint64(3) + after)


def paragraph_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each line of each text begins, and the end."""
    return np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))


def cut_windows(hashes: np.ndarray, bounds: np.ndarray, span: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all windows end to end, where each window begins (and the last ends), its paragraph, and its first word."""
    length = np.diff(bounds)
    count = 1 + -(-np.maximum(length - span, 0) // step)
    of = np.repeat(np.arange(len(length)), count)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[of] + np.minimum(nth * step, np.maximum(length[of] - span, 0))
    edges = np.concatenate([[0], np.cumsum(np.minimum(length[of], span))])
    return hashes[np.arange(edges[-1]) + np.repeat(start - edges[:-1], np.diff(edges))], edges, of, start


@dataclass(frozen=True)
class Classifier:
    """``weights`` by bucket and class, a ``bias`` per class and a ``temperature``."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Class probabilities of paragraphs that lie end to end; all have words."""
        words, pairs = _grams(hashes, bounds)
        sums = np.add.reduceat(self.weights[words % BUCKETS] + self.weights[pairs % BUCKETS], bounds[:-1], axis=0)
        logits = (sums / np.sqrt(np.diff(bounds))[:, None] + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [plain_hashes(data, *word_spans(data, offsets)[:2]) for t in texts for _, data, offsets in text_blocks(pa.array([t]))]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def examples(ordinary: list[str], seed: int = 1) -> list[tuple[str, str]]:
    """Windows with their class: whole notices, parts of them, and some between ordinary words."""
    draw = np.random.default_rng(seed)
    fill = " ".join(ordinary).split() or ["text"]
    found = [(" ".join(words[i : i + SPAN]), NONE) for words in map(str.split, ordinary) for i in range(0, len(words), SPAN)]
    invented = ["".join(draw.choice(list("abcdefghilmnoprstu"), 6)).title() for _ in range(40)]
    found += [(sentence, NONE) for sentence in ORDINARY for _ in range(8)]
    notices = [(n, KIN.get(family, family)) for family, group in NOTICES.items() for n in group] + [(o.format(name), UNKNOWN) for o in OTHER for name in invented[:12]]
    for notice, family in notices:
        words = notice.split()
        for _ in range(8 if family == UNKNOWN else 16):
            keep = max(4, len(words) - int(draw.integers(0, 3)))
            more = int(draw.integers(0, max(6, SPAN - keep) + 1))
            before = int(draw.integers(0, more + 1))
            around = [list(draw.choice(fill, n)) for n in (before, more - before)]
            found.append((" ".join([*around[0], *words[:keep], *around[1]]) if draw.random() < 0.5 else notice, family))
    return found


def train(ordinary: list[str], passes: int = 60, rate: float = 4.0, decay: float = 1e-4) -> Classifier:
    """Classifier fitted by gradient descent; a fifth of the examples only sets the temperature."""
    found = examples(ordinary)
    kept = np.arange(len(found)) % 5 == 0
    labels = np.array([CLASSES.index(c) for _, c in found])
    hashes, bounds = _hashed([t for (t, _), k in zip(found, kept, strict=True) if not k])
    target = np.eye(len(CLASSES))[labels[~kept]]
    share = 1 / np.bincount(labels[~kept], minlength=len(CLASSES)).clip(1)[labels[~kept]]
    share /= share.sum()
    of, (words, pairs) = np.repeat(np.arange(len(target)), np.diff(bounds)), _grams(hashes, bounds)
    scale = 1 / np.sqrt(np.diff(bounds))[of][:, None]
    model = Classifier(np.zeros((BUCKETS, len(CLASSES)), dtype=np.float32), np.zeros(len(CLASSES)))
    for _ in range(passes):
        wrong = (model.probabilities(hashes, bounds) - target) * share[:, None] * len(CLASSES)
        step = np.zeros_like(model.weights)
        np.add.at(step, words % BUCKETS, wrong[of] * scale)
        np.add.at(step, pairs % BUCKETS, wrong[of] * scale)
        model = Classifier((model.weights * (1 - decay) - rate * step).astype(np.float32), model.bias - 0.1 * rate * wrong.sum(axis=0))
    held = _hashed([t for (t, _), k in zip(found, kept, strict=True) if k])
    loss = {t: -np.log(Classifier(model.weights, model.bias, t).probabilities(*held)[np.arange(kept.sum()), labels[kept]] + 1e-12).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
    return Classifier(model.weights, model.bias, min(loss, key=loss.get))


class Templates:
    """Word pairs of all notices, with the words that name a family or tell it from its kin."""

    def __init__(self) -> None:
        parts = {word: re.split(r"[^a-z0-9.]+", word) for group in NOTICES.values() for n in group for word in (w.strip(".,;:()").lower() for w in n.split())}
        self.naming, self.telling = ({int(_hashed([w])[0][0]): {table[p] for p in found if p in table} for w, found in parts.items()} for table in (NAMING, TELLING))
        self.notices: dict[str, list[tuple]] = {}
        for family, group in NOTICES.items():
            hashes, bounds = _hashed(group)
            # Without the pair of the last word and the end, which a notice before other words doesn't have.
            pairs = np.split(_grams(hashes, bounds)[1], bounds[1:-1])
            for known, words in zip(pairs, np.split(hashes, bounds[1:-1]), strict=True):
                self.notices.setdefault(KIN.get(family, family), []).append((known[:-1], *self.marks(words), family))

    def marks(self, words: np.ndarray) -> tuple[set[str], set[str]]:
        words = words.tolist()
        return tuple(set().union(*(table.get(w, ()) for w in words)) for table in (self.naming, self.telling))

    def nearest(self, found: np.ndarray, around: np.ndarray, kin: str, short: bool) -> tuple[float, str]:
        """Largest agreement of a window's word pairs with a notice of ``kin``, and the notice's family.

        A notice counts only if the window has the words that name its family, and the same
        telling words.  A short window has only part of a longer notice, which may
        be that of another licence, so it is held against the whole notice.
        """
        named, told = self.marks(around)
        fits = [(known, family) for known, naming, telling, family in self.notices[kin] if naming <= named and telling == told]
        return max(((float(np.isin(found, known).sum() / (len(known) if short else min(len(found), len(known)))), family) for known, family in fits), default=(0.0, UNKNOWN))


def find_licences(docs: DataFrame, sample: int = 500, least: float = 0.6, agree: float = 0.6, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every paragraph of whole texts that states a licence.

    Returns ``key``, ``paragraph`` (line number from 0, blank lines counted), ``family``
    (``unknown`` for a licence outside the families), ``probability`` and
    ``agreement``: the share of a window's word pairs that one notice of the family has, or the
    other way round for notices between other words.  Both are those of the paragraph's best
    window; one that names a family goes before others.  A family needs a probability of
    ``least`` and an agreement of ``agree``; a paragraph is ``unknown`` if a licence outside
    the families has that probability.
    Ordinary paragraphs for the training are the first lines of at most ``sample`` documents.
    NULL, empty and blank texts state nothing.
    """
    first_line = F.substring(F.substring_index(text, "\n", 1), 1, 500).alias("line")
    lots = docs.select(first_line, F.xxhash64(key).alias("lot")).where("line is not null")
    lines = [r.line for r in lots.where(among_least(F.col("lot"), sample, docs.count())).orderBy("lot").limit(sample).collect()]
    known = {w.lower() for group in NOTICES.values() for n in group for w in n.split() if "icen" in w.lower()}
    model = train([line for line in lines if known.isdisjoint(line.lower().split())])
    templates, stating = Templates(), _hashed(STATING)[0]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                starts = paragraph_bounds(data, offsets)
                first, end, bounds = word_spans(data, starts)
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                hashes, edges = plain_hashes(data, first, end), np.append(bounds[full], len(first))
                best: dict = {}
                for short, span, step in ((False, SPAN, STEP), (True, SHORT_SPAN, SHORT_STEP)):
                    words, cuts, within, start = cut_windows(hashes, edges, span, step)
                    chances, pairs = model.probabilities(words, cuts), _grams(words, cuts)[1]
                    for i in np.flatnonzero(chances[:, -1] <= 1 - least):
                        likely, line = int(chances[i, :-2].argmax()), within[i]
                        around = hashes[max(edges[line], start[i] - BESIDE) : min(edges[line + 1], start[i] + cuts[i + 1] - cuts[i] + BESIDE)]
                        same, family = templates.nearest(pairs[cuts[i] : cuts[i + 1]], around, CLASSES[likely], short)
                        sure = chances[i, likely] >= least and same >= agree
                        chance = float(chances[i, likely if sure else -2])
                        if chance >= least and (sure or not short and np.isin(around, stating).any()):
                            stated = (sure, chance, same, family if sure else UNKNOWN)
                            best[line] = max(best.get(line, stated), stated)
                lines = full[np.array(list(best), dtype=np.int64)]
                of = np.searchsorted(offsets, starts[lines], "right") - 1
                # Texts without a byte begin where the next one does; the last of these is meant.
                number = lines - np.searchsorted(starts, offsets[of])
                _, chance, same, family = zip(*best.values(), strict=True) if best else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + row)), pa.array(number.astype(np.int32)), pa.array(family, pa.string()), pa.array(chance, pa.float64()), pa.array(same, pa.float64())],
                    names=[key, "paragraph", "family", "probability", "agreement"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(compute, f"`{key}` {kind}, paragraph int, family string, probability double, agreement double")
