"""Recognise licences in texts with templates of optional and replaceable wording.

A template is wording with markup: ``<<optional>> ... <<end>>`` may be absent
and ``<<any N>>`` stands for up to N free words.  It is compiled to an
automaton over words; a text carries the licence where the automaton accepts
words in sequence, so all mandatory wording must be there exactly, whatever
its case, line breaks or punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from metacohort.llm.text import read_table

#: Words that name a licence wherever they stand together, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Labels and templates of licence notices and texts, in lower case without punctuation.
TEMPLATES = {
    "mit-notice": "<<optional>>this <<any 4>><<end>> released under the <<optional>>terms of the<<end>> mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the rights
        to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to
        whom the software is furnished to do so subject to the following conditions the above copyright notice and this
        permission notice <<optional>>including the next paragraph<<end>> shall be included in all copies or substantial
        portions of the software the software is provided as is without warranty of any kind express or implied including but
        not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event
        shall <<any 12>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise
        arising from out of or in connection with the software or the use or other dealings in the software""",
    "isc-text": """permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose with or without
        fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the
        software is provided as is and <<any 12>> disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall <<any 12>> be liable for any special direct indirect or
        consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of
        contract negligence or other tortious action arising out of or in connection with the use or performance of this
        software""",
    "bsd-2-clause-text": "<<bsd conditions>> <<bsd disclaimer>>",
    "bsd-3-clause-text": """<<bsd conditions>> <<any 1>> neither the name of <<any 12>> nor the names of <<any 8>> may be used to endorse
        or promote products derived from this software without specific prior written permission <<bsd disclaimer>>""",
    "apache-2.0": "licensed under the apache license version 2 0 <<optional>>the license<<end>>",
    "gpl-2.0": "<<optional>>the terms of<<end>> the gnu general public license <<optional>>as published by the free software foundation either<<end>> version 2",
    "gpl-3.0": "<<optional>>the terms of<<end>> the gnu general public license <<optional>>as published by the free software foundation either<<end>> version 3",
    "cc-by-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by 4 0",
    "cc-by-nc-4.0": "licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by nc 4 0",
}

#: Wording that several templates share.
SHARED = {
    "<<bsd conditions>>": """redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met <<any 1>> redistributions of source code must retain the above copyright notice
        this list of conditions and the following disclaimer <<any 1>> redistributions in binary form must reproduce the above
        copyright notice this list of conditions and the following disclaimer in the documentation and or other materials
        provided with the distribution""",
    "<<bsd disclaimer>>": """this software is provided by <<any 12>> as is and any express or implied warranties including but not
        limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event
        shall <<any 12>> be liable for any direct indirect incidental special exemplary or consequential damages including but
        not limited to procurement of substitute goods or services loss of use data or profits or business interruption
        however caused and on any theory of liability whether in contract strict liability or tort including negligence or
        otherwise arising in any way out of the use of this software even if advised of the possibility of such damage""",
}

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IS_WORD = np.array([bool(_WORD.match(bytes([b]))) for b in range(256)])


class Automaton:
    """States are places in the template; ``moves[s]`` maps a word to the next state."""

    def __init__(self, template: str):
        for name, wording in SHARED.items():
            template = template.replace(name, wording)
        fixed = re.sub(r"(?s)<<optional>>.*?<<end>>|<<[^>]*>>", " ", template)
        #: Words that every match holds, long ones first.
        self.needed = sorted(set(fixed.encode().split()), key=len, reverse=True)
        self.moves: list[dict[bytes, int]] = [{}]
        self.free: list[bool] = [False]  # states that any word may leave, to the next state
        self.skips: list[set[int]] = [set()]
        opened = -1
        for part in re.findall(r"<<[^>]*>>|[^\s<]+", template):
            if part == "<<optional>>":
                opened = len(self.moves) - 1
            elif part == "<<end>>":
                self.skips[opened].add(len(self.moves) - 1)
            elif part.startswith("<<any "):
                start, n = len(self.moves) - 1, int(part[6:-2])
                for _ in range(n):
                    self._state(free=True)
                for k in range(n):
                    self.skips[start + k].add(start + n)
            else:
                self.moves[-1][part.encode()] = len(self.moves)
                self._state()
        self.last = len(self.moves) - 1
        self.starts = self._closure({0})
        #: Words that a match can start with; None if any word can.
        self.first = None if any(self.free[s] for s in self.starts) else {w for s in self.starts for w in self.moves[s]}

    def _state(self, free: bool = False) -> None:
        if free:
            self.free[-1] = True
        self.moves.append({})
        self.free.append(False)
        self.skips.append(set())

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for t in self.skips[todo.pop()] - states:
                states.add(t)
                todo.append(t)
        return states

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether the template's wording starts at word ``at``."""
        states = self.starts
        for k in range(at, len(words)):
            word = words[k]
            states = self._closure({m[word] for s in states if word in (m := self.moves[s])} | {s + 1 for s in states if self.free[s]})
            if self.last in states:
                return True
            if not states:
                return False
        return False


@lru_cache(maxsize=8)
def _compiled(templates: tuple[tuple[str, str], ...]) -> dict[str, Automaton]:
    return {label: Automaton(template) for label, template in templates}


def _count_words(text: bytes) -> int:
    inside = _IS_WORD[np.frombuffer(text, np.uint8)]
    return int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())


def scan(text: str | None, templates: dict[str, str] = TEMPLATES) -> tuple:
    """(words, phrase places, first place, last place, phrase labels, all labels, score) of a text.

    The score is 1 where a template matches, 0.5 where only a phrase stands and
    0 without either.
    """
    raw = (text or "").encode("utf-8", "surrogatepass").lower()  # of bytes, lower() changes A-Z alone
    n = _count_words(raw)
    possible = {label: a for label, a in _compiled(tuple(templates.items())).items() if all(w in raw for w in a.needed)}
    if not possible and not any(all(w in raw for w in phrase.encode().split()) for phrase in PHRASES):
        return n, 0, None, None, "", "", 0.0
    words = _WORD.findall(raw)
    at: dict[bytes, list[int]] = {}
    for k, w in enumerate(words):
        at.setdefault(w, []).append(k)
    places, base = [], set()
    for phrase, label in PHRASES.items():
        terms = phrase.encode().split()
        found = [k for k in at.get(terms[0], ()) if words[k : k + len(terms)] == terms]
        places += found
        if found:
            base.add(label)
    full = set()
    for label, automaton in possible.items():
        starts = range(n) if automaton.first is None else (k for w in automaton.first for k in at.get(w, ()))
        if any(automaton.accepts(words, k) for k in starts):
            full.add(label)
    score = 1.0 if full else 0.5 if places else 0.0
    return n, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | full)), score


SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``scan`` for every row of ``docs`` (``doc_id``, ``text``); null texts have no words, repeated rows are scanned each time, other columns are ignored."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = pd.DataFrame([scan(t) for t in f["text"]], columns=[c.split()[0] for c in SCHEMA.split(", ")][1:])
            rows.insert(0, "doc_id", f["doc_id"].array)
            yield rows.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(batches, SCHEMA)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and templates found in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
