"""License automata: mandatory wording, optional words, open slots and places."""

import re

from cohortkit.llm.license_texts import MENTIONS, TEXTS
from cohortkit.llm.licenses import PHRASES, Automaton, compiled, scan, scan_licenses
from cohortkit.llm.queries import license_mentions


def match(template, text, start=0):
    return Automaton(template).longest([w.encode() for w in text.split()], start)


def test_optional_words_slots_and_mandatory_words():
    template = "under the [[gnu [[lesser]] public]] license {{2}} holder"
    for text, n in [("under the license holder", 4), ("under the gnu public license x holder", 7),
                    ("under the gnu lesser public license x y holder", 9),
                    ("under the license x y z holder", 0), ("under the gnu license holder", 0),
                    ("under license holder", 0), ("under the license", 0)]:
        assert match(template, text) == n


def test_places_match_a_plain_scan(spark, data_root):
    rows = license_mentions(spark, f"{data_root}/sf0.01").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for label, names in PHRASES.items() for name in names
                  for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.first_word == min((p[0] for p in places), default=None)
        assert r.last_word == max((p[0] for p in places), default=None)
        assert r.base_labels == ",".join(sorted({p[1] for p in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def wholes(text):
    _, found = scan(text.encode(), compiled(PHRASES, MENTIONS, TEXTS))
    return [m["label"] for m in found if m["whole"]]


GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so"""
CONDITION = """, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software"""
WARRANTY = """. THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details."""


def test_whole_wording_tells_licenses_apart():
    assert wholes(GRANT + CONDITION + WARRANTY) == ["mit"]
    assert wholes(GRANT + WARRANTY) == ["mit-0"]
    # Changed conditions, made up for the test.
    assert wholes(GRANT + CONDITION + " and nobody may sell it" + WARRANTY) == wholes(GRANT) == []
    assert wholes(NOTICE) == ["gpl-3.0"] and wholes(NOTICE.replace("version 3", "version 2")) == ["gpl-2.0"]
    isc, free, bsd = (re.sub(r"\[\[|\]\]|\{\{\d+\}\}", "", TEXTS[x][0]) for x in ("isc", "0bsd", "bsd"))
    assert (wholes(isc), wholes(free), wholes(bsd.replace(" its ", " "))) == (["isc"], ["0bsd"], ["bsd"])
    assert wholes(bsd.replace("this software is provided by", "no use in war this software is provided by")) == []


def test_odd_rows(spark):
    # Invented notices around odd rows.
    docs = [(1, None), (None, ""), (2, "Released under the MIT License. " * 3000), (2, "MIT-License mit"),
            (3, "ÜMIT License")]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.n_words, len(r.matches)) for r in got] == [
        (0, 0), (0, 0), (15000, 6000), (3, 1), (2, 0)]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
