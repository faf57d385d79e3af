"""Native text measures against plain Python, and verdicts of the cascade."""

import random
import re
from collections import Counter

from cohortkit.llm.quality_rules import apply_rules


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def texts():
    rng = random.Random(3)
    some = ["a b c a b c a", "a a a a", "x y", "", None, " \n\t ", "é|ü <b>\n\né|ü <b>\n é|ü <b>", "a\x85b c"]
    for n in (40, 60, 400, 3000):
        for vocabulary in (3, 30, 3000):
            some.append("".join(f"w{rng.randrange(vocabulary)}{rng.choice([' ', ' ', '  ', chr(10), chr(11)])}"
                                for _ in range(n)))
    return some


def test_measures_match_plain_python(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    got = apply_rules(spark.createDataFrame(rows, "doc_id long, text string, n_words string"),
                      with_measures=True).collect()
    for r in got:
        want = measured(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        if want[0] < 50 or 100 * want[4] > 50 * want[0]:
            assert not r.kept and r.rejected_by


def test_both_forms_keep_the_same_rows_and_prose_passes(spark):
    prose = " ".join(f"word{i} and" for i in range(100))
    rows = [(i, t) for i, t in enumerate([*texts(), prose, prose, prose.replace("and", "%%%"),
                                          prose.replace(" and", "!!")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lazy = {r.doc_id: r.kept for r in apply_rules(docs).collect()}
    full = {r.doc_id: r.kept for r in apply_rules(docs, with_measures=True).collect()}
    n = len(rows)
    assert lazy == full and [lazy[i] for i in range(n - 4, n)] == [True, True, False, False]


def test_no_rows(spark):
    assert apply_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
