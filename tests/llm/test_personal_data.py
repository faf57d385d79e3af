"""Personal data: fixed formats against plain patterns, the tagger, and masking."""

import random
import re

import pyarrow as pa

from cohortkit.llm.personal_data import by_format, find_spans, luhn, trained_tagger, with_personal_data


def plain(text):
    found = [("email", *m.span()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_formats_match_plain_patterns():
    rng = random.Random(6)  # invented fragments, glued at random
    parts = ["a.b@c.de", "@", "1.2.3.4", "256.1.1.1", ".", "..", "+1 (555) 010-9999", "4111 1111 1111 1111",
             "4111111111111112", "+", "7", " ", "-", "é", "x@y", "x@y.z@w.v", "0.0.0.0.0.0.0.0", "\n", "(0)"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert by_format(text) == plain(text), text


def test_context_adds_local_numbers_and_leaves_plain_figures_alone():
    # Invented numbers and addresses.
    texts = ["Grüße, call (555) 010-4477 today", "version 3.0 of 1999 sold 12,500 copies", None, "",
             "order 7536784127813051 was shipped", "mail a@b.org or +1 (826) 555-4081 190.137.2.5 now"]
    found = find_spans(pa.array(texts), trained_tagger())
    assert [texts[0][a:b] for _, a, b in found[0][1]] == ["(555) 010-4477"] and not found[0][0]
    assert [f[1] for f in found[1:5]] == [[], [], [], []]
    assert {("email", 5, 12)} <= set(found[5][1]) and any(k == "phone" for k, *_ in found[5][1])
    for base, every in found:
        assert set(base) <= set(every)


def test_long_lists_of_numbers_are_found_whole():
    # Invented names and numbers.
    for lead in range(4):
        numbers = [f"020 7946 {i:04d}" for i in range(3000)]
        text = "call " * lead + "; ".join(f"phone {number}" for number in numbers)
        (_, found), = find_spans(pa.array([text]), trained_tagger())
        assert [text[a:b] for _, a, b in found] == numbers


def test_spelled_out_addresses():
    # Invented addresses.
    for address in ("anna(at)example.org", "peter.k(AT)example.net", "eva[at]mail.example.com", "udo{at}example.org",
                    "ina(at)example(dot)org", "max.m (at) example.org", "kim [at] example [dot] com"):
        for text in (f"please write to {address} for more", f"mail {address}", f"Kontakt: {address}, danke"):
            (base, found), = find_spans(pa.array([text]), trained_tagger())
            assert not base and [(kind, text[a:b]) for kind, a, b in found] == [("email", address)], text
    texts = ["we met at noon (at the gate) and sat", "a", "at", "(at)", "", "look (at) the sky"]
    assert all(not every for _, every in find_spans(pa.array(texts), trained_tagger()))


def test_masking_keeps_rows_and_other_columns(spark):
    rows = [(1, "ü a@b.org, 1.2.3.4!", "x"), (None, None, "y"), (1, "", None), (2, "9 " * 40000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = with_personal_data(docs, mask=True)
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.collect()] == [(1, "ü <EMAIL>, <IP>!", "x"), *rows[1:]]
    assert with_personal_data(docs.limit(0)).count() == 0
