"""Heuristic quality rules as a cascade that stops at the first rejection.

Every rule is a DataFrame expression over a document's text. A bounded sample
shows what each rule costs and how much it rejects; rules then run in falling
order of rejections per second, so most bad documents fall to a cheap rule and
the expensive ones see only what is left. The order changes the cost, never
which documents are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.store import saved

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000
MEASURES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations")


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def occurrences(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters occurs in a text."""
    rest = text
    for one in characters:
        rest = F.replace(rest, F.lit(one), F.lit(""))
    return F.coalesce(F.octet_length(text) - F.octet_length(rest), F.lit(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(found: Column) -> Column:
    """Words inside runs of three words that occur at least twice in the text."""
    def covered(starts: Column) -> Column:  # a run covers three words, less its overlap
        new = F.transform(starts, lambda x, i: F.least(
            F.lit(3), x - F.coalesce(F.get(starts, i - 1), x - 3)))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    def twice(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: F.coalesce(
            x["run"] == F.get(ordered, i - 1)["run"], F.lit(False)) | F.coalesce(
            x["run"] == F.get(ordered, i + 1)["run"], F.lit(False)))
        return _bind(F.sort_array(F.transform(same, lambda x: x["at"])), covered)

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            _bind(F.sort_array(placed), twice))

    runs = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
                       lambda x, i: F.xxhash64(x, F.get(found, i + 1), F.get(found, i + 2)))
    return _bind(runs, count).cast("long")


def measures(text: Column, found: Column) -> dict[str, Column]:
    """What the rules look at, by name."""
    return {
        "word_chars": F.length(F.array_join(found, "")).cast("long"),
        "n_symbols": occurrences(text, SYMBOLS),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(found),
        "n_exclamations": occurrences(text, "!"),
    }


def rules(n: Column, of: dict[str, Column]) -> dict[str, Column]:
    """Conditions that reject a document of ``n`` words, by name."""
    return {
        "few words": n < 50,
        "repeated phrases": 100 * of["n_repeat_words"] > 50 * n,
        "word length": ~(of["word_chars"] / F.greatest(n, F.lit(1))).between(2, 15),
        "symbols": 10 * of["n_symbols"] > 3 * n,
        "exclamations": 10 * of["n_exclamations"] > 3 * n,
        "repeated lines": 10 * of["n_dup_lines"] > n,
    }


def _first_rejection(order: list[str], n: Column, of: dict[str, Column]) -> Column:
    """Name of the first rule in ``order`` that rejects; later ones aren't evaluated."""
    rejects = rules(n, of)
    first = F.lit(None).cast("string")
    for name in reversed(order):
        first = F.when(rejects[name], F.lit(name)).otherwise(first)
    return first


def rule_order(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by falling rejections per second on a sample of ``sample_rows``."""
    total = docs.count()
    share = min(1.0, 2 * sample_rows / max(total, 1))
    sample = saved(docs.select(F.col(text).cast("string").alias(text)).sample(share, 7)
                   .limit(sample_rows).select(text, words(F.col(text)).alias("words")), "rule-sample")
    every = rules(F.size("words"), measures(F.col(text), F.col("words")))
    gain = {}
    for name, rejects in every.items():
        begun = time.perf_counter()
        rejected = sample.filter(rejects).count()
        gain[name] = rejected / (time.perf_counter() - begun)
    return sorted(every, key=gain.get, reverse=True)


def apply_rules(docs: DataFrame, text: str = "text", with_measures: bool = False,
                sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add n_words, rejected_by (first rule that rejects, else null) and kept.

    All input rows and columns come back; columns of the same names are
    replaced. A null or empty text has no words and is rejected, repeated rows
    get equal verdicts, an empty table stays empty. With ``with_measures`` the
    measured numbers come too, and then every one is computed for every row;
    without them a rule runs only where all rules before it have passed. Which
    rule rejects a document first may differ between runs, kept doesn't.
    """
    order, value = rule_order(docs, text, sample_rows), F.col(text)

    # The words are bound within one expression, so that a filter on the verdict that
    # moves below this projection can't split the text again for every word.
    def verdict(found: Column) -> Column:
        n, of = F.size(found).cast("long"), measures(value, found)
        if with_measures:
            return F.struct(n.alias("n_words"), *(x.alias(name) for name, x in of.items()))
        return F.struct(n.alias("n_words"), _first_rejection(order, n, of).alias("rejected_by"))

    added = ["n_words", *(MEASURES if with_measures else [])]
    names = [c for c in docs.columns if c not in {*added, "rejected_by", "kept"}]
    out = docs.select(*[F.col(f"`{c}`") for c in names], _bind(words(value), verdict).alias("_verdict"))
    if with_measures:
        of = {name: F.col(f"_verdict.{name}") for name in added}
        rejected = _first_rejection(order, of["n_words"], of)
    else:
        rejected = F.col("_verdict.rejected_by")
    return out.select(*[F.col(f"`{c}`") for c in names], *[F.col(f"_verdict.{name}") for name in added],
                      rejected.alias("rejected_by")).withColumn("kept", F.col("rejected_by").isNull())
