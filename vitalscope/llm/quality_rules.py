"""Quality rules for documents: one table of thresholds over measures of a text.

The measures and the rules are built-in expressions in one projection, so a
scan judges every text where it is read, without shuffles or user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalscope.llm.words import whole_rows

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Words that running text of each language holds many of.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he are this at from but have an they which or we".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec aux".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus".split(),
}


class Rule(NamedTuple):
    """A document stays while ``measure`` lies in ``[low, high]``; None leaves a side open."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("length", "n_words", 10, None),
    Rule("word length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", None, 0.1),
    # One word is added so that a short clean text without any of them stays.
    # A language without a list has no measure, so it passes.
    Rule("stop words", "(n_stop_words + 1) / n_words", 0.03, None),
    Rule("repeated lines", "n_dup_lines / n_lines", None, 0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(words: Column, size: int) -> Column:
    """Words covered by runs of ``size`` words that the text holds more than once.

    Most texts repeat no run, which counting distinct hashes tells.  In others,
    runs are sorted by hash, so equal ones become neighbours; the places of
    those are sorted again and their lengths added up without overlaps.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(size)]))

    def repeated(runs: Column) -> Column:
        same = F.filter(runs, lambda x, k: F.coalesce(x.h == F.get(runs, k + 1).h, F.lit(False))
                        | F.when(k > 0, x.h == F.get(runs, k - 1).h).otherwise(False))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def add(done: Column, at: Column) -> Column:
        end = at + size
        return F.struct((done.n + end - F.greatest(done.end, at)).cast("bigint").alias("n"), end.alias("end"))

    def covered(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        start = F.struct(none.alias("n"), F.lit(0).alias("end"))
        words_in_runs = F.aggregate(_let(F.sort_array(runs), repeated), start, add, lambda done: done.n)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), words_in_runs).otherwise(none)

    none = F.lit(0).cast("bigint")
    return F.when(F.size(words) > size, _let(hashes, covered)).otherwise(none)


def _listed(docs: DataFrame) -> Column:
    """Whether there may be stop words for a text: its ``lang`` has a list, or nobody knows it."""
    if "lang" not in docs.columns:
        return F.lit(True)
    lang = F.col("lang").cast("string")
    return lang.isNull() | lang.isin(*STOP_WORDS)


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures that rules may use to ``docs(text, ...)``."""
    text = F.coalesce("text", F.lit(""))
    # As they stand in a sentence, at its start and in headings.
    stops = sorted({way(w) for words in STOP_WORDS.values() for w in words for way in (str, str.capitalize, str.upper)})
    words, lines = F.col("_words"), F.col("_lines")
    return docs.withColumns({
        "_words": F.array_remove(F.split(text, WHITE_SPACE), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    }).withColumns({
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        "n_repeat_words": _words_in_repeats(words, 5),
        "n_stop_words": F.when(_listed(docs), F.size(F.filter(words, lambda w: w.isin(stops))).cast("bigint")),
    }).drop("_words", "_lines")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a measured document passes all rules; a ratio over nothing passes."""
    parts = [F.lit(True)]
    for rule in rules:
        value = F.expr(rule.measure.replace(" / n_words", " / nullif(n_words, 0)").replace(" / n_lines", " / nullif(n_lines, 0)"))
        parts += [F.coalesce(value >= rule.low, F.lit(True))] if rule.low is not None else []
        parts += [F.coalesce(value <= rule.high, F.lit(True))] if rule.high is not None else []
    return reduce(and_, parts)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` of every row of ``docs``.

    ``base_failed`` marks texts under 10 words or with over a fifth of their
    words in repeated five-word runs; ``kept`` is false for them and for texts
    that break a rule.  A null text counts as empty; repeated rows are judged
    alike and other columns are ignored, but for ``lang``: texts in a language
    without stop words here aren't judged by them.
    """
    own = [c for c in ("doc_id", "text", "lang") if c in docs.columns]
    return _judged(docs.select(*own), rules).drop("text", "lang")


def _judged(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    return measured(docs).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows of ``docs`` that ``judge`` keeps, with their own columns."""
    whole = whole_rows(docs, "text", *[c for c in docs.columns if c == "lang"])
    # The row number keeps the optimizer from moving the filter below the measures,
    # where each of them would be worked out again for every word.
    judged = _judged(whole, rules).withColumn("_place", F.monotonically_increasing_id())
    return judged.where("kept and _place >= 0").select("_row.*")
