"""Quality rules for documents, applied as a short-circuit cascade.

Each rule rejects a document by counts of its text.  What a rule costs and how many
documents it rejects is measured on a sample of about ``SAMPLE`` documents; rules then run by
rejections per cost, and a rejected document isn't looked at again.  The order never changes the verdict.

All work is done by built-in column functions.

Defined results: a null, empty or blank text has no words and fails ``few_words``.
Repeated rows get equal verdicts, other columns are kept, an empty table stays empty.
"""

from __future__ import annotations

import time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.columns import let, window_ids, words
from clickflow.llm.storage import stored

#: Words in a window that counts as repeated when it occurs again in its text.
WINDOW = 8
SAMPLE = 2_000


def _covered(ids: Column) -> Column:
    """Words inside windows that occur more than once."""
    def repeated(order: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(order, i)["id"] == x["id"], F.lit(False))
        return F.array_sort(F.transform(F.filter(order, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def total(places: Column) -> Column:
        own = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    order = F.array_sort(F.transform(ids, lambda w, i: F.struct(w.alias("id"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(ids)) == F.size(ids), F.lit(0)).otherwise(let(let(order, repeated), total))


def _if_any(text: Column, needed: list[str], pattern: str) -> Column:
    """Matches of a pattern, which is only tried on texts that hold one of the strings it needs."""
    return F.when(reduce(or_, (F.contains(text, F.lit(x)) for x in needed)), F.regexp_count(text, F.lit(pattern))).otherwise(0)


#: Counts from a text and its words, each computed only where it is asked for.
COUNTS = {
    "n_words": lambda text, w: F.size(w),
    "word_chars": lambda text, w: F.length(F.array_join(w, "")),
    "n_symbols": lambda text, w: F.size(F.split(F.array_join(w, ""), r"[#*$%&|<>]")) - 1,
    "n_dup_lines": lambda text, w: let(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != ""),
                                       lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": lambda text, w: let(window_ids(w, WINDOW), _covered),
    "n_not_letters": lambda text, w: F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")),
    "n_lines": lambda text, w: F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1,
    "n_bullets": lambda text, w: _if_any(text, ["- ", "* ", "\u2022"], r"(?m)^\s*[-*\x{2022}]\s"),
    "n_cut_lines": lambda text, w: _if_any(text, ["...", "\u2026"], r"(?m)(\.\.\.|\x{2026})\s*$"),
}
#: The counts that are reported for every document; the others are only taken of those that rules still have to judge.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rules by name: when a document is rejected, from a function that gives its counts.
RULES = {
    "few_words": lambda n: n("n_words") < 20,
    "repeated_passages": lambda n: 100 * n("n_repeat_words") > 30 * n("n_words"),
    "symbols": lambda n: 100 * n("n_symbols") > 10 * n("n_words"),
    "word_length": lambda n: ~let(n("word_chars"), lambda c: c.between(2 * n("n_words"), 25 * n("n_words"))),
    "repeated_lines": lambda n: 2 * n("n_dup_lines") > n("n_words"),
    "few_letters": lambda n: 2 * n("n_not_letters") > n("word_chars"),
    "bullet_list": lambda n: 10 * n("n_bullets") > 9 * n("n_lines"),
    "cut_lines": lambda n: 100 * n("n_cut_lines") > 30 * n("n_lines"),
}


def cascade_order(docs: DataFrame, text_col: str = "text", documents: int = SAMPLE) -> list[str]:
    """Rule names by rejections per second on a sample of the documents, best first.

    A rule's cost is the time of a job that applies it, less that of one that only splits the texts into words;
    each runs twice, and the first time, when code is compiled, doesn't count.
    """
    part = min(1.0, documents / max(docs.count(), 1))
    sample = stored(docs.select(F.col(text_col).alias("text")).sample(part, seed=7), "quality-sample")

    def measure(rule) -> tuple[int, float]:
        job = sample.agg(F.count_if(let(words(F.col("text")), lambda w: rule(_reader(F.col("text"), w)))))
        job.collect()
        began = time.perf_counter()
        return job.first()[0], time.perf_counter() - began

    _, start = measure(lambda n: n("n_words") < 0)
    gain = {}
    for name, rule in RULES.items():
        rejected, seconds = measure(rule)
        gain[name] = (rejected + 0.5) / max(seconds - start, 1e-3)
    return sorted(gain, key=gain.get, reverse=True)


def _reader(text: Column, split: Column):
    return lambda name: COUNTS[name](text, split)


def verdict(order: list[str], count) -> Column:
    """The first rule in ``order`` that rejects a document, or null; later rules aren't evaluated."""
    result = None
    for name in order:
        result = F.when(RULES[name](count), name) if result is None else result.when(RULES[name](count), name)
    return result


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a long column for each of the ``REPORTED`` counts."""
    split = docs.withColumn("__words", words(F.col(text_col)))
    return split.withColumns({name: COUNTS[name](F.col(text_col), F.col("__words")).cast("long") for name in REPORTED}).drop("__words")


def judged(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``REPORTED`` counts and ``rejected_by``, the first rule that rejects the document, or null."""
    order, split = cascade_order(docs, text_col), words(F.col(text_col))
    count = lambda name: F.col(name) if name in REPORTED else COUNTS[name](F.col(text_col), split)
    return with_counts(docs, text_col).withColumn("rejected_by", verdict(order, count))


def passing(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects."""
    order, text = cascade_order(docs, text_col), F.col(text_col)
    # The words are bound once; as a column of their own they would be split anew for every count.
    return docs.where(let(words(text), lambda w: verdict(order, _reader(text, w))).isNull())
