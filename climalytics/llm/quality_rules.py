"""Quality rules as a short-circuit cascade of DataFrame expressions.

Every document is measured (words, symbols, repeated lines and windows).  Rules then
reject documents one after another: a small sample tells how long each rule takes and how
much it rejects, and the rules with most rejections per second go first, so that most bad
documents never reach the costly ones.  The order changes the run time and not the verdict.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climalytics.llm.corpus import documents, stored

WINDOW_WORDS = 5
SAMPLE_ROWS = 2000

# A rule names what it rejects.  It may use the measured columns and the text.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated lines": "n_dup_lines > 0.3 * size(split(text, '\\n'))",
    "word length": "word_chars not between 2 * n_words and 15 * n_words",
    "capitals": "regexp_count(text, '[A-Z]') > 0.5 * word_chars",
    "links": "10 * regexp_count(text, 'https?://') > n_words",
    "no letters": "2 * regexp_count(text, '\\\\p{L}') < word_chars",
}


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    A word is a run of characters other than space and the controls 9 to 13; counts are in
    code points.  A line counts as repeated if it has a word and equals an earlier line.
    ``n_repeat_words`` counts the words inside any five-word window that the text holds at
    least twice.  Null texts measure 0 throughout.
    """
    k = WINDOW_WORDS
    words = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "words", F.expr(r"array_remove(split(text, '[ \\t-\\r]+'), '')"))
    hashed = words.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.expr(f"""case when size(words) > {k} then transform(sequence(0, size(words) - {k}),
            i -> xxhash64({', '.join(f'words[i + {j}]' for j in range(k))})) end""").alias("windows"),
        F.expr(r"transform(filter(split(text, '\\n'), l -> l rlike '[^ \\t-\\r]'), l -> xxhash64(l))").alias("lines"))
    # Only texts with a repeated window pay for sorting their windows.
    ordered = hashed.withColumn("windows", F.expr("""case when size(array_distinct(windows)) < size(windows) then
        array_sort(transform(windows, (h, i) -> struct(h as h, i as i))) end"""))
    places = ordered.withColumn("places", F.expr("""array_sort(transform(filter(windows, (x, n) ->
        coalesce(get(windows, n - 1).h = x.h, false) or coalesce(get(windows, n + 1).h = x.h, false)), x -> x.i))"""))
    return places.select(
        "doc_id", "text", "n_words",
        F.expr(r"cast(length(text) - regexp_count(text, '[ \\t-\\r]') as long)").alias("word_chars"),
        F.expr("cast(regexp_count(text, '[#*$%&|<>]') as long)").alias("n_symbols"),
        F.expr("cast(size(lines) - size(array_distinct(lines)) as long)").alias("n_dup_lines"),
        F.expr(f"""coalesce(aggregate(transform(places, (p, n) -> least({k}, coalesce(get(places, n + 1) - p, {k}))),
            0L, (sum, x) -> sum + x), 0L)""").alias("n_repeat_words"))


def cascade(rows: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections per second of work first, as seen on a sample."""
    sample = stored(rows.limit(sample_rows), "sample")

    def run(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(condition), F.sum(F.length("text"))).first()[0]
        return hits, time.perf_counter() - began

    run(F.lit(False))
    idle = run(F.lit(False))[1]
    worth = {name: hits / max(seconds - idle, 1e-3) for name, (hits, seconds) in (
        (name, run(F.expr(rule))) for name, rule in rules.items())}
    return sorted(worth, key=worth.get, reverse=True)


def passes(rules: dict[str, str], order: list[str]) -> Column:
    """True where no rule rejects; a rule runs only on rows that the ones before let pass."""
    rest = reduce(lambda otherwise, name: F.when(F.expr(rules[name]), False).otherwise(otherwise),
                  reversed(order), F.lit(True))
    return F.coalesce(rest, F.lit(True))


def judged(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Measures of every row of ``docs`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated windows.
    """
    rows = measured(docs)
    base = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        F.when(base, False).otherwise(passes(rules, cascade(rows, rules))).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(documents(spark, data_dir))
