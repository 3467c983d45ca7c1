"""Quality rules as a ledger: each text is measured once, policies are applied to bits.

`ledger` stores the measurements of a text and one bit for each rule that it fails. A policy
is a set of rules; applying one, comparing versions or asking what a rule costs reads only
the bits and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_SPACES = "[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"

#: Rules in bit order: a text fails a rule where its condition on the measurements holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "few_letters": "10 * n_letters < 6 * word_chars",
    "shouting": "2 * n_capitals > n_letters",
}

#: Versioned policies: the rules that a text must not fail.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2024-1": ("few_words", "repeated_windows", "many_words", "short_words", "long_words", "symbols", "repeated_lines"),
    "2024-2": tuple(RULES),
}
CURRENT_POLICY = "2024-2"


def bits(rules: tuple[str, ...]) -> int:
    """The bit mask of some rules."""
    return sum(1 << k for k, name in enumerate(RULES) if name in rules)


def ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with a struct of measurements and the bits of failed rules.

    The new columns are `measured` and `failed`; they replace columns of these names. NULL
    and empty texts have no words, so they fail `few_words`.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rest = [F.col(c) for c in docs.columns if c not in (text_column, "measured", "failed")]
    split = docs.select(*rest, text.alias("measured"), F.struct(words.alias("words"), lines.alias("lines")).alias("failed"))
    measured = F.struct(
        F.size("failed.words").cast("long").alias("n_words"),
        _length_without(F.col("measured"), " \t\n\x0b\f\r").alias("word_chars"),
        (F.char_length("measured") - _length_without(F.col("measured"), _SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("failed.lines").cast("long").alias("n_lines"),
        (F.size("failed.lines") - F.size(F.array_distinct("failed.lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("failed.words")).alias("n_repeat_words"),
        F.char_length(F.regexp_replace("measured", r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.char_length(F.regexp_replace("measured", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    )
    sized = split.select(*rest, measured.alias("measured"))
    failed = sum((F.when(_rule(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return sized.withColumn("failed", failed)


def fails(policy: str) -> Column:
    """Whether a row of a ledger fails some rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[policy]))) != 0


def ablations(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts kept more without it.

    Texts are first counted by their failed bits; there are at most 2 ** rules such counts.
    """
    counts = rows.groupBy("failed").agg(F.count("*").alias("texts"))
    mask = bits(POLICIES[policy])
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(bits((name,))).cast("long").alias("bit")) for name in POLICIES[policy])))
    each = counts.withColumn("r", rules).select("r.*", "failed", "texts")
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    only = F.col("failed").bitwiseAND(F.lit(mask)) == F.col("bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("texts")).otherwise(0)).alias("n_failed"), F.sum(F.when(only, F.col("texts")).otherwise(0)).alias("n_kept_without")
    )


def _rule(condition: str) -> Column:
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")
    for name in names:
        condition = condition.replace(name, f"measured.{name}")
    return F.expr(condition)


def _length_without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, "")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three words that the text holds twice or more.

    The runs are sorted by hash, so equal ones are neighbours; their places, sorted again,
    add three words each, less what they overlap. Each array is bound to a lambda's name,
    because an expression inside a lambda is computed anew for every element.
    """
    runs = F.transform(
        words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    )
    runs = F.sort_array(F.slice(runs, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    places = _bound(runs, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
    places = F.sort_array(F.transform(places, lambda x: x["i"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(
        places, start, lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"), i.alias("last")), lambda a: a["n"]
    )


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]
