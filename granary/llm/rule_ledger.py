"""Quality rules as a ledger: every rule is measured once, policies are applied to its bits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Bit n of a ledger row is set when rule n fails. New rules go to the end: stored bits keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "no_letters": "NOT has_letters",
}
BASE_POLICY = ("few_words", "repeated_words")
# Policies by version; a kept corpus names the version that made it.
POLICIES: dict[int, Sequence[str]] = {1: BASE_POLICY, 2: tuple(RULES)}


def _without(text: Column, chars: str) -> Column:
    for char in chars:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements that the rules read.

    ``n_repeat_words`` counts the words in 3-word windows that occur twice or more. The windows are
    sorted as one number each, hash above position, so equal ones are neighbours; neighbours with
    equal hashes are then compared word by word. That keeps the work near linear for long texts.
    A null text has no words. Columns named like the measurements are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    rows = (docs.withColumn("_words", F.array_remove(F.split(body, f"[{SPACES}]+"), ""))
                .withColumn("_lines", lines)
                .withColumn("word_chars", F.length(_without(body, SPACES)).cast("long"))
                .withColumn("n_symbols", (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long"))
                .withColumn("has_letters", body.rlike(r"\p{L}"))
                .withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("n_lines", F.size("_lines").cast("long"))
                .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
                .withColumn("_bits", F.length(F.bin("n_words"))))
    rows = rows.withColumn("_windows", F.expr(
        "CASE WHEN size(_words) < 4 THEN array() ELSE sort_array(transform(sequence(0L, n_words - 3), i -> "
        "shiftleft(xxhash64(_words[int(i)], _words[int(i) + 1], _words[int(i) + 2]), _bits) | i)) END"))
    place = "int(w & (shiftleft(1L, _bits) - 1))"
    other = place.replace("w &", "_windows[{0}] &")
    same = (f"(shiftright(w, _bits) = shiftright(_windows[{{0}}], _bits) AND "
            f"slice(_words, {place} + 1, 3) = slice(_words, {other} + 1, 3))")
    rows = rows.withColumn("_repeated", F.expr(
        f"sort_array(filter(transform(_windows, (w, k) -> CASE WHEN k > 0 AND {same.format('k - 1')} "
        f"OR k + 1 < size(_windows) AND {same.format('k + 1')} THEN {place} END), p -> p IS NOT NULL))"))
    return rows.withColumn("n_repeat_words", F.expr(
        "aggregate(_repeated, named_struct('n', 0L, 'last', -3), (a, p) -> "
        "named_struct('n', a.n + least(3, p - a.last), 'last', p), a -> a.n)")
    ).drop("_words", "_lines", "_bits", "_windows", "_repeated")


def write_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every measurement and ``failed``, a bit for each rule that the text fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0)) for n, rule in enumerate(RULES.values())]
    return measure_text(docs, text).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(rules: Sequence[str]) -> int:
    return sum(1 << n for n, rule in enumerate(RULES) if rule in rules)


def passes(rules: Sequence[str]) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(ledger: DataFrame, rules: Sequence[str]) -> DataFrame:
    """What each rule does in a policy: (rule, failing, only_by_rule), the rows that fail it and those
    that would be kept without it. Only the distinct bit patterns are looked at, not the texts."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(rules))).alias("_bits")).agg(
        F.count(F.lit(1)).alias("_rows"))
    names = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << n).cast("long").alias("bit"))
                      for n, r in enumerate(RULES) if r in rules])
    return (patterns.select("_bits", "_rows", F.inline(names)).groupBy("rule")
            .agg(F.sum(F.when(F.col("_bits").bitwiseAND(F.col("bit")) != 0, F.col("_rows")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("_bits") == F.col("bit"), F.col("_rows")).otherwise(0)).alias("only_by_rule")))
