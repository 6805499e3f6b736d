"""A ledger of quality rules: measure every text once, judge it as often as wanted.

Each document is read once and leaves its measurements and a bitmask of the
rules it fails. Policies are versioned sets of rules; applying one, or finding
out what each of its rules removes on its own, only needs the bits.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



class Rule(NamedTuple):
    name: str
    fails: str  # a condition over the measurements


class Policy(NamedTuple):
    name: str
    version: int
    rules: tuple[str, ...]


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_letter_words", "n_capital_words")
#: A rule keeps its bit (its place here) for good; new rules go at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 3 * n_words or word_chars > 12 * n_words"),
    Rule("few_letter_words", "10 * n_letter_words < 7 * n_words"),
    Rule("mostly_capitals", "2 * n_capital_words > n_letter_words"),
)
BASE = Policy("base", 1, ("few_words", "repeated_words"))
POLICIES = (
    BASE,
    Policy("web", 1, (*BASE.rules, "many_symbols", "few_letter_words")),
    Policy("web", 2, tuple(rule.name for rule in RULES)),
)

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_letter_words = re.compile(rb"[A-Za-z\x80-\xff][^\x20\x09-\x0D]*").findall


def measure(text: str | None) -> tuple[int, ...]:
    """The MEASURES of a text; null counts as empty.

    Words are runs of anything but ASCII white space. `n_dup_lines` counts
    lines with a word that equal an earlier one; `n_repeat_words` counts words
    in three-word windows that occur more than once in the text. A character
    outside ASCII counts as a letter; capital words have ASCII letters, all
    of them capitals.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = end = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        for at, times in enumerate(map(counts.__getitem__, windows)):
            if times > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(_letter_words(data)),
            sum(map(bytes.isupper, words)))


def failure_bits() -> Column:
    """A bit for each of RULES, set where it fails."""
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(0).cast("long"))
    return bits


def mask(policy: Policy) -> int:
    return sum(1 << place for place, rule in enumerate(RULES) if rule.name in policy.rules)


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: id, MEASURES and `failed` (the bits of the rules it fails).

    Null ids and repeated rows have rows of their own; an empty table gives an
    empty ledger.
    """
    measures = _measures(text_col)
    return (docs.select(F.col(id_col), measures.alias("_measures"))
            .select(id_col, *[F.col("_measures").getField(name).alias(name) for name in MEASURES])
            .withColumn("failed", failure_bits()))


def _measures(text_col: str) -> Column:
    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(measure, texts), columns=MEASURES)

    return measured(F.col(text_col))


def accepted_documents(docs: DataFrame, policy: Policy, text_col: str = "text") -> DataFrame:
    """The rows of docs that fail no rule of the policy, as they are."""
    fails = " or ".join(f"({rule.fails})" for rule in RULES if rule.name in policy.rules)
    row = docs.select(F.struct("*").alias("row"), _measures(text_col).alias("measures"))
    return row.select("row", "measures.*").filter(f"not ({fails})").select("row.*")


def rejected(policy: Policy) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("long")) != 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents failing it, and those that only it rejects.

    The latter would stay if the rule were dropped. Documents are first summed
    by their failure bits, so only one row per combination is looked at again.
    """
    combinations = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("long"))
                                   .alias("bits")).agg(F.count("*").alias("documents")))
    bit = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << place).cast("long").alias("bit"))
                    for place, rule in enumerate(RULES) if rule.name in policy.rules])
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (combinations.select("bits", "documents", F.inline(bit)).groupBy("rule")
            .agg(F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("documents")).otherwise(0))
                 .alias("only_by_this")))
