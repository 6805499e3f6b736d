"""Language identification by rank-order profiles of n-grams.

A profile lists n-grams by falling frequency. A text gets the language whose
profile is nearest by out-of-place distance: how far each of the text's own
frequent n-grams lies from its rank in the language's profile.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deptrail.llm.rows import map_rows

PROFILE_SIZE, TEXT_SIZE = 400, 300
#: Labelled rows that a model is learnt from, at most about.
TRAINING_TEXTS = 5_000
UNDETERMINED = "und"

_letters = regex.compile(r"\p{L}+").findall


class Profile(NamedTuple):
    grams: np.ndarray  # in ascending order
    ranks: np.ndarray


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of the text's letters, words set apart by one space, and their counts.

    An n-gram is one integer, with 21 bits for each character.
    """
    words = _letters((text or "").lower())
    plain = f" {' '.join(words)} " if words else ""
    one = np.frombuffer(plain.encode("utf-32-le"), "<u4").astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = one[:-2] << 42 | two[1:]
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """N-grams by falling count, equal ones by their characters."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> dict[str, Profile]:
    """The rank of the PROFILE_SIZE most frequent n-grams of each `lang`, from its texts.

    Learns from about `texts` different texts of each language, chosen by hash,
    or all if it has fewer; rows whose text or lang is null are left out. An
    empty table gives no profiles.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).dropna()
    # The hashes below this share of their range: as a double it never rounds to nothing.
    limit = F.lit(float(-1 << 63)) + F.lit(float(1 << 64)) * texts / F.approx_count_distinct("hash")
    limits = labelled.groupBy("lang").agg(limit.alias("limit"))
    sample = (labelled.join(limits, "lang").filter(F.col("hash").cast("double") <= F.col("limit"))
              .dropDuplicates(["lang", "hash"]).select("text", "lang"))

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        totals: dict[str, Counter] = {}
        for text, lang in rows:
            grams, counts = ngrams(text)
            totals.setdefault(lang, Counter()).update(dict(zip(grams.tolist(), counts.tolist())))
        return ((lang, gram, n) for lang, grams in totals.items() for gram, n in grams.items())

    counts = (map_rows(sample, count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PROFILE_SIZE)
    ranks: dict[str, dict[int, int]] = {}
    for lang, gram, rank in ranked.select("lang", "gram", "rank").collect():
        ranks.setdefault(lang, {})[gram] = rank
    return {lang: Profile(*np.array(sorted(own.items())).T) for lang, own in sorted(ranks.items())}


def identify(text: str | None, profiles: dict[str, Profile]) -> tuple[str, float]:
    """The nearest language and how much nearer it is than the next one, from 0 to 1."""
    top = most_frequent(*ngrams(text), TEXT_SIZE)
    if not len(top) or not profiles:
        return UNDETERMINED, 0.0
    own_ranks = np.arange(1, len(top) + 1)
    distances = []
    for lang, profile in profiles.items():
        at = np.searchsorted(profile.grams, top).clip(max=len(profile.grams) - 1)
        apart = np.where(profile.grams[at] == top, abs(profile.ranks[at] - own_ranks), PROFILE_SIZE)
        distances.append((int(apart.sum()), lang))
    (nearest, lang), *others = sorted(distances)
    next_best = others[0][0] if others else PROFILE_SIZE * len(top)
    return lang, 1 - nearest / next_best if next_best else 0.0


def identify_languages(docs: DataFrame, profiles: dict[str, Profile], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of docs: id, `lang_pred`, `score`.

    Texts that are null or have no letter are UNDETERMINED with score 0. Equal
    distances go to the first language by name. Repeated rows and null ids
    have rows of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast({lang: tuple(own) for lang, own in profiles.items()})

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        known = {lang: Profile(*own) for lang, own in shared.value.items()}
        for key, text in texts:
            yield key, *identify(text, known)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (map_rows(source, rows, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
