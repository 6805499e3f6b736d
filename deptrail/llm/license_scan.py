"""Licence detection with a generalised suffix automaton of licence words.

The automaton holds every run of words of every notice. A text is streamed
through it once; at each word it knows the longest run ending there that some
notice also has (the matching statistics). Long maximal matches are chained in
the notice's own order, and a notice is reported when its chain covers enough
of it. Phrases are in the same automaton and count wherever they stand.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deptrail.llm.license_texts import NOTICES, PHRASES
from deptrail.llm.rows import map_rows

#: Shortest match that counts, words that may lie between two chained matches, share to cover.
MIN_MATCH, MAX_GAP, COVERED = 4, 12, 0.6
SCHEMA = ("id {id}, n_words long, n_phrases long, first_word long, last_word long, "
          "phrase_labels array<string>, labels array<string>, score double, "
          "spans array<struct<label:string,start:long,end:long,covered:double>>")

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


class State:
    """Runs of words that end at the same places of the templates."""

    __slots__ = ("next", "link", "length", "ends", "phrases")

    def __init__(self, length: int, link: State | None = None) -> None:
        self.next: dict[bytes, State] = {}
        self.link, self.length = link, length
        self.ends: list[tuple[str, int]] = []
        self.phrases: list[tuple[int, str]] = []


class SuffixAutomaton:
    def __init__(self, notices: dict[str, str], phrases: dict[str, str]) -> None:
        self.root = State(0)
        self.states = [self.root]
        self.sizes = {label: len(words_of(text)) for label, text in notices.items()}
        for label, text in notices.items():
            state = self.root
            for end, word in enumerate(words_of(text), 1):
                state = self._extend(state, word)
                state.ends.append((label, end))
        for phrase in phrases:
            state = self.root
            for word in words_of(phrase):
                state = self._extend(state, word)
        for phrase, label in phrases.items():
            state = self.root
            for word in words_of(phrase):
                state = state.next[word]
            state.phrases.append((len(words_of(phrase)), label))
        for state in sorted(self.states, key=lambda s: -s.length):
            if state.link:
                state.link.ends += state.ends
        for state in sorted(self.states, key=lambda s: s.length):
            if state.link:
                state.phrases = state.phrases + state.link.phrases

    def _state(self, length: int, link: State | None = None) -> State:
        self.states.append(State(length, link))
        return self.states[-1]

    def _split(self, state: State, word: bytes, target: State) -> State:
        """A state of its own for target's runs that are at most one longer than state's."""
        if target.length == state.length + 1:
            return target
        copy = self._state(state.length + 1, target.link)
        copy.next = dict(target.next)
        target.link = copy
        while state and state.next.get(word) is target:
            state.next[word] = copy
            state = state.link
        return copy

    def _extend(self, last: State, word: bytes) -> State:
        if word in last.next:
            return self._split(last, word, last.next[word])
        new, state = self._state(last.length + 1), last
        while state and word not in state.next:
            state.next[word] = new
            state = state.link
        new.link = self._split(state, word, state.next[word]) if state else self.root
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, State]]:
        """(end, length, state) of the longest known run ending at each word that ends one."""
        known, state, length, before = self.root.next, self.root, 0, -1
        for at, word in enumerate(words):
            if word not in known:
                continue
            if before != at - 1:
                state, length = self.root, 0
            while word not in state.next:
                state = state.link
                length = state.length
            state, length, before = state.next[word], length + 1, at
            yield at + 1, length, state


class Span(NamedTuple):
    label: str
    start: int
    end: int
    covered: float


def chained(matches: list[tuple[int, int, State]], sizes: dict[str, int]) -> list[Span]:
    """Chains of matches, in the order of a notice, that cover at least COVERED of it."""
    chains: dict[str, list[tuple[int, int, int, int]]] = defaultdict(list)
    spans = []
    for end, length, state in matches:
        for label, place in state.ends:
            # Of the chains this match can continue, the one with the most words.
            near = [c for c in chains[label] if end - length - c[1] <= MAX_GAP]
            best = (end - length, 0, 0, 0)
            for start, last, place_before, words in near:
                if last <= end - length and place_before <= place - length and words > best[3]:
                    best = start, last, place_before, words
            chain = best[0], end, place, best[3] + length
            chains[label] = [*near, chain]
            if chain[3] >= COVERED * sizes[label]:
                spans.append(Span(label, chain[0], end, min(1.0, chain[3] / sizes[label])))
    # Of the spans that a chain left while it grew, the longest stays.
    longest: dict[tuple[str, int], Span] = {}
    for span in spans:
        longest[span.label, span.start] = max(span, longest.get((span.label, span.start), span),
                                              key=lambda s: s.covered)
    return sorted(longest.values(), key=lambda s: (s.start, s.label))


def scan(text: str | None, automaton: SuffixAutomaton) -> tuple:
    words = words_of(text)
    found, long_matches, last = [], [], None
    for match in automaton.matches(words):
        end, length, state = match
        found += [(end - size, label) for size, label in state.phrases if size <= length]
        # A match is maximal when the next one does not extend it.
        if last and last[1] >= MIN_MATCH and (end != last[0] + 1 or length != last[1] + 1):
            long_matches.append(last)
        last = match
    if last and last[1] >= MIN_MATCH:
        long_matches.append(last)
    spans = chained(long_matches, automaton.sizes)
    named = {label for _, label in found}
    starts = [start for start, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            sorted(named), sorted(named | {s.label.split()[0] for s in spans}),
            1.0 if found else max((s.covered for s in spans), default=0.0), [s._asdict() for s in spans])


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES,
                  phrases: dict[str, str] = PHRASES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of docs: id, words, phrase places, labels, score and covered spans.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case, counted from 0. `n_phrases` counts every place of a phrase. The score
    is 1 with a phrase, else the largest share of a notice that is covered. Of
    a notice's name, the first word is its label. A
    null or empty text has no words and no labels; repeated rows and null ids
    have rows of their own.
    """
    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        automaton = SuffixAutomaton(notices, phrases)
        for key, text in texts:
            yield key, *scan(text, automaton)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return map_rows(source, rows, SCHEMA.format(id=kind)).withColumnRenamed("id", id_col)
