"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton finds every piece that ends at each position, following its
output links from the longest to the shortest; a Viterbi pass relaxes the best
score there. The result is the split with the highest total piece score.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deptrail.llm.rows import map_rows

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose pieces a task remembers.
CACHED_WORDS = 400_000


class Vocabulary(NamedTuple):
    pieces: dict[str, tuple[int, float]]  # id and score of each ordinary piece
    byte_ids: list[int]  # ids of the pieces for single bytes, by byte
    texts: dict[int, bytes]  # what each id stands for


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, texts = {}, [0] * 256, {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts[i] = bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[piece] = i, model.get_score(i)
            texts[i] = piece.encode()
    return Vocabulary(pieces, byte_ids, texts)


class PieceTokenizer:
    """Encodes and decodes texts; spaces are kept as they are.

    A text is cut before each space that follows another character if no piece
    reaches across such a place, so recurring words are segmented once.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece, (i, score) in vocabulary.pieces.items():
            self._automaton.add_word(piece, (i, len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in vocabulary.pieces.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self._cuts = not any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.pieces)
        self._words: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Ids of the best split of `text`, in which SPACE stands for a space."""
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            # Characters without a piece of their own can be taken as unknown.
            unknown = [(at, (-1, 1, self._unknown)) for at, char in enumerate(text)
                       if char not in self._characters]
            matches = sorted([*matches, *unknown], key=itemgetter(0))
        end = len(text)
        best = [-math.inf] * (end + 1)
        last_piece = [(0, 0)] * (end + 1)
        best[0] = 0.0
        for last, (i, length, score) in matches:
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], last_piece[last + 1] = score, (i, length)
        ids: list[int] = []
        while end:
            i, length = last_piece[end]
            if i >= 0:
                ids.append(i)
            else:
                ids += [self.vocabulary.byte_ids[b] for b in text[end - 1].encode()[::-1]]
            end -= length
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            pieces = self.segment(word)
            ids = self._words[word] = struct.pack(f"<{len(pieces)}I", *pieces)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, with a space set before the text."""
        if not text:
            return b""
        words = (text.replace(" ", "\0" + SPACE).split("\0")
                 if self._cuts and "\0" not in text and "  " not in text and SPACE not in text
                 and text[0] != " " else None)
        if words is None:
            return np.array(self.segment(SPACE + text.replace(" ", SPACE)), "<u4").tobytes()
        return b"".join(map(self._word, [SPACE + words[0], *words[1:]]))

    def decode(self, ids: bytes) -> str:
        """The text of `ids`; a SPACE sign in the original comes back as a space."""
        text = b"".join(map(self.vocabulary.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode(errors="replace").replace(SPACE, " ")[1:]


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of docs: id, `ids` (little-endian unsigned 32-bit) and `decoded`.

    A null or empty text has no ids and decodes to an empty one. Characters
    without a piece become byte pieces. Repeated rows and null ids have rows of
    their own. `model` is the path of a SentencePiece model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(model)))

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = PieceTokenizer(Vocabulary(*shared.value))
        for key, text in texts:
            ids = tokenizer.encode(text or "")
            yield key, ids, tokenizer.decode(ids)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (map_rows(source, rows, f"id {kind}, ids binary, decoded string")
            .withColumnRenamed("id", id_col))
