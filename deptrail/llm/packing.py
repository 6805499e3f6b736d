"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

Each task tokenises its documents and packs them in pools of a bounded number
of tokens. Within a pool, documents go in descending length to the sequence
with the lowest estimated cost (linear plus quadratic in the piece's length)
that still has room; a document that does not fit whole is cut and its rest
goes back in line. The sequences of a pool hold exactly its tokens: all are
full but the last ones, whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deptrail.llm.rows import map_rows


POOL_TOKENS = 1 << 20
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split by this pattern overflows its stack on white space several times longer.
LONG_SPACE = 100_000
SCHEMA = ("id {id}, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def byte_bpe(vocabulary: str) -> Callable[[str], list[int]]:
    """The tokenizer of a vocabulary file's content (JSON, byte-level BPE), special tokens included.

    It gives the ids of the `tokenizers` library at its default settings,
    several times faster; only texts with very long white space need the library.
    """
    described = json.loads(vocabulary)
    # In the file, visible Latin-1 characters stand for their own byte, the next ones for the other bytes.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [octet for octet in range(256) if octet not in visible]
    octets = {chr(o): o for o in visible} | {chr(256 + i): o for i, o in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(map(octets.__getitem__, token)): rank for token, rank in described["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens=special, mergeable_ranks=ranks)
    plain = Tokenizer.from_str(vocabulary)

    def encode(text: str) -> list[int]:
        if len(text) > LONG_SPACE and any(len(run) > LONG_SPACE for run in re.findall(r"\s+", text)):
            return plain.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")
    return encode


def capacities(total: int, length: int) -> list[int]:
    """Sequence lengths that hold exactly `total` tokens: full ones, then powers of two."""
    full, rest = divmod(total, length)
    return [length] * full + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1]


def assign(lengths: list[int], length: int, linear: float = 1.0,
           quadratic: float = 1.0) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, piece length, sequence, offset) for documents of these lengths.

    `linear` and `quadratic` weigh a piece's tokens and its attention pairs,
    both relative to a full sequence.
    """
    room = capacities(sum(lengths), length)
    used = [0] * len(room)
    waiting = [(-min(n, length), i, 0) for i, n in enumerate(lengths)]
    heapq.heapify(waiting)
    # A sequence shorter than the rest starts with the cost of the room it lacks.
    open_sequences = [(linear * (1 - r / length) + quadratic * (1 - (r / length) ** 2), s)
                      for s, r in enumerate(room)]
    heapq.heapify(open_sequences)
    while waiting:
        size, doc, start = heapq.heappop(waiting)
        cost, seq = heapq.heappop(open_sequences)
        piece = min(-size, room[seq] - used[seq])
        yield doc, start, piece, seq, used[seq]
        used[seq] += piece
        if used[seq] < room[seq]:
            share = piece / length
            heapq.heappush(open_sequences, (cost + linear * share + quadratic * share ** 2, seq))
        if left := lengths[doc] - start - piece:
            heapq.heappush(waiting, (-min(left, length), doc, start + piece))


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 2048, end_id: int = 1, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Pack every row of docs into sequences of at most `length` (a power of two) tokens.

    Returns one row per piece: id, `start` (its document's tokens before it),
    `length`, `doc_tokens`, `sequence_id`, `offset` in the sequence, and `ids`,
    the piece's token ids as little-endian unsigned 32-bit integers. Each text
    is encoded with nothing added and ended by `end_id`, so a null or empty
    text is one token. Special tokens that a text spells out get their ids.
    Rows with a null or repeated id are packed like others. An empty table
    gives an empty result. `vocabulary` is the path of a byte-level BPE
    tokenizer file (JSON).
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(pool: list[tuple[object, bytes]], first: int) -> Iterator[tuple]:
        sizes = [len(ids) // 4 for _, ids in pool]
        for doc, start, size, seq, offset in assign(sizes, length):
            key, ids = pool[doc]
            yield (key, start, size, sizes[doc], first + seq, offset,
                   ids[4 * start:4 * (start + size)])

    def task(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = byte_bpe(content.value)
        # Sequence numbers start anew in each task; a task that runs again gives the same ones.
        first = TaskContext.get().partitionId() << 32
        pool: list[tuple[object, bytes]] = []
        tokens = 0
        for key, text in rows:
            ids = np.array([*encode(text or ""), end_id], "<u4")
            pool.append((key, ids.tobytes()))
            tokens += len(ids)
            if tokens >= pool_tokens:
                yield from packed(pool, first)
                first += len(capacities(tokens, length))
                pool, tokens = [], 0
        yield from packed(pool, first)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, task, SCHEMA.format(id=kind)).withColumnRenamed("id", id_col)
