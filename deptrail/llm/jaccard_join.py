"""Exact similarity join of documents on word shingles, with parity sketches.

A document's shingles are hashed onto a long row of bits, each flipping one.
The row is cut into blocks, and a block is kept as the XOR of the hashes that
fell into it. Two documents differ in at most as many blocks as their sets
differ in shingles, so with more blocks than the threshold allows differences
at least one block is equal (pigeonhole). The number of blocks follows from
the sizes of the sets, by size band. Spare blocks allow each document to
leave out its most frequent ones. Documents that share another block are
compared on their whole sets.

A group of documents that share a block is not expanded into pairs. All are
compared with one of them, the hub. Two documents of which one is not linked
to the hub can only be linked if they share enough shingles that the hub
lacks, so exactly those form smaller groups, whose hub is the document nearest
to the old one. What these leave open is compared pair by pair; by then the
bounds that follow from the hub rule out nearly all pairs. No link between
different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deptrail.functions.once import evaluate_once
from deptrail.llm.exact_dedup import AT, located
from deptrail.llm.rows import map_rows
from deptrail.llm.scratch import stored
from deptrail.operators.graph import connected_components
from deptrail.session import checkpoint_dir

#: Odd multipliers that mix hashes.
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: A size band ends where the next begins, so many times larger.
BAND = 1.5
#: More bands than any text needs; a power of two.
BANDS = 64


class Similarity(NamedTuple):
    """Texts are linked when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100."""
    width: int = 5
    percent: int = 80


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIX
    return values ^ values >> np.uint64(29)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than `width` are one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = len(each) - width + 1
    joined = each[:size].copy()
    for place in range(1, width):
        joined = joined * SPREAD + each[place:place + size]
    return np.unique(mixed(joined))


def differing_blocks(band: int, percent: int) -> int:
    """How many blocks of two linked sets can differ, the smaller of which is in this size band."""
    return int((100 - percent) * 2 * BAND ** (band + 1) / (100 + percent))


def spare_blocks(band: int, percent: int) -> int:
    """Blocks beyond those needed: linked sets have more equal blocks than this."""
    return 1 + differing_blocks(band, percent) // 3


def bands(size: int, percent: int) -> Iterator[int]:
    """The bands in which a set of this size can have a partner that is as large or larger."""
    band = int(np.log(size) / np.log(BAND))
    while BAND ** band * percent <= 100 * size:
        yield band
        band += 1


def block_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """A key for each block, empty ones too; its lowest bits hold the band."""
    keys = []
    parity = np.bitwise_xor.accumulate(hashes)
    for band in bands(len(hashes), percent):
        blocks = differing_blocks(band, percent) + 1 + spare_blocks(band, percent)
        block = (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        last = np.append(np.flatnonzero(block[1:] != block[:-1]), len(block) - 1)
        content = np.zeros(blocks, np.uint64)
        content[block[last]] = parity[last] ^ np.append(np.uint64(0), parity[last[:-1]])
        places = np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)
        keys.append(mixed(content + places * SPREAD) & ~np.uint64(BANDS - 1) | np.uint64(band))
    return np.concatenate(keys).view(np.int64)


def set_id(hashes: np.ndarray) -> int | None:
    """One hash for a whole set; documents with equal sets share it. An empty set has none."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None


def sketch(docs: DataFrame, how: Similarity) -> DataFrame:
    """AT, id, `n` and `node` (its set's hash) of each row."""
    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for at, key, text in texts:
            hashes = shingles(text, how.width)
            yield at, key, len(hashes), set_id(hashes)

    at, kind = (docs.schema[name].dataType.simpleString() for name in (AT, "id"))
    return map_rows(docs.select(AT, "id", "text"), rows, f"{AT} {at}, id {kind}, n long, node long")


def block_sketches(docs: DataFrame, how: Similarity) -> DataFrame:
    """`node` and its block `keys`, once for each set in a task.

    Hashes do not compress, so these are made straight into the shuffle that
    needs them and never stored.
    """
    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        seen: set[int | None] = {None}
        for text, in texts:
            hashes = shingles(text, how.width)
            node = set_id(hashes)
            if node not in seen:
                yield node, block_keys(hashes, how.percent)
            seen.add(node)

    return map_rows(docs.select("text"), rows, "node long, keys array<long>")


def shingle_sets(docs: DataFrame, how: Similarity) -> DataFrame:
    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for text, in texts:
            hashes = shingles(text, how.width)
            yield set_id(hashes), hashes.view(np.int64)

    return map_rows(docs.select("text"), rows, "node long, shingles array<long>").dropDuplicates(["node"])


def _first_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Each set with the first one that shares a block with it.

    Linked sets have more equal blocks than there are spare ones. So each set
    leaves out as many of its blocks as are spare, the most frequent first, and
    still meets every linked one. This keeps apart sets that only have a
    common passage or empty blocks in common.
    """
    spare = F.array(*[F.lit(spare_blocks(band, percent)) for band in range(BANDS)])
    own = Window.partitionBy("node", "band").orderBy(F.desc("holders"), F.desc("key"))
    within = Window.partitionBy("key").orderBy("node")
    return (blocks.select("node", F.explode("keys").alias("key"))
            .repartition("key").dropDuplicates(["key", "node"])
            .withColumn("holders", F.count("*").over(Window.partitionBy("key"))).filter("holders > 1")
            .withColumn("band", F.col("key").bitwiseAND(F.lit(BANDS - 1)).cast("int"))
            .withColumn("place", F.row_number().over(own)).filter(F.col("place") > spare[F.col("band")])
            .withColumn("hub", F.first("node").over(within)).filter("node != hub")
            .select("node", "hub").distinct())


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """node, hub, `size`, `both` (what they share), `linked`, `near` (their similarity), `others` (the shingles the hub lacks),
    `inside` (whether a link is possible without any of them) and `needed` (how many of them a
    linked document must share, at least)."""
    hubs = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    joined = evaluate_once(pairs.join(sets, "node").join(hubs, "hub"),
                           others=F.array_except("shingles", "hub_shingles"))
    both = F.col("size") - F.size("others")
    either = F.col("hub_size") + F.col("size") - both
    return (joined.withColumns({"size": F.size("shingles"), "hub_size": F.size("hub_shingles")})
            .select("node", "hub", "size", both.alias("both"), "others",
                    (100 * both >= percent * either).alias("linked"), (both / either).alias("near"),
                    (100 * both >= percent * F.col("size")).alias("inside"),
                    F.greatest(F.lit(1), F.ceil(percent * F.col("size") / 100) - both).alias("needed")))


def _open_members(compared: DataFrame) -> DataFrame:
    """Members of hubs that some document is not linked to, once for each `shingle` that can show
    a link between two of them.

    Two linked documents share at least `needed` shingles that the hub lacks.
    Taken in one order, the rarest first, they then share one of the first
    `size(others) - needed + 1`. If the hub holds enough of both, they may
    share none; such documents also meet under a null shingle. `rest` is how many
    the document can share from this one on.
    """
    members = compared.join(compared.filter("not linked").select("hub").distinct(), "hub", "left_semi")
    each = members.withColumn("shingle", F.explode("others"))
    shared = each.groupBy("hub", "shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    own = Window.partitionBy("hub", "node")
    # Shingles that no other member has cannot be shared, so they do not count.
    early = (each.join(shared, ["hub", "shingle"])
             .withColumn("rest", F.row_number().over(own.orderBy(F.desc("holders"), F.desc("shingle"))))
             .filter("rest >= needed"))
    inside = (members.filter("inside").withColumn("rest", F.lit(0))
              .withColumn("shingle", F.lit(None).cast("long")))
    columns = ["hub", "node", "linked", "near", "size", "both", "rest", "shingle"]
    return (early.select(columns).unionByName(inside.select(columns))
            .withColumn("key", F.xxhash64("hub", "shingle")))


def _second_pairs(compared: DataFrame) -> DataFrame:
    """Members of each group left open, with the one of them that is nearest to the old hub."""
    members = _open_members(compared)
    groups = (members.groupBy("key").agg(F.max(F.struct("near", "node"))["node"].alias("next"),
                                         F.count("*").alias("members"), F.bool_and("linked").alias("done"))
              .filter("members > 1 and not done").select("key", "next"))
    return (members.join(groups, "key").filter("node != next")
            .select("node", F.col("next").alias("hub")).distinct())


def _last_pairs(compared: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs within groups still left open that are not connected yet (by `parts`) and can be
    linked, by what their hub shows.

    From the first shingle that two documents share, each must have enough left
    for a link; under later ones few pairs are made again.
    """
    members = (_open_members(compared).join(parts, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    one, two = members.alias("one"), members.alias("two")
    needed = (F.ceil(percent * (F.col("one.size") + F.col("two.size")) / (100 + percent))
              - F.least("one.both", "two.both"))
    possible = ((F.col("one.node") < F.col("two.node")) & (F.col("one.component") != F.col("two.component"))
                & (needed <= F.least("one.rest", "two.rest")))
    return (one.join(two, (F.col("one.key") == F.col("two.key")) & possible)
            .select(F.col("one.node").alias("node"), F.col("two.node").alias("hub")).distinct())


def _parts(links: DataFrame) -> DataFrame:
    found = connected_components(links.select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    return found.select(F.col("key").alias("node"), "component")


def _grouped(docs: DataFrame, how: Similarity, id_col: str, text_col: str) -> DataFrame:
    """AT, `id`, `n` (its shingles) and `part` for each row of docs, which have AT.

    Rows that are linked over any number of others have one `part`; a row
    without shingles has none.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(AT, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(docs, how), "jaccard-sketches")
    pairs = stored(_first_pairs(block_sketches(docs, how), how.percent), "jaccard-pairs")

    # Sets are made anew for documents with a candidate, from one row each; all others are done.
    wanted = pairs.select(F.explode(F.array("node", "hub")).alias("node")).distinct()
    copies = sketches.join(wanted, "node", "left_semi").groupBy("node")
    # Their places are stored, so that Spark knows their size and moves them to the texts while they are few.
    chosen = stored(copies.agg(F.min(AT).alias(AT)).select(AT), "jaccard-chosen")
    sets = stored(shingle_sets(docs.join(chosen, AT, "left_semi"), how), "jaccard-sets")
    first = stored(_compared(pairs, sets, how.percent), "jaccard-first")
    second = stored(_compared(_second_pairs(first), sets, how.percent), "jaccard-second")
    links = first.filter("linked").select("node", "hub").unionByName(
        second.filter("linked").select("node", "hub"))
    parts = _parts(links)
    last = _compared(_last_pairs(second, parts, how.percent), sets, how.percent)
    parts = _parts(parts.withColumnRenamed("component", "hub").unionByName(
        last.filter("linked").select("node", "hub")))

    return (sketches.select(AT, "id", "n", "node").join(parts, "node", "left")
            .select(AT, "id", "n", F.coalesce("component", "node").alias("part")))


def similar_documents(docs: DataFrame, how: Similarity = Similarity(), id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of docs: id, `n_shingles` and `component_id`.

    Words are runs of anything but ASCII white space, A-Z in lower case. The
    component is the smallest id that a document reaches over links, its own
    included. A text with fewer words than a shingle is one shingle; one
    without words, or null, has none and is linked with nothing. A null id is
    never the smallest unless a component has no other. Repeated rows are in
    one component. An empty table gives an empty result.
    """
    rows = _grouped(located(docs), how, id_col, text_col)
    smallest = (rows.filter("part is not null").groupBy("part")
                .agg(F.min("id").alias("smallest"), F.count("*").alias("size")).filter("size > 1"))
    return (rows.join(smallest, "part", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("smallest", "id").alias("component_id")))


def kept_documents(docs: DataFrame, how: Similarity = Similarity(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row of docs, with all its columns, for each group of similar texts.

    The row with the smallest id stays; null ids come after all others, and of
    rows repeated with one id the first stored is kept. Texts without words
    are similar to none, so all of them stay.
    """
    docs = located(docs)
    who = F.struct(F.col("id").isNull().alias("no_id"), "id", F.col(AT).alias("at"))
    alone = F.when(F.col("part").isNull(), F.col(AT)).alias("alone")
    kept = (_grouped(docs, how, id_col, text_col).groupBy("part", alone)
            .agg(F.min(who)["at"].alias(AT)).select(AT))
    return docs.join(kept, AT, "left_semi").drop(AT)
