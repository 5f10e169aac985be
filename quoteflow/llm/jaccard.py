"""Documents whose word shingles overlap by a given share, found by rare-first prefix filtering.

Two sets that share 80 % of their shingles must share one among the rarest fifth of either, so
only these prefixes are joined. How common a shingle is comes from a fixed number of counters
over the whole corpus; any order gives the same links, a rare-first one gives few candidates.

All sets that meet in one prefix shingle are gathered around the smallest of them, its hub.
Every pair that can link therefore meets at some hub, and no pairs are written down to find it.
At the hubs sets are represented by outlines, the number of their shingles in each range of
hashes: length and outline bound the overlap from above, which rules out nearly all pairs that
merely share a passage. What is left connects sets to clusters, and each whole set then travels
once, to its cluster, where positional and suffix filters precede the exact overlap. Hubs and
clusters are compared in blocks of bounded size, and only links that join two groups are given out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.components import connected_components
from quoteflow.llm.hashing import shingle_sets
from quoteflow.llm.workspace import Workspace

#: Counters that estimate how common a shingle is, and bits that mark sets with candidates.
COUNTERS, MARKS = 1 << 16, 1 << 24
#: Shingles in one block of a hub or cluster; a task holds two blocks.
BLOCK_SHINGLES = 1 << 20
_RANGES, _AT_ONCE = 16, 256


def set_id(hashes: np.ndarray) -> int:
    """A 64-bit name of a shingle set."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def outline(hashes: np.ndarray) -> np.ndarray:
    """How many shingles a set has in each of equal ranges of hashes, two to four in a range on average."""
    bits = max(3, (len(hashes) // 4).bit_length())
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).clip(max=255).astype(np.uint8)


def _scan(width: int):
    """One row per document, then this task's counters as rows of their own."""
    names = ["id", "text_hash", "n_shingles", "set_id", "outline", "counter", "seen"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind = np.zeros(COUNTERS, np.int64), pa.null()
        for batch in batches:
            kind = batch.schema.field(0).type
            size, name = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            outlines: list[bytes | None] = [None] * batch.num_rows
            for row, hashes in shingle_sets(batch.column(2), width):
                size[row] = len(hashes)
                if len(hashes):
                    name[row], outlines[row] = set_id(hashes), outline(hashes).tobytes()
                    np.add.at(counts, (hashes % np.uint64(COUNTERS)).astype(np.int64), 1)
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size), pa.array(name, mask=size == 0),
                 pa.array(outlines, pa.binary()), none, none], names)
        used = np.flatnonzero(counts)
        if len(used):
            none = pa.nulls(len(used), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), kind), none, none, none, pa.nulls(len(used), pa.binary()), pa.array(used),
                 pa.array(counts[used])], names)
    return run


def _prefixes(width: int, percent: int, commonness):
    """(shingle, set_id) for the rarest shingles of every set, as many as a link must touch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, done = commonness.value, set()
        for batch in batches:
            shingles, names = [], []
            for _, hashes in shingle_sets(batch.column(0), width):
                if not len(hashes) or (name := set_id(hashes)) in done:
                    continue
                done = done if len(done) < 1 << 18 else set()  # copies met again only repeat rows
                done.add(name)
                keep = len(hashes) + (-percent * len(hashes) // 100) + 1
                rarity = common[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
                shingles.append(hashes[np.lexsort((hashes, rarity))[:keep]])
                names.append(np.full(keep, name, np.int64))
            if names:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(names))], ["shingle", "set_id"])
    return run


def _marked_sets(width: int, marks):
    """Whole shingle sets of the documents whose mark is set: all of a cluster, few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, done = marks.value, set()
        for batch in batches:
            names, sets = [], []
            for _, hashes in shingle_sets(batch.column(0), width):
                if not len(hashes) or (name := set_id(hashes)) in done:
                    continue
                mark = name % MARKS
                if bits[mark >> 5] >> np.uint32(mark & 31) & np.uint32(1):
                    done = done if len(done) < 1 << 18 else set()
                    done.add(name)
                    names.append(name)
                    sets.append(hashes.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "content"])
    return run


def outline_links(sizes: np.ndarray, outlines: list[np.ndarray], side: np.ndarray, within: bool,
                  percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of one block, or of two, whose outlines allow the overlap asked for.

    ``within`` compares all sets, otherwise only those on different sides.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, side, group, links = sizes[order], side[order], np.arange(len(order)), []
    # Sorted by size, sets with outlines of one length stand together.
    lengths = np.array([len(outlines[i]) for i in order])
    bounds = np.flatnonzero(np.diff(lengths, prepend=0, append=0))
    tables = {int(lengths[a]): (a, np.stack([outlines[i] for i in order[a:b]])) for a, b in zip(bounds, bounds[1:])}
    shortest = np.searchsorted(100 * sizes, percent * sizes)
    for x in range(1, len(order)):
        low, mine, end = int(shortest[x]), outlines[order[x]], x
        while end > low:
            start, table = tables[int(lengths[end - 1])]
            first = max(low, start, end - _AT_ONCE)
            while len(mine) > table.shape[1]:
                mine = mine.reshape(-1, 2).sum(1)
            apart = group[first:end] != group[x]
            if not within:
                apart &= side[first:end] != side[x]
            if apart.any():
                other = first + np.flatnonzero(apart)
                most = np.minimum(table[other - start], mine).sum(1, dtype=np.int64)
                for y in other[(100 + percent) * most >= percent * (sizes[other] + sizes[x])].tolist():
                    if group[y] != group[x]:
                        links.append((int(order[x]), int(order[y])))
                        group[group == group[y]] = group[x]
            end = first
    return links


def block_links(sets: list[np.ndarray], side: np.ndarray, within: bool, percent: int) -> list[tuple[int, int]]:
    """Links that connect the linking sets of one block, or of two blocks (``side`` 0 and 1).

    ``within`` compares all sets, otherwise only those on different sides. Pairs already
    connected by earlier links are not compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    side = side[order]
    # Token numbers by local rarity, so that each sorted set starts with its rarest shingles.
    _, token, seen = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(seen), np.int64)
    rank[np.argsort(seen, kind="stable")] = np.arange(len(seen))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    token = rank[token]
    owner = np.repeat(np.arange(len(sets)), sizes)
    token = token[np.lexsort((token, owner))]
    place = np.arange(len(token)) - starts[owner]
    # Suffix filter: how many shingles each set has in each range of token numbers.
    width = len(seen) // _RANGES + 1
    spread = np.bincount(owner * _RANGES + token // width, minlength=len(sets) * _RANGES).reshape(-1, _RANGES)
    prefix = sizes - (percent * sizes + 99) // 100 + 1
    lead = np.flatnonzero(place < prefix[owner])
    lead = lead[np.argsort(token[lead], kind="stable")]
    first = np.searchsorted(token[lead], np.arange(len(seen) + 1))
    group, links, flag = np.arange(len(sets)), [], np.zeros(len(seen), bool)
    for x in range(1, len(sets)):
        mine = token[starts[x]:starts[x] + prefix[x]]
        spans = [lead[first[t]:first[t + 1]] for t in mine.tolist()]
        hits = np.concatenate(spans)
        at = np.repeat(np.arange(len(mine)), [len(s) for s in spans])
        fits = (owner[hits] < x) & (100 * sizes[owner[hits]] >= percent * sizes[x]) & (group[owner[hits]] != group[x])
        if not within:
            fits &= side[owner[hits]] != side[x]
        hits, at = hits[fits], at[fits]
        if not len(hits):
            continue
        other, once = np.unique(owner[hits], return_index=True)  # each pair at its first common shingle
        need = -(-percent * (sizes[other] + sizes[x]) // (100 + percent))
        most = 1 + np.minimum(sizes[x] - at[once] - 1, sizes[other] - place[hits[once]] - 1)
        other, need = other[most >= need], need[most >= need]
        fits = np.minimum(spread[other], spread[x]).sum(1) >= need
        other, need = other[fits], need[fits]
        flag[token[starts[x]:starts[x + 1]]] = True
        for y, least in zip(other.tolist(), need.tolist()):
            if group[y] != group[x] and np.count_nonzero(flag[token[starts[y]:starts[y + 1]]]) >= least:
                links.append((int(order[x]), int(order[y])))
                group[group == group[y]] = group[x]
        flag[token[starts[x]:starts[x + 1]]] = False
    return links


def _compare(percent: int, whole: bool):
    """Links of every cell, by whole sets or by outlines; the rows of a partition come sorted by cell."""
    def links_of(rows: list[tuple]) -> tuple[list[int], list[int]]:
        side = np.array([r[2] for r in rows])
        within = bool((side == side[0]).all())
        if whole:
            found = block_links([np.frombuffer(r[5], np.uint64) for r in rows], side, within, percent)
        else:
            found = outline_links(np.array([r[4] for r in rows]), [np.frombuffer(r[5], np.uint8) for r in rows], side, within, percent)
        return [rows[i][3] for i, _ in found], [rows[j][3] for _, j in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows = None, []
        for batch in batches:
            a, b = [], []
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if row[:2] != cell:
                    if len(rows) > 1:
                        x, y = links_of(rows)
                        a, b = a + x, b + y
                    cell, rows = row[:2], []
                rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        if len(rows) > 1:
            a, b = links_of(rows)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _links_within(members: DataFrame, content: DataFrame, percent: int, whole: bool) -> DataFrame:
    """Links among the sets of each hub; ``members`` has hub, set_id and n, ``content`` set_id and content.

    A hub with more shingles than a block holds is cut into blocks, and every two blocks meet in a cell.
    """
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = (members.join(blocks, "hub").withColumn("block", mine)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("cell", F.least("block", "with") * F.col("blocks").cast("long") + F.greatest("block", "with")))
    return (cells.join(content.select("set_id", "content"), "set_id").select("hub", "cell", "block", "set_id", "n", "content")
            .repartition("hub", "cell").sortWithinPartitions("hub", "cell")
            .mapInArrow(_compare(percent, whole), "a long, b long"))


def hubs_of(posts: DataFrame) -> DataFrame:
    """(hub, set_id): every set that meets others in a shingle, with the smallest of them.

    The ends of a shingle are summed up before they travel, and a join can split a common one.
    """
    ends = posts.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
    return posts.join(ends.select("shingle", "hub"), "shingle").select("hub", "set_id").distinct()


def _links(texts: DataFrame, scanned: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    spark = texts.sparkSession
    # Both collected tables have a fixed size, whatever the corpus: COUNTERS numbers and MARKS bits.
    common = np.zeros(COUNTERS, np.int64)
    counted = scanned.where("counter is not null").groupBy("counter").agg(F.sum("seen").alias("seen")).toPandas()
    common[counted["counter"].to_numpy()] = counted["seen"].to_numpy()
    posts = work.keep(texts.mapInArrow(_prefixes(width, percent, spark.sparkContext.broadcast(common)), "shingle long, set_id long"), "posts")
    sets = scanned.where("set_id is not null").select("set_id", F.col("n_shingles").alias("n"), F.col("outline").alias("content"))
    sets = sets.dropDuplicates(["set_id"])
    members = work.keep(hubs_of(posts).join(sets.select("set_id", "n"), "set_id"), "members")
    work.drop("posts")
    clusters = connected_components(_links_within(members, sets, percent, False), work)
    clusters = work.keep(clusters.select(F.col("root").alias("hub"), F.col("node").alias("set_id"))
                         .join(sets.select("set_id", "n"), "set_id"), "clusters")

    marked = (clusters.select(F.pmod("set_id", F.lit(MARKS)).cast("int").alias("mark"))
              .groupBy(F.expr("mark div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, mark % 32))").alias("bits")).toPandas())
    bits = np.zeros(MARKS // 32, np.uint32)
    bits[marked["word"].to_numpy()] = marked["bits"].to_numpy().astype(np.uint32)
    whole = (texts.mapInArrow(_marked_sets(width, spark.sparkContext.broadcast(bits)), "set_id long, content binary")
             .dropDuplicates(["set_id"]))
    return _links_within(clusters, whole, percent, True)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """Each document's shingle count and the group of documents that links connect it to.

    Documents link when their sets of ``width``-word shingles share ``percent`` of their union.
    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the group's smallest
    id), ``text_hash`` (xxhash64 of the text) and ``is_first`` (the row represents its group).

    A text with fewer words than ``width`` has one shingle. A null, empty or blank text has none
    and is its own group. Rows that repeat id and text are all first if one is. A null id is
    never a group's id unless the group has no other. Other columns are not read. Shingles and
    sets are told apart by 64-bit hashes.
    """
    work = Workspace(docs.sparkSession, "jaccard")
    texts = docs.select(F.col(f"`{text}`").alias("text"))
    kind = docs.select(F.col(f"`{id_column}`")).schema[0].dataType.simpleString()
    scanned = work.keep(
        docs.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("text_hash"), F.col(f"`{text}`"))
        .mapInArrow(_scan(width), f"id {kind}, text_hash long, n_shingles long, set_id long, outline binary, counter long, seen long"), "scanned")
    roots = connected_components(_links(texts, scanned, width, percent, work), work)

    rows = scanned.where("counter is null").select("id", "text_hash", "n_shingles", "set_id")
    me = F.struct(F.col("id").isNull().alias("nameless"), "id", "text_hash")
    firsts = rows.where("set_id is not null").groupBy("set_id").agg(F.min(me).alias("own"))
    linked = roots.join(firsts, F.col("node") == F.col("set_id")).select("set_id", "root", "own")
    groups = linked.join(linked.groupBy("root").agg(F.min("own").alias("joint")), "root").select("set_id", "joint")
    named = firsts.join(groups, "set_id", "left").select("set_id", F.coalesce("joint", "own").alias("first"))
    return (rows.join(named, "set_id", "left").withColumn("first", F.coalesce("first", me))
            .select(F.col("id").alias(id_column), "n_shingles", F.col("first.id").alias("component_id"), "text_hash",
                    (F.col("first").eqNullSafe(me)).alias("is_first")))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5,
                       percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group of linked documents, the one with the smallest id.

    Documents without words are all kept; of repeated rows with words, one stays.
    """
    firsts = (similar_documents(docs, id_column, text, width, percent).where("is_first and n_shingles > 0")
              .select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    words = F.coalesce(F.col(f"`{text}`").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    here = docs.where(words).withColumn("_here", F.xxhash64(F.col(f"`{text}`")))
    kept = here.join(firsts, F.col(f"`{id_column}`").eqNullSafe(F.col("_id")) & (F.col("_here") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates([id_column, "_here"]).select(*docs.columns).unionByName(docs.where(~words))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shingle count and its group of near copies."""
    return (similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
            .select("doc_id", "n_shingles", "component_id"))
