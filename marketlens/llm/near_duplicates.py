"""Near-duplicate removal with HyperMinHash sketches and exact confirmation.

1. A document becomes the set of its distinct five-word shingles.  Documents
   with equal sets form a class, and only one document of each class is
   looked at further.
2. The set is sketched in 512 buckets.  Each keeps its smallest hash as a
   count of leading zeros and ten mantissa bits, which is 16 bits in all.  A
   bucket without a hash takes the smallest of all hashes after a shuffle of
   its own, so that short texts agree no more often than long ones.
3. Bands of seven registers put similar documents into common groups.  Only the
   shingle sets of documents that share a group are kept for comparison.  Members
   are first compared by the lowest bit of each register, which is 64 bytes a
   document, and go on with those that they resemble most.  In the first round
   every group has one pivot for all members, the document with the most company,
   which is the centre of the group.  In the second, members are sorted by part of
   their bits and compared with their neighbours in that order.  These two take time in
   proportion to the documents, however large the groups are, and find most links.  The
   third brings the full sets of a group's members together, compares all that are still
   in different components, and passes on only the links that join them.  Groups are cut
   into slices for this, so that no task holds a large one.
4. A pair is then judged by its registers, corrected for registers that agree
   by chance, and confirmed on the full shingle sets.
5. Confirmed links are joined into components by repeated star contraction.

At a similarity of 0.75, two documents share at least one band with a
probability above 0.9999, and ten bands on average; at 0.3, one pair in sixty
shares a band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Interim, positional, restored
from marketlens.operators.skew import spread_join
from marketlens.sources.tables import scan_table

SHINGLE_WORDS = 5
#: Least similarity of linked documents, as a percentage.
MIN_PERCENT = 75
BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_ROWS = 7
#: Standard errors by which an estimate may fall short before a pair is ruled out without its sets.
MARGIN = 4
#: Most of the lowest register bits in which linked documents differ: half of the registers that disagree, and a margin.
MOST_BITS = math.ceil(BUCKETS * (1 - MIN_PERCENT / 100) / 2 + MARGIN * math.sqrt(BUCKETS * (1 - (MIN_PERCENT / 100) ** 2) / 4))
#: Members of a group that each one is compared with in a round of neighbours, and the best of them that are confirmed.
#: Both only decide how soon links are found: the third round misses none.
NEIGHBOURS = 64
CONFIRMED = 2
#: Members in a slice of a group in the third round, and shingles that they are compared by at once.
SLICE = 256
COLUMNS = 4096

_HASH_BITS = 64 - BUCKET_BITS
_LEAST_ESTIMATE = MIN_PERCENT / 100 - MARGIN * math.sqrt(MIN_PERCENT / 100 * (1 - MIN_PERCENT / 100) / BUCKETS)
#: Odd factors that shuffle the hashes for buckets that have none.
_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Factors of the registers of each band in the number of its group.
_BANDS = np.random.default_rng(2).integers(0, 1 << 63, (BUCKETS // BAND_ROWS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(_HASH_BITS)
#: Letters A-Z in lower case, all other bytes as they are.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text of fewer words is one shingle."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(SHINGLE_WORDS, len(words))
    cuts = map(slice, starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, map(joined.__getitem__, cuts)), np.uint64, len(words) - k + 1))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash sketch of a set: leading zeros and mantissa of the smallest hash in each bucket; 0 for no hashes."""
    if not len(hashes):
        return np.zeros(BUCKETS, np.uint16)
    first = np.searchsorted(hashes, _STARTS)
    empty = first == np.append(first[1:], len(hashes))
    smallest = hashes[np.minimum(first, len(hashes) - 1)] & np.uint64((1 << _HASH_BITS) - 1)
    smallest[empty] = np.multiply.outer(_FACTORS[empty], hashes).min(axis=1) >> np.uint64(BUCKET_BITS)
    mantissa, exponent = np.frexp(smallest.astype(np.float64) + 1)
    zeros = np.clip(_HASH_BITS + 1 - exponent, 0, _HASH_BITS)
    return ((zeros << MANTISSA_BITS) + ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64) + 1).astype(np.uint16)


def band_groups(sketch: np.ndarray) -> np.ndarray:
    """One group number for each band; sketches that agree in all registers of a band have the same."""
    return (sketch[:_BANDS.size].reshape(_BANDS.shape) * _BANDS).sum(axis=1, dtype=np.uint64).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> float:
    """Jaccard similarity by two sketches of sets of known size.

    Different minima fall into one register with a probability that follows
    from the register's width relative to its value; that share is taken off.
    """
    chance = n_a * n_b / (n_a + n_b) ** 2 / (2 * math.log(2) * (1 << MANTISSA_BITS))
    return (np.count_nonzero(a == b) / BUCKETS - chance) / (1 - chance)


def _pack(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        sketches = [registers(s) for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([band_groups(r) for r in sketches], pa.list_(pa.int64())),
            pa.array([np.packbits(r & 1).view(np.int64) for r in sketches], pa.list_(pa.int64())),
        ], ["id", "n", "set_id", "groups", "bits"])


def _keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(t) for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([registers(s).tobytes() for s in sets], pa.binary()),
            pa.array([_pack(s) for s in sets], pa.binary()),
        ], ["id", "registers", "shingles"])


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted group members, the most similar of those before them that they are not connected with yet."""
    last = None
    for batch in batches:
        group, node, label = (batch.column(c).to_numpy() for c in ("group", "node", "label"))
        bits = batch.column("bits").flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        rows = (group, node, label, bits)
        group, node, label, bits = rows if last is None else (np.concatenate(pair) for pair in zip(last, rows))
        new = len(node) - batch.num_rows
        least, best = np.full(len(node), MOST_BITS + 1), np.zeros(len(node), np.int64)
        for lag in range(1, NEIGHBOURS + 1):
            at = np.arange(max(new, lag), len(node))
            at = at[group[at] == group[at - lag]]
            if not len(at):
                break
            at = at[label[at] != label[at - lag]]
            apart = np.bitwise_count(bits[at] ^ bits[at - lag]).sum(axis=1, dtype=np.int64)
            closer = apart < least[at]
            at = at[closer]
            least[at], best[at] = apart[closer], node[at - lag]
        found = least <= MOST_BITS
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (node, least, best)], ["a", "apart", "b"])
        last = tuple(x[-NEIGHBOURS:] for x in (group, node, label, bits))


def _sliced(named: DataFrame) -> DataFrame:
    """Group members dealt into cells, so that any two of different components meet in one.

    A cell holds a slice of the whole group and a slice of the members outside the
    group's largest component.  A group that is connected but
    for a few members thus takes rows in proportion to its size.
    """
    parts = named.groupBy("group", "label").agg(F.count("node").alias("n"))
    sizes = parts.groupBy("group").agg(F.sum("n").alias("size"), F.max(F.struct("n", "label")).alias("top")).where("top.n < size")
    slices = lambda n: F.ceil(n / SLICE).cast("long")
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    own = lambda n: F.pmod(F.xxhash64("node"), n)
    all_, others = slices(F.col("size")), slices(F.col("size") - F.col("top.n"))
    as_any = F.transform(numbers(others), lambda j: F.xxhash64("group", own(all_), j))
    as_other = F.transform(numbers(all_), lambda i: F.xxhash64("group", i, own(others)))
    cells = F.when(F.col("label") == F.col("top.label"), as_any).otherwise(F.array_union(as_any, as_other))
    return named.select("group", "node", "label").join(sizes, "group").select(F.explode(cells).alias("cell"), "node", "label")


def _connected(node: np.ndarray, label: np.ndarray, sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Of the members of a cell, each with the smallest that links lead to, for links between different components."""
    n = np.array([len(s) // 6 for s in sets])
    shingles, columns, counts = np.unique(_unpack(b"".join(sets)), return_inverse=True, return_counts=True)
    # A shingle of one member is in no intersection.
    numbers = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[columns]
    order = np.argsort(numbers, kind="stable")[np.count_nonzero(numbers < 0):]
    numbers, owners = numbers[order], np.repeat(np.arange(len(n)), n)[order]
    common = np.zeros((len(n), len(n)), np.float32)
    for start in range(0, numbers[-1] + 1 if len(numbers) else 0, COLUMNS):
        at = slice(*np.searchsorted(numbers, [start, start + COLUMNS]))
        held = np.zeros((len(n), min(COLUMNS, numbers[-1] + 1 - start)), np.float32)
        held[owners[at], numbers[at] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = (100 * common >= MIN_PERCENT * (n[:, None] + n - common)) & (label[:, None] != label)
    least, before = np.arange(len(n)), None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(least, np.where(linked, least, len(n)).min(axis=1))
    found = least < np.arange(len(n))
    return node[found], node[least[found]]


def _all_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by cell, links that join all components that belong together; no more rows than it is given."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
            if held[0].column("cell")[0] == batch.column("cell")[-1]:
                continue  # the cell may go on in the next batch
        elif batch is not None or not held:
            continue
        rows = pa.Table.from_batches(held)
        cell = rows["cell"].to_numpy()
        whole = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
        held = rows.slice(whole).combine_chunks().to_batches()
        starts = np.flatnonzero(np.append(True, cell[1:whole] != cell[:whole - 1]))
        node, label, sets = rows["node"].to_numpy(), rows["label"].to_numpy(), rows["shingles"]
        pairs = [_connected(node[i:j], label[i:j], sets.slice(i, j - i).to_pylist()) for i, j in zip(starts, [*starts[1:], whole])]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*pairs)], ["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both sketches and sets, those that are similar enough."""
    for batch in batches:
        a_reg, b_reg, a_set, b_set = (batch.column(c).to_pylist() for c in ("a_registers", "b_registers", "a_shingles", "b_shingles"))
        linked = []
        for ra, rb, sa, sb in zip(a_reg, b_reg, a_set, b_set):
            n_a, n_b = len(sa) // 6, len(sb) // 6
            close = 100 * min(n_a, n_b) >= MIN_PERCENT * max(n_a, n_b)
            if close:
                close = estimate(np.frombuffer(ra, np.uint16), np.frombuffer(rb, np.uint16), n_a, n_b) >= _LEAST_ESTIMATE
            if close:
                common = len(np.intersect1d(_unpack(sa), _unpack(sb), assume_unique=True))
                close = 100 * common >= MIN_PERCENT * (n_a + n_b - common)
            linked.append(close)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def connected_components(links: DataFrame, tables: Interim, name: str) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for nodes that are not their own label.

    ``links`` has the columns ``a`` and ``b``.  Each pass ties the neighbours
    of a node to its smallest neighbour, first the larger neighbours and then
    the smaller, until every component is a star.  A node with any number of
    neighbours is reduced by a grouped minimum and a join, never in one task.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before, kept = None, None
    for step in range(10_000):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct()
        stars = tables.keep(small, f"{name}{step}")
        if kept:
            tables.drop(kept)
        kept = f"{name}{step}"
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of
    at least 0.75; ``component_id`` is the smallest id that can be reached
    over links, and ``kept`` marks the document with that id.  Ids are longs.

    A NULL or empty text has no shingles and is linked with nothing.  Repeated
    rows belong together and are marked alike.  A document without an id can
    join a group but not lead it; if it equals no document with an id, its
    ``component_id`` is NULL and it is kept.  An empty table gives none.
    """
    tables = Interim(docs.sparkSession, "near")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    documents = tables.keep(texts.mapInArrow(_sketch, "id long, n long, set_id binary, groups array<long>, bits array<long>"), "documents")

    classes = documents.where("n > 0 AND id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("node"), F.first("groups").alias("groups"), F.first("bits").alias("bits"))
    members = classes.select("node", F.explode("groups").alias("group"))
    # Both uses of the members read the same columns and share one shuffle.
    shared = members.groupBy("group").agg(F.count("node").alias("size"), F.bit_xor(F.xxhash64("node")).alias("mark")).where("size > 1")
    # Similar documents share several bands; of groups with the same members, one is enough.
    shared = shared.groupBy("size", "mark").agg(F.min("group").alias("group"), F.sum("size").alias("weight")).select("group", "weight")
    members = members.join(shared, "group")
    company = members.groupBy("node").agg((-F.sum("weight")).alias("rank"))
    members = tables.keep(members.select("group", "node").join(company, "node").join(classes.select("node", "bits"), "node"), "members")
    # Written first, so that its size is known and a small one is broadcast instead of moving all texts.
    in_groups = tables.keep(members.select(F.col("node").alias("id")).distinct(), "in_groups")
    compared = tables.keep(
        texts.join(in_groups, "id").mapInArrow(_keep_sets, "id long, registers binary, shingles binary").dropDuplicates(["id"]), "compared")

    labels = None
    for round_ in range(3):
        last = round_ == 2
        if round_ == 0:
            pivots = members.groupBy("group").agg(F.min(F.struct("rank", "node", "bits")).alias("pivot"))
            apart = F.aggregate(F.zip_with("bits", "pivot.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
            met = members.join(pivots, "group").where(F.col("node") != F.col("pivot.node")).select(
                F.col("node").alias("a"), apart.cast("long").alias("apart"), F.col("pivot.node").alias("b")).where(F.col("apart") <= MOST_BITS)
        else:
            named = members.withColumn("label", F.col("node")) if labels is None else members.join(labels, "node", "left").withColumn(
                "label", F.coalesce("label", "node"))
        if last:
            cells = _sliced(named).join(compared.select(F.col("id").alias("node"), "shingles"), "node")
            links = tables.keep(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_all_links, "a long, b long"), f"links{round_}")
        else:
            if round_ > 0:
                open_ = named.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("group")
                order = F.get("bits", F.pmod(F.col("group") + round_, F.lit(BUCKETS // 64)).cast("int"))
                ranked = named.join(open_, "group").select("group", order.alias("order"), "node", "label", "bits")
                met = ranked.repartitionByRange("group", "order").sortWithinPartitions("group", "order", "node").mapInArrow(
                    _nearest, "a long, apart long, b long")
            best = met.groupBy("a").agg(F.array_sort(F.collect_set(F.struct("apart", "b"))).alias("best"))
            pairs = tables.keep(best.select("a", F.explode(F.slice("best", 1, CONFIRMED)).alias("best")).select("a", "best.b"), "pairs")
            pivots = tables.keep(pairs.select("b").distinct(), "pivots")
            side = lambda s: compared.select(F.col("id").alias(s), F.col("registers").alias(f"{s}_registers"), F.col("shingles").alias(f"{s}_shingles"))
            links = tables.keep(pairs.join(side("a"), "a").join(side("b").join(pivots, "b"), "b").mapInArrow(_confirm, "a long, b long"), f"links{round_}")
            tables.drop("pairs", "pivots")
        if not links.isEmpty():
            edges = links if labels is None else links.unionByName(labels.select(F.col("node").alias("a"), F.col("label").alias("b")))
            labels = connected_components(edges, tables, f"stars{round_}_")
    tables.drop("compared", "members")

    documents = documents.drop("groups", "bits")
    out = spread_join(documents, classes_of(documents), "set_id", "left")
    out = out.withColumn("label", F.lit(None).cast("long")) if labels is None else out.join(labels, "node", "left")
    component = F.coalesce("label", "node", "id")
    return out.select("id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def classes_of(documents: DataFrame) -> DataFrame:
    """The smallest id of each set of shingles."""
    return documents.where("set_id IS NOT NULL AND id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("node"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Of repeated rows, equal in id and text, one stays.  Documents without an
    id all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where("NOT kept AND id IS NOT NULL").select("id").distinct()
    rows, names = positional(docs)
    key = F.col(names[id_col])
    kept = rows.withColumn("id", key.cast("long")).join(dropped, "id", "left_anti").withColumn("hash", F.xxhash64(names[text_col]))
    # Rows without an id get different keys, so that they are not taken for repeated rows.
    kept = kept.withColumn("spare", F.when(F.col("id").isNull(), F.monotonically_increasing_id()))
    return kept.dropDuplicates(["id", "hash", "spare"]).select(*restored(names))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its group of near duplicates and whether it is the one that stays."""
    return near_duplicate_groups(scan_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
