"""Groups of near copies: an exact Jaccard join on word n-grams, by a size-aware heavy-light method.

A text's set holds its distinct shingles (`SHINGLE` consecutive words, A-Z in lower case). Two sets link if their
Jaccard similarity is at least `SIMILARITY`. Small sets enumerate their subsets of the sizes that a link needs, and
linked ones share such a subset. Large sets enter inverted lists with those of their shingles that come first in a
common order, enough of them that linked sets meet in a list. The boundary between small and large is where
enumerating subsets costs more than scanning lists.

Texts with equal sets are one class, so exact copies cost nothing. The classes of a list gather around its first one,
the pivot. In the block of a pivot, overlaps are counted exactly by scanning the inverted lists of its members' whole
sets, and only the connected parts are reported, never all pairs. Blocks with many members are split into pairs of
chunks, so that no task holds more than two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.storage import partitions, row_key, stored
from laurel.llm.windows import BUCKETS_PER_PARTITION, SLICE, common_grams, gram_counts, list_length
from laurel.llm.words import RangeHashes, mix, ranges, return_memory, slices, space_words

SHINGLE = 5
SIMILARITY = (75, 100)
CHUNK = 4096  # members of a block that are compared at once
_SIZE_BITS = np.uint64(8)
_PAIR = np.dtype([("a", "<u8"), ("b", "<u8")])
_MEMBER = np.dtype([("set", "<u8"), ("block", "<u8"), ("times", "<u4"), ("kind", "<u4")])


def _least_overlap(total: int) -> int:
    """Shingles that two linked sets of together `total` shingles share at least."""
    part, whole = SIMILARITY
    return -(-part * total // (part + whole))


def _partners(size: int) -> range:
    """Sizes of the sets that one of this size can link with."""
    part, whole = SIMILARITY
    return range(-(-part * size // whole), whole * size // part + 1)


def _prefix(size: int) -> int:
    """How many of a set's first shingles enter lists: so many that a linked set shares at least a quarter of the
    smaller one's size of them (one at least)."""
    return size - _partners(size)[0] + max(1, size // 4)


@cache
def size_boundary(list_cost: int) -> int:
    """The largest size at which enumerating subsets is cheaper than scanning lists, each of which costs as much as
    `list_cost` subsets."""
    size = 1
    while sum(comb(size + 1, n) for n in _subset_sizes(size + 1, size + 1)) <= _prefix(size + 1) * list_cost:
        size += 1
    return size


def _subset_sizes(size: int, boundary: int) -> set[int]:
    return {_least_overlap(size + other) for other in _partners(size) if other <= boundary}


def _subset_keys(shingles: np.ndarray, boundary: int) -> list[int]:
    """Hashes of the subsets in which this small set can meet other small ones."""
    return [
        xxhash.xxh3_64_intdigest(shingles[list(chosen)].tobytes(), seed=count)
        for count in _subset_sizes(len(shingles), boundary)
        for chosen in combinations(range(len(shingles)), count)
    ]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text with fewer words has its whole word sequence as its only shingle, one without words has none.
    """
    words = space_words(texts, lower=True)
    hashes, counts = RangeHashes(words.data), np.diff(words.first)
    sizes = np.where(counts < SHINGLE, np.minimum(counts, 1), counts - SHINGLE + 1)
    owners = np.repeat(np.arange(len(counts)), sizes)
    begins = ranges(words.first[:-1], sizes)
    grams = hashes.of(words.starts[begins], words.ends[begins + np.minimum(counts, SHINGLE)[owners] - 1])
    order = np.lexsort((grams, owners))
    grams = grams[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1]))[: len(grams)]
    return grams[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def _classes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for the empty one."""
    return np.array([xxhash.xxh3_64_intdigest(grams[a:b]) if b > a else 0 for a, b in zip(first[:-1], first[1:])], np.uint64)


def _size_classes(sizes: np.ndarray) -> np.ndarray:
    """Classes of sizes such that linked sets are in the same or in neighbouring ones."""
    part, whole = SIMILARITY
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(whole / part) + 1e-9).astype(np.uint64)


def _packed_rows(buckets: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    """The pairs as one row per bucket."""
    order = np.argsort(buckets, kind="stable")
    buckets, pairs = buckets[order], np.ascontiguousarray(pairs[order])
    new = np.flatnonzero(np.diff(buckets, prepend=-1))
    bounds = (np.append(new, len(buckets)) * pairs.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(bounds), pa.py_buffer(pairs.view(np.uint8))])
    return pa.RecordBatch.from_arrays([pa.array(buckets[new].astype(np.int32)), packed], names=["bucket", "pairs"])


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = np.empty(len(first), _PAIR)
    pairs["a"], pairs["b"] = first, second
    return pairs


def _unpack(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("pairs").to_pylist()), _PAIR)


def _post(common: np.ndarray, buckets: int, boundary: int):
    """List entries (key, class) of each set, once for equal sets of a slice; frequent shingles come last. The last
    byte of a key holds the class of the set's size."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            grams, first = shingle_sets(batch.column("text"))
            classes = _classes(grams, first)
            _, chosen = np.unique(classes, return_index=True)
            chosen = chosen[classes[chosen] != 0]
            sizes = np.diff(first)[chosen]
            late = np.isin(grams >> np.uint64(32), common)
            # Small sets near the boundary also meet large ones.
            listed = chosen[sizes >= _partners(boundary + 1)[0]]
            taken = np.array([_prefix(n) for n in np.diff(first)[listed].tolist()], np.int64)
            places = ranges(first[listed], np.diff(first)[listed])
            owner = np.repeat(np.arange(len(listed)), np.diff(first)[listed])
            order = np.lexsort((late[places], owner))  # stable: within a set by hash
            starts = np.cumsum(np.diff(first)[listed]) - np.diff(first)[listed]
            entries = places[order[ranges(starts, taken)]]
            keys, owners = [grams[entries]], [np.repeat(classes[listed], taken)]
            for row in chosen[sizes <= boundary]:
                own = np.array(_subset_keys(grams[first[row] : first[row + 1]], boundary), np.uint64)
                keys.append(own)
                owners.append(np.full(len(own), classes[row]))
            kinds = [np.repeat(_size_classes(np.diff(first)[listed]), taken)]
            kinds += [np.repeat(_size_classes(np.diff(first)[[row]]), len(k)) for row, k in zip(chosen[sizes <= boundary], keys[1:])]
            keys = np.concatenate(keys) >> _SIZE_BITS
            pairs = _pairs((keys << _SIZE_BITS) | np.concatenate(kinds), np.concatenate(owners))
            if len(pairs):
                yield _packed_rows((mix(keys) % np.uint64(buckets)).astype(np.int64), pairs)

    return post


def _gather_around_pivots(buckets: int):
    """From list entries to (class, block): the sets of a list that can link by their sizes meet in the block of the
    first of them, the pivot."""

    def gather(table: pa.Table) -> pa.Table:
        return_memory()
        entries = np.unique(_unpack(table))
        # In the group of a size class are the sets of that class and of the one below it.
        below = entries.copy()
        below["a"] += np.uint64(1)
        entries = np.concatenate([entries, below])
        own = np.arange(len(entries)) < len(below)
        order = np.lexsort((entries["b"], entries["a"]))
        entries, own = entries[order], own[order]
        new = np.append(True, np.diff(entries["a"]) != 0)[: len(entries)]
        sizes = np.diff(np.append(np.flatnonzero(new), len(entries)))
        pivots = np.repeat(entries["b"][new], sizes)
        needed = np.repeat(np.add.reduceat(own.astype(np.int64), np.flatnonzero(new)) > 0, sizes) if len(sizes) else new
        blocks = mix(pivots + mix(entries["a"] & np.uint64(0xFF)))
        kinds = (entries["a"] & np.uint64(0xFF)) - (~own).astype(np.uint64)
        kept = (np.repeat(sizes, sizes) > 1) & needed
        members, at, times = np.unique(_pairs(entries["b"], blocks)[kept], return_index=True, return_counts=True)
        found = np.empty(len(members), _MEMBER)
        found["set"], found["block"], found["times"], found["kind"] = members["a"], members["b"], times, kinds[kept][at]
        rows = _packed_rows((mix(found["set"]) % np.uint64(buckets)).astype(np.int64), found)
        return pa.Table.from_batches([rows])

    return gather


def _choose_blocks(table: pa.Table) -> pa.Table:
    """The blocks that each set has to enter. Linked sets meet in many list entries, so each may leave out the blocks
    with the fewest of its entries as long as these are less than half of what every link has."""
    return_memory()
    found = np.frombuffer(b"".join(table.column("pairs").to_pylist()), _MEMBER)
    found = found[np.lexsort((found["block"], found["set"]))]
    new = np.flatnonzero(np.append(True, (np.diff(found["set"]) != 0) | (np.diff(found["block"]) != 0))) if len(found) else []
    times = np.add.reduceat(found["times"].astype(np.int64), new) if len(found) else np.zeros(0, np.int64)
    found = found[new] if len(found) else found
    order = np.lexsort((times, found["set"]))
    found, times = found[order], times[order]
    first = np.append(True, np.diff(found["set"]) != 0)[: len(found)]
    total = np.cumsum(times)
    total -= (total - times)[first][np.cumsum(first) - 1]
    part, whole = SIMILARITY
    least_size = np.floor((whole / part) ** found["kind"].astype(float) * (1 - 1e-9)) * part // whole
    found = found[2 * total >= least_size // 4]
    return pa.table({"class": found["set"].astype(np.int64), "pivot": found["block"].astype(np.int64)})


def _parts(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merges the labels of linked members, in place."""
    for a, b in zip(left.tolist(), right.tolist()):
        while labels[a] != a:
            a = labels[a]
        while labels[b] != b:
            b = labels[b]
        labels[max(a, b)] = min(a, b)


def linked_parts(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each set the first one in its connected part. Sets are compared by scanning the lists of their shingles."""
    sizes, count = np.diff(first), len(first) - 1
    labels = np.arange(count)
    if count < 2:
        return labels
    owners = np.repeat(np.arange(count), sizes)
    order = np.argsort(grams, kind="stable")
    new = np.flatnonzero(np.append(True, np.diff(grams[order]) != 0))
    lengths = np.diff(np.append(new, len(order)))
    lists = np.empty(len(grams), np.int64)
    lists[order] = np.repeat(np.arange(len(new)), lengths)
    members = owners[order]
    part, whole = SIMILARITY
    done = np.zeros(count, dtype=bool)
    # The sets with the longest lists are the most central: what they link needs no scan of its own, as any link
    # from a set outside is found by that set's scan.
    for row in np.argsort(-np.bincount(owners, lengths[lists], minlength=count) / np.maximum(sizes, 1), kind="stable").tolist():
        if done[row]:
            continue
        own = lists[first[row] : first[row + 1]]
        own = own[lengths[own] > 1]
        shared = np.bincount(members[ranges(new[own], lengths[own])], minlength=count)
        linked = np.flatnonzero(whole * shared >= part * (sizes + sizes[row] - shared))
        linked = linked[linked != row]
        _parts(labels, np.full(len(linked), row), linked)
        if not done.any():
            done[linked] = True
    while (labels[labels] != labels).any():
        labels = labels[labels]
    return labels


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links in the blocks of a bucket: each member with the first one of its connected part."""
    return_memory()
    table = table.combine_chunks().sort_by([("pivot", "ascending"), ("chunks", "ascending"), ("class", "ascending")])
    classes = table.column("class").to_numpy()
    block = np.stack([table.column("pivot").to_numpy(), table.column("chunks").to_numpy()])
    new = np.append(np.flatnonzero(np.append(True, (np.diff(block) != 0).any(axis=0))), len(classes))
    sets, left, right = table.column("shingles").combine_chunks(), [], []
    for a, b in zip(new[:-1].tolist(), new[1:].tolist()):
        if b - a > 1:
            own = sets.slice(a, b - a).to_pylist()
            first = np.cumsum([0, *(len(s) // 8 for s in own)])
            labels = linked_parts(np.frombuffer(b"".join(own), "<u8"), first)
            moved = np.flatnonzero(labels != np.arange(b - a))
            left.append(classes[a + moved])
            right.append(classes[a + labels[moved]])
    nothing = [np.zeros(0, np.int64)]
    return pa.table({"a": np.concatenate(left or nothing), "b": np.concatenate(right or nothing)})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in `links` (a, b); the root is the least node of the component.

    In each round all neighbours of a node move to the least of them, first the larger ones, then the smaller ones,
    until nothing moves. A node with many links is grouped by its sum and joined, never collected.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = stored(small.unionByName(smallest.select("a", F.col("m").alias("b"))).filter("a != b").distinct(), "links")
        # Done when every node has one link, and no root has a link of its own.
        if after.groupBy("a").count().filter("count > 1").isEmpty() and after.join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def _chunk(chunks: str = "chunks") -> Column:
    return F.pmod(F.xxhash64("class"), F.col(chunks))


def _meet_first_chunk() -> Column:
    """The parts of a block in which a set is first compared: those of the first chunk meet every chunk."""
    return F.when(_chunk() == 0, F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array(_chunk()))


def _meet_the_rest(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Where the sets of large blocks are compared once more: (class, pivot, chunks).

    Most sets of a large block are linked through its first chunk already. Sets outside the block's largest connected
    part, the rest, meet all others. So a large group of near copies is sent about once, however large it is.
    """
    found = members.join(roots, F.col("class") == F.col("node"), "left").select("class", "pivot", "chunks", F.coalesce("root", "class").alias("root"))
    found = stored(found, "large-blocks")
    parts = found.groupBy("pivot", "root").agg(F.count("*").alias("size"))
    largest = parts.groupBy("pivot").agg(
        F.max(F.struct("size", "root"))["root"].alias("largest"), F.ceil((F.sum("size") - F.max("size")) / CHUNK).alias("rests")
    )
    found = found.join(largest.filter("rests > 0"), "pivot")
    every = lambda chunks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(chunks) - 1))
    as_any = found.withColumn("rest", every("rests")).withColumn("chunk", _chunk())
    as_rest = found.filter("root != largest").withColumn("rest", _chunk("rests")).withColumn("chunk", every("chunks"))
    both = as_any.select("class", "pivot", "chunks", "rest", "chunk").unionByName(as_rest.select("class", "pivot", "chunks", "rest", "chunk"))
    return both.select("class", "pivot", (F.col("rest") * F.col("chunks") + F.col("chunk")).alias("chunks")).distinct()


def _rooted(documents: DataFrame) -> DataFrame:
    """doc_id, key (of its text), n_shingles and root, which linked texts share, of every row."""
    spark = documents.sparkSession
    buckets = partitions(spark) * BUCKETS_PER_PARTITION
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), "text")

    def places(column: pa.Array) -> np.ndarray:
        return shingle_sets(column)[0]

    counts = gram_counts(texts, places)
    # A list costs its own entry and those that scanning it meets.
    common, boundary = common_grams(counts), size_boundary(1 + round(list_length(counts)))
    entries = texts.select("text").mapInArrow(_post(common, buckets, boundary), "bucket int, pairs binary")
    # Few of the entries lead to a block, so they go to a quarter of the partitions, in rows of some size.
    around = entries.groupBy("bucket").applyInArrow(_gather_around_pivots(max(1, buckets // BUCKETS_PER_PARTITION // 4)), "bucket int, pairs binary")
    members = stored(around.groupBy("bucket").applyInArrow(_choose_blocks, "class long, pivot long"), "blocks")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            grams, first = shingle_sets(batch.column("text"))
            columns = [*map(batch.column, ("doc_id", "key")), pa.array(_classes(grams, first).astype(np.int64)), pa.array(np.diff(first))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "class", "n_shingles"])

    classes = stored(texts.mapInArrow(identify, "doc_id long, key long, class long, n_shingles long"), "shingle-sets")

    # Each class is represented by one row's text.
    chosen = classes.groupBy("class").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("key").alias("_key"))).alias("row"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            grams, first = shingle_sets(batch.column("text"))
            sets = pa.array([grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            lists = batch.column("blocks")
            rows = pa.array(np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False)))
            pivot, chunk = (lists.flatten().field(i) for i in (0, 1))
            mixed = mix(pivot.to_numpy(zero_copy_only=False).astype(np.uint64) + mix(chunk.to_numpy(zero_copy_only=False).astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((mixed % np.uint64(buckets)).astype(np.int32)), pivot, chunk, batch.column("class").take(rows), sets.take(rows)],
                names=["bucket", "pivot", "chunks", "class", "shingles"],
            )

    def compare(placed: DataFrame) -> DataFrame:
        """Links between the sets that are in the same part of a block: (class, pivot, chunks)."""
        blocks = placed.groupBy("class").agg(F.collect_list(F.struct("pivot", "chunks")).alias("blocks"))
        wanted = blocks.join(chosen, "class").select("class", "blocks", "row.*")
        found = texts.join(wanted, (F.coalesce("doc_id", F.lit(0)) == F.col("_id")) & (F.col("key") == F.col("_key")))
        sent = found.select("text", "class", "blocks").mapInArrow(send, "bucket int, pivot long, chunks long, class long, shingles binary")
        return stored(sent.groupBy("bucket").applyInArrow(_compare_blocks, "a long, b long"), "near-copy-links")

    size = F.count("*")
    blocks = stored(members.groupBy("pivot").agg(F.ceil(size / CHUNK).alias("chunks"), size.alias("size")).filter("size > 1"), "block-sizes")
    placed = members.join(blocks, "pivot")
    links = compare(placed.select("class", "pivot", F.explode(_meet_first_chunk()).alias("chunks")))
    roots = connected_components(links)
    wide = blocks.filter("chunks > 1")
    if not wide.isEmpty():
        rest = _meet_the_rest(members.join(wide, "pivot"), roots)
        roots = connected_components(compare(rest).unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    return classes.join(roots, classes["class"] == roots.node, "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("root", "class").alias("root")
    )


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row: the smallest doc_id among the texts that it is linked with,
    directly or through others, itself included.

    Texts that are null or have no words link with nothing. A null doc_id is never the smallest unless all are null.
    Rows that share a doc_id but not their text are grouped by their texts.
    """
    rooted = _rooted(documents)
    smallest = rooted.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, with its own columns. Rows that repeat it
    go as well; texts without words all stay."""
    rooted = _rooted(documents)
    row = F.struct(F.col("doc_id").isNull().alias("_null"), F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("key").alias("_key"))
    grouped = rooted.filter("n_shingles > 0").groupBy("root").agg(F.min(row).alias("row"), F.lit(True).alias("_words"))
    wordless = rooted.filter("n_shingles = 0").select(row.alias("row"), F.lit(False).alias("_words")).distinct()
    chosen = grouped.select("row.*", "_words").unionByName(wordless.select("row.*", "_words"))
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(0)) == F.col("_id")) & F.col("doc_id").isNull().eqNullSafe(F.col("_null"))
    found = documents.select(F.struct("*").alias("_row"), "doc_id", row_key().alias("_own")).join(chosen, same & (F.col("_own") == F.col("_key")))
    first = F.row_number().over(Window.partitionBy("_id", "_key", "_null").orderBy("_id"))
    return found.withColumn("_place", first).filter("_place = 1 or not _words").select("_row.*")
