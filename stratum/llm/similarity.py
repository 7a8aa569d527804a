"""Exact Jaccard join of documents on word shingles, with signature trees.

1. *Signatures.* Two sets that are alike enough differ in a bounded number of shingles. Shingles are dealt by
   hash over more parts than that, so several parts must be equal in both sets. The hash of each part is a key,
   and documents that link share several keys. One shared key may come from a passage that many documents have, so
   the keys that two documents share are counted where they meet at one of them.
2. *Groups.* Documents that share enough keys, directly or through others, form a group; all links lie within groups.
3. *Signature trees.* In each group, the nodes of a tree hold the OR of their documents' shingle bitmaps and the
   range of set sizes. The tree is matched with itself from the root; a pair of nodes whose largest possible overlap
   is too small, or whose documents are already connected, is left out. What remains is compared exactly.

A group of any size is cut into blocks that a task can hold. Blocks share some documents, which usually connects
them all. Only documents that are still apart are then compared across blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.components import connected_components, labelled, stars
from stratum.llm.texts import documents, mix, portions, shingle_hashes

#: Parts beyond the bound on differing ones, in sets large enough to contain a passage that many documents share.
_COMMON = 3
_LARGE = 10  # differing shingles from which a set counts as large
#: Keys of a large set that has more parts than this, and the differing shingles for each of its parts then.
_ENOUGH, _DIFFERING = 87, 1.5
#: Keys at which a pair of near copies is connected. One would do, but two different keys may have the same mark.
_MEETINGS = 3
#: Even keys at which leaders meet first.
_FIRST = 8


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Upper bounds of classes of set sizes; parts in each class; and how many keys its sets have.

    Sets with more keys than parts are dealt anew for the rest.

    A class spans at least the ratio of sizes that linked sets may have, so a set's larger partner lies
    in its own class or the next. One equal part of two linked sets could happen to be empty in both, and all
    others differ. In small sets that is not rare enough, so these are dealt up to four times. Large sets need not show
    all their parts, however long they are: each part of two linked sets is equal with a chance of ``exp(-_DIFFERING)``
    at least, so ``_ENOUGH`` of them hold more than ``_COMMON`` equal ones. In both cases the chance to miss a pair at the
    very limit stays below one in a million, and is far smaller for others."""
    uppers, parts, keys = [], [], []
    while not uppers or uppers[-1] < largest:
        low = uppers[-1] + 1 if uppers else 1
        uppers.append(max(low * 100 // percent, low * 7 // 5))
        differing = 2 * uppers[-1] * (100 - percent) // (100 + percent)
        parts.append(differing + 1 + (_COMMON if differing >= _LARGE else 0))
        keys.append(parts[-1] * (1 if not differing or differing >= 2 * _LARGE else 2 if differing >= _LARGE else 4))
        if keys[-1] > _ENOUGH and differing >= 2 * _LARGE:
            parts[-1], keys[-1] = int(differing / _DIFFERING) + 1, _ENOUGH
    return np.array(uppers), np.array(parts), np.array(keys)


def part_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every set, and for each key the index of its set.

    Sets that link share an odd key, or more than ``_COMMON`` even ones."""
    sizes = np.array([len(s) for s in sets])
    uppers, parts, totals = size_classes(percent, 2 * int(sizes.max(initial=1)) + 2)
    own = np.searchsorted(uppers, sizes)
    reaches = (sizes * 100 // percent > uppers[own]) & (sizes > 0)
    which = np.concatenate([np.flatnonzero(sizes > 0), np.flatnonzero(reaches)])
    classes = np.concatenate([own[sizes > 0], own[reaches] + 1])
    found = []
    for deal in range(4):
        more = totals[classes] > deal * parts[classes]
        which, classes = which[more], classes[more]
        if not len(which):
            break
        counts, lengths = np.minimum(parts[classes], totals[classes] - deal * parts[classes]), sizes[which]
        firsts = np.concatenate([[0], np.cumsum(counts)])
        tokens = np.concatenate([sets[i] for i in which])
        tokens = mix(tokens + np.uint64(deal)) if deal else tokens
        slots = (tokens % np.repeat(parts[classes], lengths).astype(np.uint64)).astype(np.int64)
        shown = slots < np.repeat(counts, lengths)
        tokens, slots = tokens[shown], (slots + np.repeat(firsts[:-1], lengths))[shown]
        sums = np.zeros(firsts[-1], np.uint64)
        np.add.at(sums, slots, mix(tokens))
        filled = np.bincount(slots, minlength=firsts[-1]) > 0
        part = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
        keys = mix(mix(sums) + (part * 4096 + np.repeat(classes * 4 + deal, counts)).astype(np.uint64))
        small = np.repeat(parts[classes] < 1 + _LARGE, counts)
        found.append((((keys & ~np.uint64(1)) | small)[filled], np.repeat(which, counts)[filled]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), which)


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets link."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def combined(keys: np.ndarray, which: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewer pairs of key and set that connect the same sets, and for each set the one that leads it.

    A set follows an earlier one that it links with. It leaves to that one all keys they share, and an odd key of its own
    ties them. So a large group of copies leaves few rows for each key. Sets that follow each other have one leader;
    together its sets have at least the keys that each of them had."""
    n = len(sets)
    distinct, numbers = np.unique(keys, return_inverse=True)
    rows = np.unique(numbers * n + which)  # by key, then by set
    numbers, which = rows // n, rows % n
    first = np.concatenate([[True], numbers[1:] != numbers[:-1]])
    hubs = which[first][np.cumsum(first) - 1]
    pairs, shared = np.unique(hubs * n + which, return_counts=True)
    follows = np.arange(n)
    for at in np.argsort(shared, kind="stable")[::-1].tolist():
        hub, other = divmod(int(pairs[at]), n)
        if hub != other and follows[other] == other and alike(sets[hub], sets[other], percent):
            follows[other] = hub
    leads = follows
    while (leads[leads] != leads).any():  # an earlier set leads each, so this ends
        leads = leads[leads]
    other = np.flatnonzero(follows != np.arange(n))
    left = (follows[which] != which) & np.isin(numbers * n + follows[which], rows)
    ties = mix((follows[other] * n + other).astype(np.uint64) + np.uint64(int(keys[0]) | 1)) | np.uint64(1)
    return np.concatenate([distinct[numbers[~left]], ties, ties]), np.concatenate([which[~left], follows[other], other]), leads


class Links:
    """Which of a few documents are connected (union-find)."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.up[j] = i


def link_sets(sets: list[np.ndarray], percent: int, links: Links, leaf: int = 16, fan: int = 4) -> Links:
    """Connect all sets that link, by matching their signature tree with itself."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0]) if len(sets[i]) else 0))
    order = [i for i in order if len(sets[i])]
    if len(order) < 2:
        return links
    sizes = np.array([len(sets[i]) for i in order])
    distinct, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    tokens = np.split(tokens, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(distinct), bool)

    def compare(left: range, right: range) -> None:
        for a in left:
            others = [b for b in right if b > a and sizes[a] * 100 >= percent * sizes[b] and links.root(order[a]) != links.root(order[b])]
            if others:
                marked[tokens[a]] = True
                for b in others:
                    shared = np.count_nonzero(marked[tokens[b]])
                    if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
                        links.join(order[a], order[b])
                marked[tokens[a]] = False

    if len(order) <= leaf:
        compare(range(len(order)), range(len(order)))
        return links

    # Leaves first: bitmap, smallest and largest size, and the most shingles that a set loses to shared bits.
    width = min(1 << 16, 1 << int(8 * np.median(sizes)).bit_length())
    bits = np.zeros((len(order), width // 8), np.uint8)
    for i, own in enumerate(tokens):
        row = np.zeros(width, bool)
        row[distinct[own] % np.uint64(width)] = True
        bits[i] = np.packbits(row)
    lost = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)
    levels, step = [], leaf
    ors, low, high, most = bits, sizes, sizes, lost
    while True:
        cuts = np.arange(0, len(low), step)
        ors, low, high, most = (np.bitwise_or.reduceat(ors, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(most, cuts))
        levels.append((ors, low, high, most))
        if len(low) == 1:
            break
        step = fan
    waiting = [(len(levels) - 1, 0, 0)]
    while waiting:
        level, p, q = waiting.pop()
        ors, low, high, most = levels[level]
        if high[p] * 100 < percent * low[q]:
            continue
        overlap = min(int(np.bitwise_count(ors[p] & ors[q]).sum(dtype=np.int64)) + min(most[p], most[q]), high[p], high[q])
        if overlap * (100 + percent) < percent * (low[p] + low[q]):
            continue
        if level == 0:
            left, right = (range(x * leaf, min((x + 1) * leaf, len(order))) for x in (p, q))
            if len({links.root(order[i]) for r in (left, right) for i in r}) > 1:
                compare(left, right)
            continue
        below = len(levels[level - 1][1])
        for a in range(p * fan, min((p + 1) * fan, below)):
            waiting += [(level - 1, a, b) for b in range(max(a, q * fan), min((q + 1) * fan, below))]
    return links


def _shared_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``key`` and ``node`` for all documents (see ``part_keys``), and the node that leads each (see ``combined``)."""

    def run(batches):
        for batch in portions(batches):
            sets = shingle_hashes(batch.column("text"), words)
            keys, which = part_keys(sets, percent)
            if len(keys):
                keys, which, leads = combined(keys, which, sets, percent)
                ids = batch.column("doc_id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(ids[which]), pa.array(ids[leads[which]])], ["key", "node", "lead"])

    return docs.mapInArrow(run, "key long, node long, lead long")


def _maybe_linked(keys: DataFrame, many: int = 16_384) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all documents that may link: each with its leader, and leaders with each other.

    Leaders first meet at ``_FIRST`` of their keys. That connects most near copies, which share most keys. Only keys
    that leaders of different components share are then left to meet at."""
    same = Window.partitionBy("key")
    rows = keys.select("key", "node", "lead", F.count("*").over(same).alias("n"),
                       (F.min("lead").over(same) < F.max("lead").over(same)).alias("apart")).where("apart OR node <> lead")
    held = rows.groupBy("lead").agg(F.sort_array(F.collect_set(F.when(F.col("apart"), F.struct("n", "key"))))["key"].alias("keys"),
                                    F.collect_set(F.when(F.col("node") != F.col("lead"), F.col("node"))).alias("followers")).checkpoint()
    first = _tied(_meetings(held.select("lead", F.sort_array("keys").alias("keys")), _FIRST), many)
    near = connected_components(first.unionByName(held.select(F.explode("followers").alias("a"), F.col("lead").alias("b")))).checkpoint()
    rest = _tied(_meetings(_still_apart(held, near)), many)
    return rest.unionByName(near.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b")))


def _still_apart(held: DataFrame, near: DataFrame) -> DataFrame:
    """``held`` with only the ``keys`` that leaders of different components share, in the same order."""
    same = Window.partitionBy("key")
    named = held.select("lead", "keys").join(near.withColumnRenamed("node", "lead"), "lead", "left")
    shared = named.select("lead", F.coalesce("component", "lead").alias("component"), F.posexplode("keys").alias("at", "key"))
    apart = shared.select("lead", "at", "key", (F.min("component").over(same) < F.max("component").over(same)).alias("apart")).where("apart")
    return apart.groupBy("lead").agg(F.sort_array(F.collect_list(F.struct("at", "key")))["key"].alias("keys"))


def _meetings(held: DataFrame, most: int | None = None) -> DataFrame:
    """The keys at which each ``lead`` meets others, ``most`` of its even ones, and there the marks of all its even keys.

    Documents that link have leaders that share an odd key or more than ``_COMMON`` even ones, as a leader counts the keys of
    all that follow it. So it can leave out its last ``_COMMON`` even keys, and still meets each such leader at an earlier
    one, if all leaders have their ``keys`` in one order. There, the keys they share are counted (see ``_tied``)."""
    held = held.select("lead", F.filter("keys", lambda x: x.bitwiseAND(F.lit(1)) == 1).alias("odd"),
                       F.filter("keys", lambda x: x.bitwiseAND(F.lit(1)) == 0).alias("even"))
    length = F.greatest(F.size("even") - _COMMON, F.lit(0))
    # Two bytes of each key are enough for counting: keys that look equal by chance cost a comparison and lose nothing.
    marks = F.transform("even", lambda x: (F.pmod(F.shiftright(x, 1), F.lit(1 << 16)) - (1 << 15)).cast("short"))
    held = held.select("lead", "odd", F.slice("even", F.lit(1), length if most is None else F.least(length, F.lit(most))).alias("met"),
                       marks.alias("marks"))  # before rows multiply
    return held.select("lead", F.explode("met").alias("key"), "marks").unionByName(
        held.select("lead", F.explode("odd").alias("key"), F.lit(None).cast("array<short>").alias("marks")))


def whole_groups(batches, column: str):
    """The same rows in tables that do not cut groups of equal values. Rows are in order of ``column``."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        values = held.column(column).to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        if len(cuts):
            yield held.slice(0, cuts[-1])
            held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held


def sharing(hubs: np.ndarray, sizes: np.ndarray, marks: np.ndarray, own_marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows with the same hub that share more than ``_COMMON`` marks.

    ``hubs`` is the first row of each row's group, ``sizes`` how many of the ``marks`` each row has, and ``own_marks`` the mark
    of the key at which it is. The groups' rows take turns: each is compared with those behind it, all groups at once, until a
    group is connected or has no more rows.

    Near copies meet at many keys. All list their keys in one order, so a pair that shares ``_MEETINGS`` marks before this one
    was connected at an earlier key and is left out. That keeps the pairs in proportion to the documents."""
    rows = np.arange(len(hubs))
    label, own = rows.copy(), np.repeat(rows, sizes)
    codes = np.unique((hubs[own] << 16) + marks, return_inverse=True)[1]
    reached = np.concatenate([[0], np.cumsum(marks == own_marks[own])])
    before = reached[1:] == np.repeat(reached[np.cumsum(sizes) - sizes], sizes)
    turn, found = 0, [(rows[:0], rows[:0])]
    while len(own):
        pivots = hubs + turn
        marked = np.zeros(len(codes) and codes.max() + 1, bool)
        marked[codes[own == pivots[own]]] = True
        equal = marked[codes]
        shared = np.bincount(own[equal], minlength=len(rows))
        near = np.flatnonzero((shared > _COMMON) & (rows > pivots))
        near = near[label[near] != label[pivots[near]]]
        first = near[np.bincount(own[equal & before], minlength=len(rows))[near] < _MEETINGS]
        found.append((first, pivots[first]))
        target = rows.copy()
        target[label[near]] = label[pivots[near]]
        label = target[label]
        turn += 1
        unlike = np.zeros(len(rows), bool)
        unlike[hubs[label != label[hubs]]] = True
        left = unlike[hubs[own]] & (own >= hubs[own] + turn)
        own, codes, before = own[left], codes[left], before[left]
    return tuple(np.concatenate(x) for x in zip(*found))


def _tied(met: DataFrame, many: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all leaders that meet at a ``key`` and share more than ``_COMMON`` marks.

    An odd key connects all leaders that meet there. So does one where more than ``many`` meet, which costs later
    comparisons but no link."""

    def run(batches):
        for table in whole_groups(batches, "key"):
            keys, leads = table.column("key").to_numpy(), table.column("lead").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            hubs = np.repeat(starts, sizes)
            counted = np.repeat((keys[starts] & 1 == 0) & (sizes <= many), sizes)
            loose = np.flatnonzero(~counted)
            found = [(loose, hubs[loose])]
            own_marks = (keys >> 1) % (1 << 16) - (1 << 15)  # as in ``_meetings``
            marks = pc.list_value_length(table.column("marks")).fill_null(0).to_numpy()
            held = np.concatenate([[0], np.cumsum(marks)])
            begin = 0
            while begin < len(keys):  # whole groups with about 250,000 marks
                stop = np.searchsorted(held, held[begin] + (1 << 18))
                stop = int(np.append(starts, len(keys))[np.searchsorted(starts, min(max(stop, begin + 1), len(keys)))])
                part = slice(begin, stop)
                values = pc.list_flatten(table.column("marks").slice(begin, stop - begin)).to_numpy().astype(np.int64)
                shown = np.repeat(counted[part], marks[part])
                pairs = sharing(hubs[part] - begin, np.where(counted[part], marks[part], 0), values[shown], own_marks[part])
                found.append([x + begin for x in pairs])
                begin = stop
            a, b = (leads[np.concatenate(x)] for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(a, b)], ["a", "b"])

    return met.repartition("key").sortWithinPartitions("key", "lead").mapInArrow(run, "a long, b long")


def _linked_in_blocks(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) from the documents of each ``block`` to the smallest that each is connected to there; equal
    ``label`` means connected already."""

    def links_of(block: pa.Table):
        nodes, labels = block.column("node").to_numpy(), block.column("label").to_numpy()
        links, seen = Links(len(nodes)), {}
        for i, (node, label) in enumerate(zip(nodes.tolist(), labels.tolist())):
            links.join(i, seen.setdefault(("node", node), i))
            links.join(i, seen.setdefault(("label", label), i))
        link_sets(shingle_hashes(block.column("text").combine_chunks(), words), percent, links)
        once = np.flatnonzero(np.diff(nodes, prepend=nodes[0] - 1))  # rows are in order of their nodes
        return nodes[once], nodes[[links.root(i) for i in once.tolist()]]

    def run(batches):
        for table in whole_groups(batches, "block"):
            blocks = table.column("block").to_numpy()
            cuts = [0, *np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(blocks)]
            a, b = (np.concatenate(x) for x in zip(*(links_of(table.slice(i, j - i)) for i, j in zip(cuts[:-1], cuts[1:]))))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    placed = rows.select("block", "node", "label", "text").repartition("block").sortWithinPartitions("block", "node")
    return placed.mapInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, block: int = 2048, common: int = 128) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document that links with another one.

    Two documents link when their sets of shingles of ``words`` words have a Jaccard similarity of ``percent``
    hundredths or more. ``component_id`` is the smallest id reachable by links. Rows with equal ids are one
    document; rows without an id, and texts without words, link with nothing."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    maybe = connected_components(_maybe_linked(_shared_keys(docs, words, percent))).checkpoint()
    sizes = maybe.groupBy("component").agg(F.count("*").alias("n"))
    members = maybe.join(sizes, "component").withColumn("blocks", F.ceil(F.col("n") / block))
    small, large = members.where("blocks = 1"), members.where("blocks > 1")
    # A group that fits one block needs no more than its links there.
    rows = _with_texts(small.select("node", F.col("component").alias("block"), F.col("node").alias("label")), docs)
    labels = labelled(_linked_in_blocks(rows, words, percent).checkpoint())
    if large.limit(1).count():
        labels = labels.unionByName(_across_blocks(large, docs, words, percent, block, common))
    return labels.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def _across_blocks(large: DataFrame, docs: DataFrame, words: int, percent: int, block: int, common: int) -> DataFrame:
    """``node`` and ``component`` of the linked documents of groups that need several blocks.

    Documents go to the blocks of their group by hash; about ``common`` of them, by another hash, lie in every block."""
    members = large.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    shared = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n")) < common
    placed = members.withColumn("at", F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))))
    first = placed.select("node", F.xxhash64("component", "at").alias("block"), F.col("node").alias("label"))
    found = _linked_in_blocks(_with_texts(first, docs), words, percent).checkpoint()
    more = _apart(members, connected_components(found), docs, words, percent, block)
    return connected_components(found.unionByName(more))


def _with_texts(rows: DataFrame, docs: DataFrame, slots: int = 1 << 20) -> DataFrame:
    """``rows`` with the ``text`` of each ``node``.

    Most documents are in no row. Those whose id falls into none of the ``slots`` that the rows use are left out before
    the join, so their texts are not shuffled. At most ``slots`` numbers are broadcast."""
    slot = F.pmod(F.xxhash64("node"), F.lit(slots)).alias("slot")
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    used = F.broadcast(rows.select(slot).distinct())
    return texts.withColumn("slot", slot).join(used, "slot", "left_semi").drop("slot").join(rows, "node")


def _apart(members: DataFrame, labels: DataFrame, docs: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Links across the blocks of large groups, between documents that are not connected yet.

    All documents outside a group's largest component are compared with every document of the group."""
    labelled = members.join(labels, "node", "left").select(
        "node", members["component"].alias("group"), "blocks", "own", F.coalesce(labels["component"], F.col("node")).alias("label")).checkpoint()
    largest = labelled.groupBy("group", "label").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), (F.sum("n") - F.max("n")).alias("rest"))
    known = labelled.join(largest.where("rest > 0"), "group").withColumn("parts", F.ceil(F.col("rest") / block))
    zero = F.lit(0).cast("long")
    rest = known.where("label <> main").withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), F.col("parts")))
    every = known.withColumn("part", F.explode(F.sequence(zero, F.col("parts") - 1))).withColumn("at", F.col("own"))
    rest = rest.withColumn("at", F.explode(F.sequence(zero, F.col("blocks") - 1)))
    pairs = every.select("group", "part", "at", "node", "label").unionByName(rest.select("group", "part", "at", "node", "label")).distinct()
    rows = _with_texts(pairs.select("node", F.xxhash64("group", "part", "at").alias("block"), "label"), docs)
    return _linked_in_blocks(rows, words, percent).checkpoint()


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and the number of distinct shingles of each row's text."""

    def run(batches):
        for batch in portions(batches):
            sizes = pa.array([len(s) for s in shingle_hashes(batch.column("text"), words)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes], ["doc_id", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of four-word shingles and its component at a similarity of 0.85."""
    docs = documents(spark, sf_dir, "doc_id", "text")
    groups = similar_groups(docs, words=4, percent=85)
    return shingle_counts(docs, 4).join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id stays. Rows that
    repeat both id and text stay once."""
    later = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
