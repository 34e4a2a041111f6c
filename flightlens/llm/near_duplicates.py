"""Groups of near-duplicate texts, found with an LSH forest and confirmed on whole shingle sets.

Texts with equal sets are one class from the start, so thousands of copies cost as much as one. Each
class has a minhash signature, from which every tree reads values at a place of its own. Sorting a tree puts
similar texts next to each other, and the longer the prefix two neighbours share, the more alike they are.
Neighbours are therefore compared as deep as their region is crowded, without a bucket size to choose, and
the number of candidates grows with the number of texts, never with the square of a group.

Linked texts form groups, and then the search is repeated with other trees for neighbours in different
groups, until a round links hardly any more. Texts that have met all texts of their regions, none of them alike
and in another group, take no part in later rounds. A crowded region can hold a text that resembles only the group's centre and
none of its neighbours in any tree. So a text is also compared with the most linked partner of each
neighbour. With every text that joins, its own neighbours come within reach of the centre, and a group of any
size comes together in a few rounds.

These rounds only save work, for texts of one group need no comparison any more. At the end every two texts that
agree in a band of the signature and are still in different groups are compared, however many they are. Few of
them need their whole sets for that: a bitmap of each set tells how many shingles two texts differ in at least, and
rules out most texts that are just too different. Two texts that are 80 % alike miss each other in all bands with a
chance of three in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.membership import split_by_ids
from flightlens.llm.shingles import minhashes, set_digest, shingle_sets, similarity_reached
from flightlens.llm.storage import stored
from flightlens.llm.word_hashes import text_blocks
from flightlens.llm.worker_memory import gives_back_memory

#: Trees per round, minhash values per text, values that a tree sorts by, and how many of them neighbours share at least.
TREES, VALUES, DEPTH, LEAST_DEPTH = 24, 192, 12, 4
#: How far apart two texts may stand in a sorted tree, and the partners tried per text and round, those that met most often.
REACH, CLOSEST = 4, 3
#: The rounds end when one finds less than this part (one in so many) of the links of the round before.
FEW = 50
#: Texts of a band that one task compares with all others of the band.
PART = 4096
#: How far the similarity of two sketches (one bit per minhash value) may lie below that asked for, about five standard deviations.
MARGIN = 0.22
#: Words of 64 bits in the bitmap of a set; with one bit to a few shingles or more, it tells most unlike texts apart.
BITMAP = 16
#: Texts, or pairs of texts, that a Python worker gets at a time.
BATCH = 1000


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Which bits an odd number of shingles fall on; two sets differ in at least as many shingles as their bitmaps in bits."""
    odd = np.bincount((shingles % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id``, ``n_shingles``, the set's ``digest``, its ``signature``, the ``sketch`` of that and the set's ``bitmap`` (null for an empty set)."""

    @gives_back_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                sets = shingle_sets(block.column("text"), words)
                full = [s for s in sets if len(s)]
                hashes = minhashes(full, VALUES) if full else np.zeros((0, VALUES), np.uint16)
                rows, sketches = iter(hashes), iter(np.packbits(hashes & np.uint16(1), axis=1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id"),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(sketches) if len(s) else None for s in sets], pa.list_(pa.int64())),
                        pa.array([_bitmap(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "digest", "signature", "sketch", "bitmap"],
                )

    texts = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text"))
    return texts.mapInArrow(sign, "id long, n_shingles long, digest binary, signature binary, sketch array<long>, bitmap array<long>")


def _classes(signed: DataFrame) -> DataFrame:
    """One row per set of shingles, with the smallest id. Only texts that may have a copy are shuffled with their signatures."""
    repeated = signed.groupBy("digest").count().where("count > 1").select("digest")
    copied, single = split_by_ids(signed, "digest", repeated)
    values = [name for name in signed.columns if name not in ("digest", "id")]
    first = copied.groupBy("digest").agg(F.min("id").alias("id"), *[F.first(name).alias(name) for name in values])
    return first.unionByName(single)


def _most_apart(percent: int) -> int:
    """How many bits the sketches of two similar texts may differ in; those of unlike values differ half the time."""
    return int((1 - percent / 100 + MARGIN) / 2 * VALUES)


def _neighbours(most_apart: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds texts in different groups that stand close in a sorted tree, share a long enough prefix and look similar enough.

    A text whose region reaches beyond its neighbours comes out paired with itself.
    """
    names = ["tree", "id", "group", "hub"]

    @gives_back_memory
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sketches, rows = np.zeros((0, DEPTH), np.uint16), np.zeros((0, VALUES // 64), np.int64), np.zeros((4, 0), np.int64)
        for batch in batches:
            old = len(keys)
            keys = np.concatenate((keys, np.frombuffer(b"".join(batch.column("branch").to_pylist()), np.uint16).reshape(-1, DEPTH)))
            sketches = np.concatenate((sketches, batch.column("sketch").flatten().to_numpy().reshape(-1, VALUES // 64)))
            rows = np.concatenate((rows, [batch.column(name).to_numpy() for name in names]), axis=1)
            pairs = []
            for step in range(1, min(REACH, len(keys) - 1) + 1):
                start = max(0, old - step)  # pairs with at least one new row
                a, b = slice(start, len(keys) - step), slice(start + step, len(keys))
                region = (keys[a, :LEAST_DEPTH] == keys[b, :LEAST_DEPTH]).all(axis=1) & (rows[0, a] == rows[0, b])
                if step == REACH:
                    crowded = np.concatenate((rows[1:, a][:, region], rows[1:, b][:, region]), axis=1)
                    pairs.append(np.concatenate((crowded, crowded)))
                close = region & (rows[2, a] != rows[2, b])
                close &= np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1) <= most_apart
                first, second = rows[1:, a][:, close], rows[1:, b][:, close]
                pairs.append(np.where(first[0] < second[0], np.concatenate((first, second)), np.concatenate((second, first))))
            if pairs:
                columns = np.concatenate(pairs, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["a", "group_a", "hub_a", "b", "group_b", "hub_b"])
            keys, sketches, rows = keys[-REACH:], sketches[-REACH:], rows[:, -REACH:]

    return find


def _shared_bands(classes: DataFrame) -> DataFrame:
    """``band`` and ``id`` of the texts that agree with another one in all values of a band."""
    width = 2 * LEAST_DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    bands = classes.select("id", "signature", tree.alias("tree"))
    start = (F.col("tree") * (2 * VALUES // TREES) + 1).cast("int")
    bands = bands.select(F.xxhash64("tree", F.substring("signature", start, F.lit(width))).alias("band"), "id")
    return bands.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1").select("band", "id")


def _bits_apart(name: str, words: int) -> Column:
    """In how many bits the columns ``name_a`` and ``name_b`` differ."""
    return sum(F.bit_count(F.get(f"{name}_a", F.lit(i)).bitwiseXOR(F.get(f"{name}_b", F.lit(i)))) for i in range(words))


def _still_apart(bands: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a < b`` of texts that share a band, are in different groups and may be similar enough by their bitmaps.

    In every band the texts outside its largest group meet all others. A band with many texts is split
    into parts, and each of those texts meets every part in a row of its own.
    """
    sizes = texts.groupBy("group").agg(F.count("*").alias("size"))
    members = stored(bands.join(texts.select("id", "group").join(sizes, "group"), "id"), "members")
    mixed = members.groupBy("band").agg(
        F.min("group").alias("least"), F.max("group").alias("most"),
        F.max(F.struct("size", "group"))["group"].alias("largest"), F.ceil(F.count("*") / PART).alias("parts"),
    )
    members = members.join(mixed.where("least <> most").select("band", "largest", "parts"), "band")
    members = stored(members.join(texts.select("id", "n_shingles", "sketch", "bitmap"), "id"), "members")
    side = lambda name: [F.col(column).alias(f"{column}_{name}") for column in ("id", "group", "n_shingles", "sketch", "bitmap")]
    outside = members.where("group <> largest").select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), *side("a"))
    others = members.select("band", F.pmod(F.xxhash64("id"), "parts").alias("part"), *side("b"))
    # Sets of m and n shingles are similar enough if they differ in at most (m + n) * (100 - percent) / (100 + percent).
    most = (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)
    alike = (_bits_apart("sketch", VALUES // 64) <= _most_apart(percent)) & (_bits_apart("bitmap", BITMAP) * (100 + percent) <= most)
    pairs = outside.join(others, ["band", "part"]).where((F.col("group_a") != F.col("group_b")) & alike)
    return pairs.select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"),
        F.least("group_a", "group_b").alias("group_a"), F.greatest("group_a", "group_b").alias("group_b"),
    ).distinct()


def _candidates(texts: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` of texts in different groups, with the number of times they met in this round's forest.

    Texts of crowded regions, which may not have met all their like, are listed as pairs ``a = b``.

    Trees are range-partitioned by their sort order, so a crowded region is spread over tasks. Two
    neighbours on either side of a partition's edge are not seen in that tree but in others.
    """
    start = F.expr(f"(tree * {VALUES // TREES} + {3 * turn}) % {VALUES}")  # each round reads from other places
    around = F.concat("signature", F.substring("signature", 1, 2 * DEPTH))
    branches = texts.select("id", "group", "hub", "sketch", around.alias("around"), F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    branches = branches.select("tree", F.substring("around", 2 * start + 1, F.lit(2 * DEPTH)).alias("branch"), "id", "group", "hub", "sketch")
    order = ["tree", "branch", "id"]
    schema = "a long, group_a long, hub_a long, b long, group_b long, hub_b long"
    pairs = branches.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(_most_apart(percent)), schema)
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("met"))


def _to_compare(candidates: DataFrame) -> DataFrame:
    """The pairs of a round: each text with its closest neighbours, and with the hubs of all of them."""
    candidates = candidates.where("a <> b")
    own = candidates.select("*", F.explode(F.array("a", "b")).alias("own"))
    closest = Window.partitionBy("own").orderBy(F.desc("met"), "a", "b")
    near = own.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= CLOSEST).select("a", "b", "group_a", "group_b")
    by_hub = [
        candidates.where(known).select(F.col(a).alias("a"), F.col(b).alias("b"), "group_a", "group_b")
        for a, b, known in (("hub_a", "b", "hub_a <> a"), ("a", "hub_b", "hub_b <> b"), ("hub_a", "hub_b", "hub_a <> a AND hub_b <> b"))
    ]
    pairs = reduce(DataFrame.unionAll, by_hub, near)
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        F.least("group_a", "group_b").alias("group_a"), F.greatest("group_a", "group_b").alias("group_b"),
    ).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""

    def sets(block: pa.RecordBatch, name: str) -> Iterator[np.ndarray]:
        texts = block.column(name).dictionary_encode()  # one text is in many pairs
        return map(shingle_sets(texts.dictionary, words).__getitem__, texts.indices.to_pylist())

    @gives_back_memory
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text_a"):
                near = pa.array([similarity_reached(a, b, percent) for a, b in zip(sets(block, "text_a"), sets(block, "text_b"))], pa.bool_())
                yield block.select(pairs_columns).filter(near)

    pairs_columns = pairs.columns
    texts, _ = split_by_ids(texts, "id", pairs.select("a").distinct().unionAll(pairs.select("b").distinct()))
    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select(*pairs_columns, "text_a", "text_b").mapInArrow(confirm, pairs.schema)


def _hubs(links: DataFrame) -> DataFrame:
    """Per linked text (``node``) its most linked partner, or itself if that has more links."""
    ends = [F.struct(F.col(x).alias("node"), F.col(y).alias("partner")) for x, y in ("ab", "ba")]
    sides = links.select(F.inline(F.array(*ends)))
    degrees = sides.groupBy("node").agg(F.count("*").alias("degree"))
    around = sides.unionAll(degrees.select("node", F.col("node").alias("partner")))
    return around.join(degrees.withColumnRenamed("node", "partner"), "partner").groupBy("node").agg(
        F.max_by("partner", F.struct("degree", -F.col("partner"))).alias("hub")
    )


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of ``words``-word shingles (A-Z folded) have an intersection
    of at least ``percent`` hundredths of their union; a text with fewer words has its whole sequence
    as only shingle. ``component_id`` is the smallest key that links lead to, and ``kept`` marks the
    document that bears it. Null and empty texts are linked with nothing. Rows with a null key are
    kept and have a null ``component_id``; rows that repeat a key count as one document.
    """
    signed = stored(_signatures(documents, key, text, words), "signatures", BATCH)
    classes = stored(_classes(signed.where("digest IS NOT NULL AND id IS NOT NULL")), "classes")
    contents = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text"))
    places = classes.select("id", F.col("id").alias("group"), F.col("id").alias("hub")).limit(0)  # of the linked texts
    links = tried = None

    def placed(some: DataFrame) -> DataFrame:
        """The classes with their present ``group`` and ``hub``."""
        return some.join(places, "id", "left").withColumns({"group": F.coalesce("group", "id"), "hub": F.coalesce("hub", "id")})

    def compared(pairs: DataFrame) -> DataFrame:
        """The links among the pairs not tried before."""
        nonlocal tried
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = pairs.select("a", "b") if tried is None else tried.unionAll(pairs.select("a", "b"))
        return stored(_confirmed(pairs, contents, words, percent), "links", BATCH)

    def joined(members: DataFrame, more: DataFrame) -> DataFrame:
        """``id``, ``group`` and ``hub`` of the members once the groups at both ends of the new links are one."""
        merged = connected_components(more.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))).withColumnRenamed("node", "old")
        members = members.withColumn("old", F.coalesce("group", "id"))
        return members.join(merged, "old", "left").select("id", F.coalesce("component", "old").alias("group"), "hub")

    bands = stored(_shared_bands(classes), "bands")
    likely, _ = split_by_ids(classes, "id", bands.select("id"))
    active = sharing = stored(likely.join(bands.select("id").distinct(), "id", "left_semi"), "sharing")  # the others have no partner
    found = 0
    for turn in count():
        texts = placed(active)
        candidates = stored(_candidates(texts, turn, percent), "candidates")
        active = sharing.join(candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id")
        more = compared(_to_compare(candidates))
        before, found = found, more.count()
        if not found:
            break
        links = more if links is None else links.unionAll(more)
        hubs = _hubs(links).withColumnRenamed("node", "id").join(places.select("id", "group"), "id", "left")
        places = stored(joined(hubs, more), "places")
        if found * FEW < before:
            break
    more = compared(_still_apart(bands, placed(sharing), percent))
    places = stored(joined(placed(classes), more), "places")

    of_class = classes.select(F.col("digest").alias("set"), "id").join(places, "id", "left").select("set", F.coalesce("group", "id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return signed.join(of_class, signed["digest"] == of_class["set"], "left").select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
