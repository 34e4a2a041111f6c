"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Only the lengths matter for packing, so the pieces are dealt at random into groups of bounded size
that are packed side by side. In a group each piece first goes where it fits best. A local search then
empties the least filled sequences: it moves a piece, exchanges one for one, or two for one, always so
that the fuller sequence gets fuller still (the sum of squared fills grows, which ends the search).
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.storage import stored
from flightlens.llm.token_ids import bulk_tokenizer, read_ranks
from flightlens.llm.word_hashes import text_blocks
from flightlens.llm.worker_memory import gives_back_memory

SEPARATOR = 0
#: Pieces that one task packs at a time.
GROUP = 20_000


class Bins:
    """Sequences of one capacity, each a list of piece lengths, with those not full by free space."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.items: list[list[tuple[int, int]]] = []  # (length, piece)
        self.gaps: list[int] = []
        self._by_gap: dict[int, set[int]] = defaultdict(set)
        self._mask = 0  # bit g is set if a sequence has g tokens free
        self._lengths: dict[int, int] = {}  # by free space: bit n is set if a sequence holds a piece of n tokens

    def _place(self, bin_: int, gap: int) -> None:
        old = self.gaps[bin_]
        self._lengths.pop(old, None)
        self._lengths.pop(gap, None)
        self._by_gap[old].discard(bin_)
        if not self._by_gap[old]:
            self._mask &= ~(1 << old)
        self.gaps[bin_] = gap
        self._by_gap[gap].add(bin_)
        self._mask |= 1 << gap

    def put(self, length: int, piece: int) -> None:
        """Put a piece where it leaves the least space, or into a new sequence."""
        fits = self._mask >> length
        if fits:
            gap = length + (fits & -fits).bit_length() - 1
            bin_ = next(iter(self._by_gap[gap]))
        else:
            bin_ = len(self.items)
            self.items.append([])
            self.gaps.append(self.capacity)
        self.items[bin_].append((length, piece))
        self._place(bin_, self.gaps[bin_] - length)

    def used(self) -> int:
        return sum(1 for items in self.items if items)

    def improve(self) -> None:
        """Empty sequences, the least filled first, as long as free space adds up to another sequence."""
        total = sum(length for items in self.items for length, _ in items)
        spare = self.used() - -(-total // self.capacity)
        donors = sorted(range(len(self.items)), key=lambda b: -self.gaps[b])
        while spare > 0:
            gained = False
            for donor in donors[: 2 * spare + 2]:
                while self.items[donor] and self._give(donor):
                    gained = True
                if not self.items[donor]:
                    self._place(donor, 0)  # an empty sequence takes nothing any more
                    spare -= 1
            donors = sorted((b for b in donors if self.items[b]), key=lambda b: -self.gaps[b])
            if not gained:
                return

    def _give(self, donor: int) -> bool:
        """Move a piece, or exchange one or two for a shorter one, to fill a fuller sequence further."""
        items = sorted(self.items[donor], reverse=True)
        offers = [[x] for x in items] + [[x, y] for i, x in enumerate(items[:8]) for y in items[i + 1 : 9]]
        left = self.capacity - self.gaps[donor]
        gaps = sorted(g for g, bins in self._by_gap.items() if bins and 0 < g <= self.gaps[donor])
        for given in offers:
            length = sum(x[0] for x in given)
            for gap in gaps:
                low = max(1, length - gap)  # the shortest piece that may come back; none if all fits
                if length > gap and not self._held(gap) >> low & ((1 << (length - low)) - 1):
                    continue
                for bin_ in self._by_gap[gap]:
                    if bin_ == donor or (self.capacity - gap) + min(gap, length) <= left:
                        continue
                    back = [min((x for x in self.items[bin_] if low <= x[0] < length), default=None)] if length > gap else []
                    if None not in back:
                        self._swap(donor, bin_, given, back)
                        return True
        return False

    def _held(self, gap: int) -> int:
        if gap not in self._lengths:
            self._lengths[gap] = 0
            for length in {length for bin_ in self._by_gap[gap] for length, _ in self.items[bin_]}:
                self._lengths[gap] |= 1 << length
        return self._lengths[gap]

    def _swap(self, donor: int, bin_: int, given: list[tuple[int, int]], back: list[tuple[int, int]]) -> None:
        gain = sum(x[0] for x in given) - sum(x[0] for x in back)
        for x in given:
            self.items[donor].remove(x)
        for x in back:
            self.items[bin_].remove(x)
        self.items[bin_] += given
        self.items[donor] += back
        self._place(bin_, self.gaps[bin_] - gain)
        self._place(donor, self.gaps[donor] + gain)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the number of its sequence and its offset there."""
    bins = Bins(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        bins.put(int(lengths[piece]), piece)
    bins.improve()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, items in enumerate(items for items in bins.items if items):
        at = 0
        for length, piece in items:
            sequence[piece], offset[piece] = number, at
            at += length
    return sequence, offset


def token_pieces(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's token pieces.

    A document is its ids and then the separator. Only longer ones than ``capacity`` are cut, into
    full pieces behind a first that may be shorter. ``with_ids`` adds the ids themselves. Null texts
    count as empty, so every row gives a piece; null keys stay null.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    @gives_back_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bulk_tokenizer(ranks.value)
        for batch in batches:
            for block in text_blocks(batch, "text", 1 << 20):
                found = tokenizer.encode(block.column("text"), special=True)
                out: list[list] = [[], [], [], [], []]
                pieces = []
                for i, (first, end) in enumerate(zip(found.firsts[:-1].tolist(), found.firsts[1:].tolist())):
                    ids = np.append(found.ids[first:end], np.uint32(SEPARATOR)).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
                        part = ids[start:stop]
                        for column, value in zip(out, (i, piece, start, stop - start, zlib.crc32(part.tobytes()))):
                            column.append(value)
                        if with_ids:
                            pieces.append(part)
                columns = [
                    block.column("id").take(pa.array(out[0], pa.int64())),
                    pa.array(out[1], pa.int32()),
                    *(pa.array(column, pa.int64()) for column in out[2:]),
                ]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([part.astype(np.int32) for part in pieces], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    texts = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text"))
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", key)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds more than ``capacity`` tokens.

    Pieces fill a sequence from 0 without gaps. Each needs a ``length`` from 1 to ``capacity``; ties and
    repeated rows are packed like any others. An empty table gives an empty table.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // GROUP))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns[:3]), F.lit(groups)))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["_group"] * 2**32 + sequence, offset=offset).drop(columns="_group")

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(pack_group, f"{schema}, sequence_id long, offset long")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every training sequence, from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))
