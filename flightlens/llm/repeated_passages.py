"""Removal of passages that documents repeat from earlier documents, word for word.

A passage counts as repeated if a run of at least 50 words also stands in a document with a smaller
key. Comparing every text with every other is out of the question, so the work is split:

1. Each window of 50 words is represented by its least 20-word run (by hash), which equal windows
   share. Only runs that occur in two documents lead on; they are few.
2. The windows at those runs are hashed whole, which gives each repeated window its first document.
3. The first documents' passages are the reference. They are cut into shards of bounded length, each
   shard gets a suffix automaton where it lies, and the passages that may repeat it are streamed
   through. The automaton compares real words and gives the spans to remove. A shard that very many
   passages refer to is copied to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.membership import split_by_ids
from flightlens.llm.storage import stored
from flightlens.llm.suffix_automaton import SuffixAutomaton
from flightlens.llm.word_hashes import Words, hash_words, sequence_hashes, text_blocks
from flightlens.llm.worker_memory import gives_back_memory

RUN = 20
#: Windows per reference shard, and repeated windows that one copy of a shard serves.
SHARD, SERVED = 1 << 14, 1 << 18
_PLACE_BITS = np.uint64(28)


def _window_runs(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window inside one text: its first word, its text, and the hash of its least run."""
    width = window - RUN + 1
    runs = sequence_hashes(found.hashes, RUN)
    places = np.arange(len(runs), dtype=np.uint64)
    least, span = (runs >> _PLACE_BITS << _PLACE_BITS) | places, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    counts = np.maximum(0, np.diff(found.firsts) - window + 1)
    texts = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts) + found.firsts[texts]
    return starts, texts, runs[(least[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)]


def _runs_of_documents(texts: DataFrame, window: int) -> DataFrame:
    """``run`` and ``id`` of each run that represents a window of the document."""

    @gives_back_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = hash_words(block.column("text"))
                if len(found.hashes) < window:
                    continue
                _, owner, runs = _window_runs(found, window)
                if not len(runs):
                    continue
                new = np.concatenate(([True], (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])))
                ids = block.column("id").take(pa.array(owner[new]))
                yield pa.RecordBatch.from_arrays([pa.array(runs[new].view(np.int64)), ids], ["run", "id"])

    return texts.mapInArrow(emit, "run long, id long")


def _windows_at(documents: DataFrame, window: int) -> DataFrame:
    """``hash``, ``id`` and ``start`` of the windows that one of the row's ``runs`` represents."""

    @gives_back_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = hash_words(block.column("text"))
                if len(found.hashes) < window:
                    continue
                starts, owner, runs = _window_runs(found, window)
                wanted = block.column("runs")
                chosen = np.isin(runs, np.unique(wanted.flatten().to_numpy(zero_copy_only=False)).view(np.uint64))
                starts, owner = starts[chosen], owner[chosen]
                hashes = sequence_hashes(found.hashes, window)[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        block.column("id").take(pa.array(owner)),
                        pa.array((starts - found.firsts[owner]).astype(np.int32)),
                    ],
                    ["hash", "id", "start"],
                )

    return documents.select("id", "text", "runs").mapInArrow(emit, "hash long, id long, start int")


_PASSAGE = "shard_id long, shard int, copy int, repeats boolean, id long, start int, passage string"


def _stretches(windows: pa.ListArray, columns: list[str]) -> Iterator[list[int]]:
    """Each text's windows that follow each other and agree in ``columns``: the text, those values, first and last start."""
    fields = windows.flatten()
    table = np.stack([pc.list_parent_indices(windows), *(fields.field(column) for column in [*columns, "start"])]).astype(np.int64)
    table = table[:, np.lexsort(table[::-1])]
    breaks = (table[:-1, 1:] != table[:-1, :-1]).any(axis=0) | (np.diff(table[-1]) > 1)  # a start can come twice
    edge = np.ones(min(1, len(fields)), bool)
    first, last = np.concatenate((edge, breaks)), np.concatenate((breaks, edge))
    yield from np.concatenate((table[:, first], table[-1:, last])).T.tolist()


def _passages(documents: DataFrame, window: int) -> DataFrame:
    """The passages named in ``refers`` (to an earlier document) and ``serves`` (as reference), cut out."""

    @gives_back_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("shard_id", pa.int64()), ("shard", pa.int32()), ("copy", pa.int32()), ("repeats", pa.bool_()),
             ("id", pa.int64()), ("start", pa.int32()), ("passage", pa.string())]
        )
        for batch in batches:
            for block in text_blocks(batch, "text"):
                out = []
                ids, words = block.column("id").to_pylist(), [text.encode().split() for text in block.column("text").to_pylist()]
                cut = lambda text, first, last: b" ".join(words[text][first : last + window]).decode()
                for text, of, shard, copy, _, first, last in _stretches(block.column("refers"), ["of", "shard", "copy", "shift"]):
                    out.append((of, shard, copy, True, ids[text], first, cut(text, first, last)))
                for text, shard, copies, first, last in _stretches(block.column("serves"), ["shard", "copies"]):
                    passage = cut(text, first, last)
                    out.extend((ids[text], shard, copy, False, ids[text], first, passage) for copy in range(copies))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return documents.select("id", "text", "refers", "serves").mapInArrow(emit, _PASSAGE)


def _repeated_spans(passages: DataFrame, window: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of the spans that stand in an earlier document."""

    @gives_back_memory
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, said, spans = None, SuffixAutomaton(), None, []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                of = row["shard_id"], row["shard"], row["copy"]
                if of != shard:
                    shard, automaton, said = of, SuffixAutomaton(), None
                if not row["repeats"]:
                    automaton.add(row["passage"].encode().split())
                    continue
                if row["passage"] != said:  # copies of a passage follow each other
                    said = row["passage"]
                    spans = list(automaton.shared_spans(said.encode().split(), window))
                out.extend((row["id"], row["start"] + start, row["start"] + end) for start, end in spans)
            if out:
                ids, starts, ends = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["id", "start", "end"]
                )

    shard = ["shard_id", "shard", "copy"]
    return (
        passages.repartition(*shard)
        .sortWithinPartitions(*shard, "repeats", "passage", "id")
        .mapInArrow(match, "id long, start int, end int")
    )


def _without_spans(documents: DataFrame) -> DataFrame:
    """``text`` without the words of ``spans``, and the number of words before and removed."""

    @gives_back_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = hash_words(block.column("text"))
                texts = block.column("text").to_pylist()
                removed = [0] * len(texts)
                for i, spans in enumerate(block.column("spans").to_pylist()):
                    first, end = found.firsts[i], found.firsts[i + 1]
                    if not spans:
                        continue
                    keep = np.ones(end - first, bool)
                    for span in spans:
                        keep[span["start"] : span["end"]] = False
                    removed[i] = int((~keep).sum())
                    # From each kept word up to the next word, white space included.
                    data, begins = texts[i].encode(), found.starts[first:end]
                    upto = np.append(begins[1:], begins[0] + len(data.lstrip(b" \t\n\v\f\r")))
                    shift = begins[0] - (len(data) - len(data.lstrip(b" \t\n\v\f\r"))) if len(begins) else 0
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], keep, [False])).astype(np.int8)))
                    texts[i] = b"".join(
                        data[begins[a] - shift : upto[b - 1] - shift] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())
                    ).decode()
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(texts, pa.string()), pa.array(np.diff(found.firsts)), pa.array(removed, pa.int64())],
                    ["id", "text", "n_words", "n_removed"],
                )

    return documents.select("id", "text", "spans").mapInArrow(cut, "id long, text string, n_words long, n_removed long")


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``key``, ``text``, ``n_words`` and ``n_removed`` of every document.

    Removed is each word inside a run of ``window`` consecutive words that also stands in a document
    with a smaller key; the input decides, not what is left of it. White space after a kept word
    stays. Null and empty texts have no words; a null text stays null. Rows with a null key are
    returned whole and count for no other row. Keys are meant to be unique: rows that repeat one must be
    copies, and are treated alike.
    """
    texts = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text"))
    named = texts.where("id IS NOT NULL AND text IS NOT NULL")

    runs = _runs_of_documents(named, window)
    repeated = runs.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("run")
    wanted = stored(runs.join(repeated, "run").groupBy("id").agg(F.collect_set("run").alias("runs")), "runs")

    repeating, _ = split_by_ids(named, "id", wanted.select("id"))
    windows = stored(_windows_at(repeating.join(wanted, "id"), window), "windows")
    first = (
        windows.groupBy("hash")
        .agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("high"), F.count("*").alias("n"))
        .where("first.id < high")
        .select("hash", F.col("first.id").alias("of"), F.col("first.start").alias("at"), "n")
        .withColumn("shard", F.floor(F.col("at") / SHARD).cast("int"))
    )
    first = stored(first, "first")
    copies = first.groupBy("of", "shard").agg(F.ceil(F.sum("n") / SERVED).cast("int").alias("copies"))
    reference = stored(first.join(copies, ["of", "shard"]), "reference")

    serves = reference.groupBy(F.col("of").alias("id")).agg(
        F.collect_list(F.struct("shard", "copies", F.col("at").alias("start"))).alias("serves")
    )
    refers = (
        windows.join(reference, "hash")
        .where("id > of")
        .groupBy("id")
        .agg(
            F.collect_list(
                F.struct("of", "shard", F.expr("pmod(xxhash64(id), copies)").cast("int").alias("copy"), (F.col("start") - F.col("at")).alias("shift"), "start")
            ).alias("refers")
        )
    )
    parts = stored(serves.join(refers, "id", "full"), "parts")
    sharing, _ = split_by_ids(named, "id", parts.select("id"))
    passages = _passages(sharing.join(parts, "id"), window)
    spans = _repeated_spans(passages, window).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    spans = stored(spans, "spans")
    touched, whole = split_by_ids(texts, "id", spans.select("id"))
    whole = whole.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    cleaned = _without_spans(touched.join(spans, "id", "left").unionByName(whole))
    return cleaned.select(F.col("id").alias(key), F.col("text").alias(text), "n_words", "n_removed")
