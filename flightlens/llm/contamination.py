"""Benchmark items that stand in training documents.

The items are indexed by BM25: each word has a posting list of items, in blocks that know their
largest weight. Every passage of every document is a query. A passage that holds an item scores close
to what the item scores against itself, so weights are given as shares of that score, and block-max
WAND retrieves all items above a threshold without scoring the rest. What it retrieves is then
compared word for word: both the question and the answer must be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.word_hashes import Words, hash_words, sequence_hashes, text_blocks
from flightlens.llm.worker_memory import gives_back_memory

K1, B, BLOCK = 1.2, 0.75, 64
#: Benchmark items per index; larger benchmarks are searched index by index.
ITEMS_PER_INDEX = 20_000
#: Words that more than this share of documents hold are left out of items that have enough others.
COMMON, ENOUGH = 0.03, 8
SHINGLE = 5


class Item(NamedTuple):
    """An item's id and the word hashes of its two parts."""

    item_id: int
    question: np.ndarray
    answer: np.ndarray


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: cut after the last question mark, else before the last sentences of five words or more.

    A text without such a cut is all question.
    """
    text = text.strip()
    cut = text.rfind("?", 0, len(text) - 1) + 1
    if not cut:
        ends = [m.end() for m in re.finditer(r"[.!?]\s+(?=\S)|\n+(?=\S)", text)]
        cut = max((end for end in ends if len(text[end:].split()) >= SHINGLE), default=0)
    return (text[:cut], text[cut:]) if cut else (text, "")


def _shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(sequence_hashes(words, min(SHINGLE, len(words)))) if len(words) else np.zeros(0, np.uint64)


def _overlap(item: Item, passage: np.ndarray) -> tuple[float, float, float]:
    """The shares that the passage holds of the item's shingles, the question's words and the answer's; 1 for an empty part."""
    whole = np.concatenate((item.question, item.answer))
    shingles = np.isin(_shingles(whole), sequence_hashes(passage, min(SHINGLE, len(whole))))
    words = [float(np.isin(part, passage).mean()) if len(part) else 1.0 for part in (item.question, item.answer)]
    return float(shingles.mean()), *words


class BenchmarkIndex:
    """Posting lists of benchmark items with the largest weight of each block."""

    def __init__(self, items: list[Item], words: np.ndarray, documents_with: np.ndarray, documents: int) -> None:
        """``words`` are the sorted word hashes of all items, with the number of documents that hold each."""
        self.items, self.words = items, words
        self.longest = max(len(item.question) + len(item.answer) for item in items)
        idf = np.log1p((np.maximum(documents, documents_with) - documents_with + 0.5) / (documents_with + 0.5))
        rare = documents_with <= max(COMMON * documents, ENOUGH)
        mean = np.mean([len(item.question) + len(item.answer) for item in items])
        postings: list[list[tuple[int, float]]] = [[] for _ in words]
        for number, item in enumerate(items):
            terms, counts = np.unique(np.concatenate((item.question, item.answer)), return_counts=True)
            at = np.searchsorted(words, terms)
            if rare[at].sum() >= ENOUGH:
                at, counts = at[rare[at]], counts[rare[at]]
            norm = K1 * (1 - B + B * (len(item.question) + len(item.answer)) / mean)
            weights = idf[at] * counts * (K1 + 1) / (counts + norm)
            for term, weight in zip(at.tolist(), (weights / weights.sum()).tolist()):
                postings[term].append((number, weight))
        self.numbers = [[n for n, _ in rows] for rows in postings]
        self.weights = [[w for _, w in rows] for rows in postings]
        self.blocks = [[max(w[i : i + BLOCK]) for i in range(0, len(w), BLOCK)] for w in self.weights]
        self.most = np.array([max(blocks, default=0.0) for blocks in self.blocks])

    def above(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Items whose score for the distinct ``terms`` reaches the threshold, by block-max WAND."""
        found = []
        cursors = [[self.numbers[t][0], 0, t] for t in terms if self.numbers[t]]  # item, position, term
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, (_, _, term) in enumerate(cursors):
                bound += self.most[term]
                if bound >= threshold:
                    pivot = i
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            for cursor in cursors[: pivot + 1]:  # no item before the pivot's can reach the threshold
                self._forward(cursor, item)
            here = [c for c in cursors[: pivot + 1] if c[0] == item]
            if sum(self.blocks[t][at // BLOCK] for _, at, t in here) >= threshold:
                score = sum(self.weights[t][at] for _, at, t in here)
                if score >= threshold:
                    found.append((item, score))
            for cursor in here:
                self._forward(cursor, item + 1)
            cursors = [c for c in cursors if c[0] < len(self.items)]
        return found

    def _forward(self, cursor: list[int], item: int) -> None:
        """Move to the first posting at or behind ``item``; the number of items stands for the end."""
        numbers, at = self.numbers[cursor[2]], cursor[1]
        while at < len(numbers) and numbers[at] < item:
            at += 1
        cursor[0], cursor[1] = (numbers[at] if at < len(numbers) else len(self.items)), at

    def leaks(self, found: Words, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """Text, item id, score and the shares of question and answer for each item that a text holds.

        Texts are read in passages of twice the longest item that overlap by half, so every item lies
        whole in one of them. Passages whose words couldn't reach the threshold together are passed over.
        """
        weighted = np.flatnonzero(self.most > 0)
        place = np.minimum(np.searchsorted(self.words[weighted], found.hashes), len(weighted) - 1)
        known = np.flatnonzero(self.words[weighted[place]] == found.hashes)
        text = np.searchsorted(found.firsts, known, side="right") - 1
        cells_before = np.cumsum(np.diff(found.firsts) // self.longest + 2)  # an empty cell behind each text
        cells_before = np.concatenate(([0], cells_before))
        cell = cells_before[text] + (known - found.firsts[text]) // self.longest
        cell, term = np.divmod(np.unique(cell * len(self.words) + weighted[place[known]]), len(self.words))
        bounds = np.bincount(cell, self.most[term], minlength=cells_before[-1] + 1)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for at in np.flatnonzero(bounds[:-1] + bounds[1:] >= threshold).tolist():
            query = np.unique(term[np.searchsorted(cell, at) : np.searchsorted(cell, at + 2)])
            if self.most[query].sum() < threshold:
                continue
            number = int(np.searchsorted(cells_before, at, side="right")) - 1
            first = found.firsts[number] + (at - cells_before[number]) * self.longest
            passage = found.hashes[first : min(first + 2 * self.longest, found.firsts[number + 1])]
            for item, score in ((self.items[i], score) for i, score in self.above(query.tolist(), threshold)):
                shingles, question, answer = _overlap(item, passage)
                if shingles >= overlap and min(question, answer) >= overlap / 2:
                    best[number, item.item_id] = max(best.get((number, item.item_id), (0.0, 0.0, 0.0)), (score, question, answer))
        return [(*where, *shares) for where, shares in best.items()]


def _documents_with(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """For each of the sorted word hashes the number of documents that hold it."""

    @gives_back_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = hash_words(block.column("text"), lower=True)
                place = np.minimum(np.searchsorted(words, found.hashes), len(words) - 1)
                known = np.flatnonzero(words[place] == found.hashes)
                owner = np.searchsorted(found.firsts, known, side="right") - 1
                total += np.bincount(np.unique(owner * len(words) + place[known]) % len(words), minlength=len(words))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    out = np.zeros(len(words), np.int64)
    for row in texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["word"]] = row["n"]
    return out


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.6, overlap: float = 0.8
) -> DataFrame:
    """``key``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` of every leaked item.

    ``benchmark`` has ``item_id`` and ``text``. Null and blank items are skipped and null texts hold
    nothing; repeated items or documents each give their rows. A leak holds at least ``overlap`` of the
    item's five-word shingles, and half that share of the words of its question and of its answer. Words are compared with A-Z folded.
    Without items or without leaks the result has no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text"))
    usable = benchmark.where(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))).select(F.col("item_id").cast("long"), "text")
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    shards = -(-usable.count() // ITEMS_PER_INDEX)
    n_documents = documents.count() if shards else 0
    for shard in range(shards):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        if not rows:
            continue
        parts = [split_item(row["text"]) for row in rows]
        hashed = hash_words(pa.array([part for pair in parts for part in pair]), lower=True)
        cut = lambda i: hashed.hashes[hashed.firsts[i] : hashed.firsts[i + 1]]
        items = [Item(row["item_id"], cut(2 * i), cut(2 * i + 1)) for i, row in enumerate(rows)]
        words = np.unique(hashed.hashes)
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, words, _documents_with(texts, words), n_documents))
        found = found.unionAll(texts.mapInArrow(_searcher(index, threshold, overlap), schema))
    return found.withColumnRenamed("id", key)


def _searcher(index, threshold: float, overlap: float):
    @gives_back_memory
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                found = hash_words(block.column("text"), lower=True)
                rows = index.value.leaks(found, threshold, overlap)
                if rows:
                    at, item_id, *shares = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [block.column("id").take(pa.array(at)), pa.array(item_id, pa.int64()), *map(pa.array, shares)],
                        ["id", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

    return search
