"""Toxicity scores of whole texts, disguised words included.

Words that betray toxic texts are learned from labelled documents. A word counts by how many toxic and
how many other documents hold it, and a beginning of words must besides be common to different words that occur
in toxic documents only. Shares are shrunk towards the overall rate, so rare coincidences stay low. Words
count both as written and as restored from leetspeak, spacing and repeated letters. A logistic model over
a text's two worst words and the weight of all its suspicious words turns them into a probability; it is
fitted on labelled documents that the words weren't learned from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.deobfuscation import LONGEST, Restorer, letter_pairs
from flightlens.llm.storage import stored
from flightlens.llm.word_hashes import text_blocks
from flightlens.llm.worker_memory import gives_back_memory

#: Labelled documents learned from, at most; a larger set is sampled by the hash of its ids.
MOST_LABELLED = 50_000
STEMS = (4, 5, 6)
#: How many average documents each word is taken to have been seen in besides its own.
PRIOR = 20
#: Words that a worker remembers or counts at a time, so that its memory doesn't grow with the texts.
MOST_WORDS = 1 << 18
#: Marks a beginning among the counted words.
_STEM = "\0"
_EDGES = "".join(map(chr, range(33, 65))) + "[\\]^_`{|}~…«»“”„’"


class Model(NamedTuple):
    """What scoring needs; its size is bounded by the labelled documents learned from, not by the corpus.

    ``rate`` is the share of toxic documents overall. ``words`` and ``stems`` have it for those with a
    higher one, ``pairs`` are the corpus' letter pairs, ``lexicon`` has the costs of the words that several
    labelled documents hold, and ``weights`` belong to the logistic model.
    """

    rate: float
    words: dict[str, float]
    stems: dict[str, float]
    pairs: np.ndarray
    lexicon: dict[str, float]
    weights: tuple[float, ...]


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


class _Reader:
    """Measures texts by a model; remembers the words it has met."""

    def __init__(self, model: Model) -> None:
        self._model, self._restorer, self._memo = model, Restorer(model.pairs, model.lexicon), {}
        self._floor = _logit(min(max(model.rate, 0.001), 0.5))

    def _share(self, word: str) -> float:
        known = self._model
        return max(known.words.get(word, 0.0), *(known.stems.get(word[:n], 0.0) for n in STEMS))

    def _weight(self, word: str) -> float:
        """How much more a word speaks for a toxic text than an average one does."""
        weight = self._memo.get(word)
        if weight is None:
            share = max(self._share(word.strip(_EDGES)), self._share(self._restorer.restored(word)))
            weight = self._memo[word] = max(0.0, _logit(share) - self._floor) if share else 0.0
        return weight

    def measure(self, text: str | None) -> tuple[float, float, float, float]:
        if len(self._memo) > MOST_WORDS:
            self._memo.clear()
        lower = (text or "").lower()
        weights = [w for w in map(self._weight, set(lower.split()).union(self._restorer.spaced_words(lower))) if w]
        weights.sort(reverse=True)
        worst, second = (weights + [0.0, 0.0])[:2]
        return 1.0, worst, second, math.log1p(sum(weights))


def _fit(rows: np.ndarray, toxic: np.ndarray, rate: float) -> tuple[float, ...]:
    """Weights of a logistic model by Newton's method, kept small; without rows the overall rate for every text."""
    weights = np.array([_logit(min(max(rate, 0.001), 0.999)), 0, 0, 0], float)
    if not len(rows):
        return tuple(weights)
    keep = np.diag([1e-3, 0.05, 0.05, 0.05])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - keep @ weights
        weights += np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + keep, slope)
    return tuple(weights.tolist())


def _readings(text: str, restorer: Restorer) -> set[str]:
    """The distinct words of a text, bare of punctuation, as written and as restored."""
    lower = text.lower()
    found = set(lower.split())
    plain = {word.strip(_EDGES) for word in found}
    return (plain | {restorer.restored(word) for word in found} | set(restorer.spaced_words(lower))) - {""}


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn from the documents that ``labels`` marks 0 or 1; without any, every text scores alike.

    Letter pairs are counted over all documents. Null labels and labels without a document are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic"))
    share = MOST_LABELLED / max(known.count(), MOST_LABELLED)
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))) if share < 1 else known
    known = stored(known, "labelled")  # small whatever the corpus, so the texts aren't shuffled to meet it
    pairs = letter_pairs(documents, text)

    @gives_back_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(pairs)
        seen = {0: Counter(), 1: Counter()}

        def counted() -> pa.RecordBatch:
            words = list(seen[0] | seen[1])
            columns = [pa.array(words, pa.string()), *(pa.array([seen[toxic][word] for word in words], pa.int64()) for toxic in (1, 0))]
            for counts in seen.values():
                counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "toxic", "clean"])

        for batch in batches:
            for toxic, content in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                words = _readings(content or "", restorer)
                seen[toxic].update(words)
                seen[toxic].update({_STEM + word[:n] for word in words for n in STEMS if len(word) >= n})
                seen[toxic][""] += 1  # the number of documents
                if len(seen[0]) + len(seen[1]) > MOST_WORDS:
                    yield counted()
        yield counted()

    texts = documents.select(documents[key].alias("id"), documents[text].alias("text")).join(known, "id")
    to_fit = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(4)) == 0
    counts = texts.where(~to_fit).select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long")
    counts = stored(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "words")
    total = counts.where("word = ''").first()
    if total is None or not total["toxic"] + total["clean"]:
        return Model(0.0, {}, {}, pairs, {}, _fit(np.zeros((0, 4)), np.zeros(0), 0.0))
    rate = total["toxic"] / (total["toxic"] + total["clean"])

    share = (F.col("toxic") + PRIOR * rate) / (F.col("toxic") + F.col("clean") + PRIOR)

    def high(found: DataFrame, name: str) -> dict[str, float]:
        return {row[name]: row["share"] for row in found.where(F.col("share") > 1.5 * rate).toLocalIterator()}

    is_stem = F.startswith("word", F.lit(_STEM))
    words = counts.where((F.col("word") != "") & ~is_stem)
    by_document = counts.where(is_stem & (F.col("toxic") > 1)).select(F.expr("substring(word, 2)").alias("stem"), share.alias("by_document"))
    beginnings = F.explode(F.array(*(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEMS)))
    by_word = (
        words.select(beginnings.alias("stem"), F.when(F.col("clean") > 0, 0).otherwise(1).alias("only_toxic"))
        .groupBy("stem")
        .agg(F.sum("only_toxic").alias("toxic"), F.sum(1 - F.col("only_toxic")).alias("clean"))
        .select("stem", share.alias("by_word"))
    )
    stems = by_document.join(by_word, "stem").select("stem", F.least("by_document", "by_word").alias("share"))
    suspicious = high(words.where("toxic > 1").select("word", share.alias("share")), "word")
    common = words.select("word", (F.col("toxic") + F.col("clean")).alias("n")).where((F.col("n") > 1) & F.rlike("word", F.lit(rf"^\p{{L}}{{1,{LONGEST}}}$")))
    held = {row["word"]: row["n"] for row in common.toLocalIterator()}
    all_held = math.log(max(sum(held.values()), 1))
    lexicon = {word: all_held - math.log(n) for word, n in held.items()}
    model = Model(rate, suspicious, high(stems, "stem"), pairs, lexicon, ())

    @gives_back_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            rows = [reader.measure(content) for content in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "row"])

    fitted = texts.where(to_fit).select("text", "toxic").mapInArrow(measure, "toxic int, row array<double>").collect()
    rows = np.array([row["row"] for row in fitted], float).reshape(-1, 4)
    return model._replace(weights=_fit(rows, np.array([row["toxic"] for row in fitted], float), rate))


def score_documents(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document; null and empty texts score as texts without suspicious words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @gives_back_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(shared.value)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                rows = np.array([reader.measure(content) for content in block.column("text").to_pylist()])
                scores = 1 / (1 + np.exp(-np.clip(rows @ np.array(shared.value.weights), -30, 30)))
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(scores)], ["id", "score"])

    texts = documents.select(documents[key].cast("long").alias("id"), documents[text].alias("text"))
    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", key)


def is_held_out(key: Column) -> Column:
    """Whether a document's label is kept for testing: one in four, by the checksum of its key as text."""
    return F.crc32(key.cast("string")) % 4 == 2
