"""Quality rules as a ledger: one row per document with its measurements and a bitmask of failed rules.

Every rule is evaluated once. Policies are then only bitmasks with a version name, so changing a
policy or asking what each rule costs needs no second look at the texts. All steps are built-in
expressions on one row at a time; the ledger itself needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are separated by space and U+0009 to U+000D.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8

#: Rule names in bit order, with the condition under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines AND n_dup_lines > 3",
    "long_words": "word_chars > 40 * n_words",
}

#: A policy rejects a document that fails any of its rules.
POLICIES: dict[str, Sequence[str]] = {
    "v1": ("few_words", "repeated_windows"),
    "v2": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "long_words"),
}


def rule_bits(rules: Sequence[str]) -> int:
    """The bitmask of the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, from the hashes in text order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(order: Column) -> Column:
        same = lambda i, j: F.get(order, i)["h"] == F.get(order, j)["h"]
        again = F.filter(order, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        count = lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )
        return _bind(starts, count)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_bind(placed, covered))


def _window_hashes(words: Column) -> Column:
    """The hash of each run of eight words: hashes of one word joined to those of two, four and eight."""

    def joined(step: int):
        return lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h)), lambda first, second: F.xxhash64(first, second)
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in (1, 2, 4):
        hashes = _bind(hashes, joined(step))
    return hashes


def _bind(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def quality_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text, plus measurements and the bitmask ``failed_rules``.

    Words are runs of characters other than space and U+0009 to U+000D. ``n_repeat_words`` counts
    the words inside windows of eight words that occur twice or more in the same text. Null texts
    count as texts without words, which fail ``few_words``. Columns of ``documents`` that bear the
    name of a measurement are replaced; repeated rows each get their own row.
    """
    whole = F.coalesce(documents[text], F.lit(""))
    measures = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "failed_rules")
    kept = [documents[name] for name in documents.columns if name not in (text, *measures)]
    words = F.filter(F.split(whole, SPACES), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    split = documents.select(*kept, whole.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    windows = F.when(F.size("_words") >= WINDOW, _window_hashes(F.col("_words"))).otherwise(F.array().cast("array<long>"))
    names = [c for c in split.columns if not c.startswith("_")]
    measured = split.select(
        *names,
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda total, word: total + F.length(word)).alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _bind(windows, _repeated_words).alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def passes(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """Whether a ledger row passes the policy of that version."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(policies[policy]))) == 0


def ablation(ledger: DataFrame, policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``n_failed``, ``n_only`` (documents that it alone rejects).

    The ledger is first reduced to one row per distinct bitmask, so the result takes a single small
    aggregate at any number of documents. An empty ledger gives no rows.
    """
    mask = rule_bits(policies[policy])
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_bits([name])).alias("bit")) for name in policies[policy]])
    return (
        counts.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )
