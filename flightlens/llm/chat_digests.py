"""Digests of formatted conversations, to check a stored training set against its source."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from flightlens.llm.chat_format import format_turns, read_conversations


class TurnDigest:
    """Counts and SHA-256 digests over the turns of one conversation, in constant memory."""

    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def __init__(self) -> None:
        self._turns, self._loss = hashlib.sha256(), hashlib.sha256()
        self._n_turns = self._loss_chars = self._n_chars = 0

    def add(self, role: str, text: str, trained: str, n_chars: int) -> None:
        self._turns.update(f"{role}\n{text}\n".encode())
        self._loss.update(trained.encode())
        self._n_turns += 1
        self._loss_chars += len(trained)
        self._n_chars += n_chars

    def row(self) -> tuple:
        return self._n_turns, self._turns.hexdigest(), self._loss_chars, self._loss.hexdigest(), self._n_chars


def conversation_digests(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """Per conversation what reading its formatted tokens back gives: counts and digests of turns and trained text."""
    return read_conversations(format_turns(conversations, vocabulary), vocabulary, TurnDigest, TurnDigest.schema)
