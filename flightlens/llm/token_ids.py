"""Token ids of whole Arrow text columns by a byte-level BPE vocabulary.

The vocabulary's split pattern always cuts in front of white space that follows other text. A text is
therefore a row of independent chunks, each a run of white space and the word after it, and only
chunks that a worker hasn't met before go through the tokenizer.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from flightlens.llm.word_hashes import hash_chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends a document in texts that were joined; the vocabulary file lists it apart from the ranks.
END_OF_TEXT = "<|endoftext|>"
#: White space beyond ASCII can continue into a chunk; texts that have it are encoded whole.
_WIDE_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
#: Chunks that a worker remembers, about 50 MB.
_MOST_CHUNKS = 1 << 18


class TokenIds(NamedTuple):
    """The ids of all texts in a row, and where each text's ids begin (one more than texts)."""

    ids: np.ndarray
    firsts: np.ndarray


class BulkTokenizer:
    """Encodes and decodes with the ranks of a vocabulary file (a base64 token and its id per line)."""

    def __init__(self, ranks: bytes) -> None:
        tokens = dict(line.split() for line in ranks.splitlines() if line.strip())
        merges = {base64.b64decode(token): int(rank) for token, rank in tokens.items()}
        self.size = len(merges)
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: self.size}
        )
        self._widths = np.zeros(self.size + 1, np.int64)
        self._widths[list(merges.values())] = [len(token) for token in merges]
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._known, self._begins, self._used = np.zeros(1 << 16, np.uint32), [0], 0

    def encode_text(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of one text. With ``special``, the end-of-text string gives its own id."""
        return self._encoding.encode_to_numpy(text, allowed_special={END_OF_TEXT} if special else set(), disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode()

    def _learn(self, keys: list[int], chunks: list[bytes]) -> None:
        # Chunks from inside a text can be encoded as one text, for each starts a new token.
        joined = [i for i, chunk in enumerate(chunks) if chunk[:1].isspace() and not chunk[-1:].isspace()]
        apart = set(range(len(chunks))).difference(joined)
        ids = self.encode_text(b"".join(chunks[i] for i in joined).decode())
        ends = np.searchsorted(np.cumsum(self._widths[ids]), np.cumsum([len(chunks[i]) for i in joined])) + 1
        parts, order, upto = [ids], [keys[i] for i in joined], [*ends.tolist()]
        for i in apart:
            parts.append(self.encode_text(chunks[i].decode()))
            order.append(keys[i])
            upto.append((upto[-1] if upto else 0) + len(parts[-1]))
        new = np.concatenate(parts)
        end = self._used + len(new)
        if end > len(self._known):
            self._known = np.concatenate((self._known, np.zeros(max(end, len(self._known)), np.uint32)))
        self._known[self._used : end] = new
        self._place.update(zip(order, range(len(self._begins) - 1, len(self._begins) - 1 + len(order))))
        self._begins.extend(self._used + place for place in upto)
        self._used = end

    def encode(self, texts: pa.Array, special: bool = False) -> TokenIds:
        """The ids of every text, nulls as empty texts."""
        texts = texts.fill_null("")
        plain = texts.to_pylist()
        whole = {
            i: self.encode_text(text, special)
            for i, text in enumerate(plain)
            if (special and END_OF_TEXT in text) or (not text.isascii() and _WIDE_SPACE.search(text))
        }
        found = hash_chunks(texts)
        hashes, first_at, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self._place) > _MOST_CHUNKS:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self._place]
        data = found.data.tobytes()
        spans = [(int(found.starts[first_at[i]]), int(found.ends[first_at[i]])) for i in new]
        if new:
            self._learn([keys[i] for i in new], [data[start:end] for start, end in spans])

        places = np.fromiter((self._place[key] for key in keys), np.int64, len(keys))
        begins = np.asarray(self._begins, np.int64)
        chunk = places[inverse]
        lengths = begins[chunk + 1] - begins[chunk]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        at = np.arange(upto[-1]) + np.repeat(begins[chunk] - upto[:-1], lengths)
        ids, firsts = self._known[at], upto[found.firsts]
        if whole:
            parts = [whole.get(i, ids[firsts[i] : firsts[i + 1]]) for i in range(len(plain))]
            firsts = np.concatenate(([0], np.cumsum([len(part) for part in parts])))
            ids = np.concatenate(parts)
        return TokenIds(ids, firsts)


@lru_cache(maxsize=2)
def bulk_tokenizer(ranks: bytes) -> BulkTokenizer:
    """One tokenizer per vocabulary and worker process."""
    return BulkTokenizer(ranks)


def read_ranks(path: str) -> bytes:
    """The vocabulary file, to be broadcast: its size is fixed, about a megabyte."""
    with open(path, "rb") as file:
        return file.read()
