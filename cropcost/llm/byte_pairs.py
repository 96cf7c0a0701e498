"""Token ids of whole texts under a byte-level byte-pair vocabulary, with the work done once per distinct word.

A text is cut before every blank that a visible character follows. Such a
blank always begins a token, so the ids of a text are those of its pieces in
order. Pieces repeat a lot, and each distinct one is encoded once per worker
while it stays in a bounded memory.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from cropcost.llm import textscan

#: How these vocabularies split texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 400_000

#: Bytes after which a blank may not begin a token: white space, and the lead bytes of all white space beyond ASCII.
_MAY_BE_SPACE = ~textscan.NOT_SPACE | np.isin(np.arange(256), [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])


def _byte_names() -> dict[str, int]:
    """How the vocabulary file spells each byte: visible Latin-1 characters stand for themselves, others for 256 and up."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes columns of texts by the vocabulary in a ``tokenizers`` JSON file; special tokens count as ordinary text."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        if model["model"]["type"] != "BPE" or model["normalizer"] or model["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("not a plain byte-level byte-pair vocabulary")
        names, special = _byte_names(), {t["content"] for t in model["added_tokens"]}
        ranks = {
            bytes(names[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special
        }
        self._encode = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 20, np.uint32)
        self._bounds = np.zeros(REMEMBERED_PIECES + 1, np.int64)

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """The place in memory of each distinct piece, encoding those that are new."""
        known = self._known
        new = [p for p in pieces if p not in known]
        if len(known) + len(new) > REMEMBERED_PIECES:
            self._forget()
            known, new = self._known, pieces
            if len(new) > REMEMBERED_PIECES:
                self._bounds = np.zeros(len(new) + 1, np.int64)
        ids, at = [], len(known)
        end = int(self._bounds[at])
        for p in new:
            found = self._encode(p.decode("utf-8", "replace"))
            ids += found
            known[p] = at
            at += 1
            end += len(found)
            self._bounds[at] = end
        begin = end - len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids[:begin], np.zeros(end, np.uint32)])
        self._ids[begin:end] = ids
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every text followed by ``end_id``, in one array, and where each text's begin."""
        texts = textscan.texts_of(column)
        data, n = texts.data, len(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[: max(0, len(data) - 1)] = (data[:-1] == 0x20) & ~_MAY_BE_SPACE[data[1:]]
        cut[texts.starts] = True
        at = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        number = self._numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()] if len(pieces) else np.zeros(0, np.int64)
        sizes = self._bounds[number + 1] - self._bounds[number]
        first_piece = np.searchsorted(at[:-1], texts.starts)
        total = np.concatenate([[0], np.cumsum(sizes)])
        first = total[first_piece] + np.arange(n + 1)
        out = np.full(first[-1], end_id, np.uint32)
        source = np.arange(total[-1]) + np.repeat(self._bounds[number] - total[:-1], sizes)
        keep = np.ones(len(out), bool)
        keep[first[1:] - 1] = False
        out[keep] = self._ids[source]
        return out, first


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per worker and vocabulary, kept from task to task."""
    return Encoder(definition)
