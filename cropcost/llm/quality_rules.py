"""Rule-based quality filtering as a short-circuit cascade.

Every document gets a few base figures. Those that pass the base limits go
through the other rules, and a document that one rule rejects is not looked at
by the next. The order does not change the verdict, only its cost: each task
times all rules on its first documents, counts what they reject, and then
runs them in the order of rejections per second.

Words are runs of characters other than white space. Nulls are empty texts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cropcost.llm import frames, textscan
from cropcost.llm.textscan import Spans, Texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_BYTES = 1 << 20

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_CHARACTER = (_BYTES & 0xC0) != 0x80
_CONTROL = (_BYTES < 0x20) & textscan.NOT_SPACE | (_BYTES == 0x7F)


def repeated(values: np.ndarray, owners: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values come again within their owner: all of them, or all but each first."""
    key = textscan.mix(values + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:]] = same
    if first_too:
        out[order[:-1]] |= same
    return out


def base_figures(texts: Texts) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    words = textscan.spans(texts, textscan.NOT_SPACE)
    visible = textscan.NOT_SPACE[texts.data]
    lines = textscan.lines(texts)
    full = textscan.span_sums(visible, np.stack([lines.starts, lines.ends], 1).ravel())[::2] > 0
    again = repeated(textscan.hashes(texts, lines), lines.owners, first_too=False) & full
    window, at, bounds = textscan.windows(textscan.hashes(texts, words), words.first, 3)
    twice = at[repeated(window, np.repeat(np.arange(len(texts)), np.diff(bounds)), first_too=True)]
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[twice + k] = True
    return {
        "n_words": words.counts,
        "word_chars": texts.count(_CHARACTER[texts.data] & visible),
        "n_symbols": texts.count(_SYMBOL[texts.data]),
        "n_dup_lines": textscan.span_sums(again, lines.first),
        "n_repeat_words": textscan.span_sums(covered[: len(words)], words.first),
    }


def _share(texts: Texts, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return texts.count(part[texts.data]) / np.maximum(texts.count(whole[texts.data]), 1)


def _words(texts: Texts) -> Spans:
    return textscan.spans(texts, textscan.NOT_SPACE)


def too_many_symbols(texts: Texts) -> np.ndarray:
    return texts.count(_SYMBOL[texts.data]) > 0.1 * _words(texts).counts


def mostly_capitals(texts: Texts) -> np.ndarray:
    return _share(texts, _UPPER, _UPPER | _LOWER) > 0.3


def mostly_digits(texts: Texts) -> np.ndarray:
    return _share(texts, _DIGIT, textscan.NOT_SPACE) > 0.3


def control_characters(texts: Texts) -> np.ndarray:
    return _share(texts, _CONTROL, textscan.NOT_SPACE) > 0.01


def odd_word_length(texts: Texts) -> np.ndarray:
    visible = texts.count(_CHARACTER[texts.data] & textscan.NOT_SPACE[texts.data])
    mean = visible / np.maximum(_words(texts).counts, 1)
    return (mean < 2) | (mean > 15)


def stuttering(texts: Texts) -> np.ndarray:
    """A fifth of all words equal the word before."""
    words = _words(texts)
    hashed = textscan.hashes(texts, words)
    same = np.zeros(len(hashed), bool)
    same[1:] = hashed[1:] == hashed[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    return textscan.span_sums(same, words.first) > 0.2 * words.counts


def repeated_lines(texts: Texts) -> np.ndarray:
    """Half of all bytes lie in lines that came before."""
    lines = textscan.lines(texts)
    again = repeated(textscan.hashes(texts, lines), lines.owners, first_too=False)
    size = np.where(again, lines.ends - lines.starts, 0)
    return textscan.span_sums(size, lines.first) > 0.5 * np.diff(texts.starts)


Rule = Callable[[Texts], np.ndarray]
RULES: tuple[Rule, ...] = (
    too_many_symbols, mostly_capitals, mostly_digits, control_characters, odd_word_length, stuttering, repeated_lines,
)


class Cascade:
    """Runs rules on the documents that earlier ones leave, the best first."""

    def __init__(self, rules: tuple[Rule, ...], sample_bytes: int = SAMPLE_BYTES):
        self.order = list(rules)
        self._left = sample_bytes
        self._seconds = dict.fromkeys(rules, 1e-9)
        self._rejected = dict.fromkeys(rules, 0)

    def passes(self, column: pa.Array) -> np.ndarray:
        """Whether each text passes all rules."""
        alive = np.arange(len(column))
        texts = textscan.texts_of(column)
        if self._left > 0:
            bad = np.zeros(len(column), bool)
            for rule in self.order:
                began = time.perf_counter()
                found = rule(texts)
                self._seconds[rule] += time.perf_counter() - began
                self._rejected[rule] += int(found.sum())
                bad |= found
            self._left -= len(texts.data)
            self.order.sort(key=lambda rule: -self._rejected[rule] / self._seconds[rule])
            return ~bad
        for rule in self.order:
            bad = rule(texts)
            if bad.any():
                alive = alive[~bad]
                texts = textscan.texts_of(column.take(pa.array(alive)))
        out = np.zeros(len(column), bool)
        out[alive] = True
        return out


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: the base figures, whether it fails the base limits, and whether it is kept."""
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in textscan.chunks(batches, text):
            column = batch.column(text)
            base = base_figures(textscan.texts_of(column))
            failed = (base["n_words"] < MIN_WORDS) | (
                100 * base["n_repeat_words"] > MAX_REPEATED_PERCENT * base["n_words"]
            )
            rest, kept = np.flatnonzero(~failed), np.zeros(len(failed), bool)
            kept[rest] = cascade.passes(column.take(pa.array(rest)))
            columns = [pa.array(base[f], pa.int64()) for f in figures]
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), *columns, pa.array(failed), pa.array(kept)], names)

    kinds = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType),
        *[T.StructField(f, T.LongType()) for f in figures],
        T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
    ])
    names = kinds.fieldNames()
    return frames.map_batches(docs.select(doc_id, text), run, kinds)
