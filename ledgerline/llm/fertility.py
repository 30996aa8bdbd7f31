"""Quality rules: word counts and repeats, and how well a public vocabulary fits a text.

Every word is tokenised by itself with a vocabulary that falls back to bytes. Ordinary prose of a language
has much the same characters per token, share of byte tokens and token entropy; texts far outside the
band of their language are rejected. The bands come from the quartiles of all texts of a language with
about the same number of tokens, so they fit any language and vocabulary. Where there are too few such texts,
the nearest lengths and the other languages stand in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import SHINGLE_WORDS, Words, find_words, mix, shingles, text_slices
from ledgerline.plans.stored import stored

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
KEPT_WORDS = 300_000  # words whose tokens a worker remembers

# How far outside the quartiles a text may lie over all measures together, in distances between the
# quartiles, and the least such distance as a share of the median (for the byte share: in absolute terms).
# Of texts labelled as poor about four fifths lie farther out, of those labelled as good about one in a hundred.
REACH = 2.0
LEAST_TEXTS = 20  # fewer texts of a language and length have no band of their own
LEAST_SPREAD = {"chars_per_token": 0.04, "byte_share": 0.02, "entropy": 0.04}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]


def _repeats(values: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once in their text, and the first of each."""
    keyed = mix(values ^ mix(text_of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    repeated, first = np.zeros(len(values), bool), np.ones(len(values), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    first[order[1:][same]] = False
    return repeated, first


def _sum(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a five-word window found twice or more in the text."""
    runs, ends = shingles(words, hashes)
    text_of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    repeated, _ = _repeats(runs, text_of)
    at = (np.arange(len(runs)) - ends[text_of] + words.first[text_of])[repeated]
    cover = np.zeros(len(hashes) + SHINGLE_WORDS + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + SHINGLE_WORDS, -1)
    return _sum(np.cumsum(cover)[: len(hashes)] > 0, words.first)


def repeated_lines(data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(len(bounds) - 1, np.int64)
    ends = np.append(starts[1:], len(data))
    ends = ends - (data[ends - 1] == 10)
    filled = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[filled], ends[filled]
    # A line is taken as one word of its text, blanks included.
    lines = Words(data, bounds, starts, ends, np.searchsorted(starts, bounds)).spans()
    _, first = _repeats(lines, np.searchsorted(bounds, starts, "right"))
    return _sum(~first, np.searchsorted(starts, bounds))


class WordTokens:
    """Tokens of distinct words, remembered between texts."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_path)
        self.is_byte = np.array([self._model.is_byte(i) for i in range(self._model.vocab_size())])
        self._known: dict[int, np.ndarray] = {}

    def __call__(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and their bounds per text."""
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        known = self._known
        if len(known) > KEPT_WORDS:
            known.clear()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        if new:
            data, start, end = words.data.tobytes(), words.start[at[new]].tolist(), words.end[at[new]].tolist()
            found = self._model.encode([data[a:b].decode("utf-8", "replace") for a, b in zip(start, end, strict=True)], num_threads=1)
            for i, ids in zip(new, found, strict=True):
                known[keys[i]] = np.array(ids, np.uint16 if len(self.is_byte) <= 65536 else np.uint32)
        runs = [known[key] for key in keys]
        sizes = np.array([len(r) for r in runs], np.int64)
        flat, starts = np.concatenate(runs), np.cumsum(sizes) - sizes
        counts = sizes[back]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(starts[back] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[words.first]


def _entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits of entropy of the tokens of each text."""
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs, counts = np.unique((text_of << 32) | ids, return_counts=True)
    n = np.maximum(np.diff(bounds), 1)
    spread = np.bincount(pairs >> 32, counts * np.log2(counts), minlength=len(n))
    return np.log2(n) - spread / n


def measure_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): the counts of the rules and the fit of the vocabulary."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = WordTokens(model_path)
        for batch in batches:
            for low, high, data, bounds in text_slices(batch.column(1)):
                words = find_words(data, bounds)
                hashes = words.hashes()
                in_word = ((data & 0xC0) != 0x80) & ~np.isin(data, [9, 10, 11, 12, 13, 32])
                chars = _sum(in_word, bounds)
                ids, ends = tokens_of(words, hashes) if len(hashes) else (np.empty(0, np.uint16), np.zeros(len(bounds), np.int64))
                n = np.diff(ends)
                columns = {
                    "n_words": words.counts, "word_chars": chars, "n_symbols": _sum(_SYMBOLS[data], bounds),
                    "n_dup_lines": repeated_lines(data, bounds, words), "n_repeat_words": repeated_words(words, hashes), "n_tokens": n,
                }
                measures = {"chars_per_token": chars / np.maximum(n, 1), "byte_share": _sum(tokens_of.is_byte[ids], ends) / np.maximum(n, 1), "entropy": _entropy(ids, ends)}
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), batch.column(2).slice(low, high - low), *(pa.array(c.astype(np.int64)) for c in columns.values()), *map(pa.array, measures.values())],
                    names=["doc_id", "lang", *columns, *measures],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang string, " + ", ".join([*(f"{c} long" for c in _COUNTS), *(f"{m} double" for m in LEAST_SPREAD)])
    return docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).mapInArrow(measure, schema)


def _bands(measured: DataFrame, name: str, *group: str) -> DataFrame:
    """Quartiles per size class of each group, taken from the nearest class with enough texts."""
    classes = measured.where(~F.col("base_failed")).groupBy(*group, "size_class").agg(
        F.count("*").alias("n"), *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in LEAST_SPREAD]
    )
    own = Window.partitionBy(*group)
    # Over all languages, the fullest class serves where none is full enough.
    least = F.lit(LEAST_TEXTS) if group else F.least(F.lit(LEAST_TEXTS), F.max("n").over(own))
    filled = F.when(F.col("enough"), F.struct("size_class", *LEAST_SPREAD))
    before = F.last(filled, True).over(own.orderBy("size_class").rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(filled, True).over(own.orderBy("size_class").rowsBetween(0, Window.unboundedFollowing))
    nearer = F.col("after.size_class") - F.col("size_class") < F.col("size_class") - F.col("before.size_class")
    return classes.withColumn("enough", F.col("n") >= least).withColumns({"before": before, "after": after}).select(
        *group, "size_class", F.when(F.col("before").isNull() | nearer, F.col("after")).otherwise(F.col("before")).alias(name)
    )


def _fits(name: str) -> Column:
    """Whether a text lies in the band ``name``; null without one."""
    squares = F.lit(0.0)
    for measure, least in LEAST_SPREAD.items():
        band = F.col(f"{name}.{measure}")
        spread = F.greatest(band[2] - band[0], F.lit(least) * (1 if measure == "byte_share" else band[1]))
        below, above = band[0] - F.col(measure), F.col(measure) - band[2]
        if measure == "byte_share":
            below = F.lit(0.0)  # few byte tokens are no fault
        if measure == "entropy":  # twice the tokens can have one more bit
            longer = F.col("size_class") - F.col(f"{name}.size_class")
            below, above = below + F.least(longer, F.lit(0)), above - F.greatest(longer, F.lit(0))
        squares = squares + F.pow(F.greatest(below, above, F.lit(0.0)) / spread, F.lit(2.0))
    return F.when(F.col(name).isNotNull(), squares <= REACH**2)


def judge_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Apply the rules to every row of ``docs`` (doc_id, text, lang).

    Returns doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, base_failed
    (fewer than ten words, or more than a fifth of them in repeated five-word windows), kept, and
    the measures behind it. A null text counts as an empty one and fails; rows with a null language
    form a group of their own. A text with few others of its language and length is rejected only if it fits
    neither the nearest length of its language nor texts of its length in all languages. Other columns are not read.
    """
    measured = stored(measure_texts(docs, model_path), "text-measures").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    ).withColumn("size_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    bands = _bands(measured, "own", "lang").join(_bands(measured, "any"), "size_class").withColumnsRenamed({"lang": "band_lang", "size_class": "band_size"})
    inside = F.when(F.col("own.size_class") == F.col("size_class"), _fits("own")).otherwise(F.coalesce(_fits("own"), F.lit(False)) | _fits("any"))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")) & (F.col("size_class") == F.col("band_size")), "left").select(
        "doc_id", *_COUNTS[:5], "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), "n_tokens", *LEAST_SPREAD,
    )
