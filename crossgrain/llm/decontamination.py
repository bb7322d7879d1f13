"""Detect and remove benchmark contamination in a training corpus.

Words are runs of ASCII letters, digits and any non-ASCII characters; only A to Z are lowercased.
A *window* is a word n-gram of a benchmark item, or the whole item if it is shorter.
The hashes of all windows are broadcast, so the corpus is scanned without a shuffle.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.names import unique_column_name
from crossgrain.llm.texts import (
    Reader,
    annotate,
    encode_utf8,
    window_hashes,
    word_hashes,
)
from crossgrain.sources.scratch import measure, stage

WINDOW_WORDS = 10
INDEX_BYTES = 32 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_FILTER_SHIFT = np.uint64(40)
_ITEM_OVERHEAD_BYTES = 32


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL_BYTES).split()


@dataclass
class WindowIndex:
    """A hash index of benchmark windows, with the text needed to verify a hash match.

    Attributes:
        item_ids: the id of each item.
        text: the words of all items, joined by spaces.
        widths: the distinct window lengths, in words.
        hashes: the hash of each window, sorted ascending.
        windows: for each hash, its item and the window's start and end offsets in ``text``.
        present: a bitmap of hash prefixes, used as a prefilter that rejects most probes.
    """

    item_ids: list
    text: bytes
    widths: list[int]
    hashes: np.ndarray
    windows: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, items: list[tuple], window_words: int) -> "WindowIndex":
        """Build an index from (item id, text) pairs."""
        text, widths = bytearray(), set()
        hashes = [np.zeros(0, np.uint64)]
        windows = [np.zeros((0, 3), np.uint32)]
        for item_idx, (_, item_text) in enumerate(items):
            words = _split_words(bytes(item_text))
            if not words:
                continue
            width = min(window_words, len(words))
            offsets = np.cumsum([len(text), *(len(word) + 1 for word in words)])
            starts = offsets[:-width]
            ends = offsets[width:] - 1
            widths.add(width)
            hashes.append(window_hashes(word_hashes(words), width))
            windows.append(
                np.column_stack([np.full_like(starts, item_idx), starts, ends]).astype(
                    "u4"
                )
            )
            text += b" ".join(words)
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        prefix_bitmap = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        prefix_bitmap[hashes >> _FILTER_SHIFT] = True
        ids = [item_id for item_id, _ in items]
        windows = np.concatenate(windows)[order]
        return cls(
            ids, bytes(text), sorted(widths), hashes[order], windows, prefix_bitmap
        )

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, int]], list]:
        """Return the word count, each matched word's index and span, and the matched item ids."""
        words = _split_words(text)
        hashes = word_hashes(words)
        hit_mask = np.zeros(len(words), bool)
        items_by_window: dict[bytes, set[int]] = {}
        for width in self.widths:
            probes = window_hashes(hashes, width)
            starts = np.flatnonzero(self.present[probes >> _FILTER_SHIFT])
            lows = np.searchsorted(self.hashes, probes[starts])
            highs = np.searchsorted(self.hashes, probes[starts], "right")
            for start, low, high in np.column_stack([starts, lows, highs])[
                lows < highs
            ].tolist():
                window = b" ".join(words[start : start + width])
                if window not in items_by_window:
                    entries = self.windows[low:high].tolist()
                    items_by_window[window] = {
                        item_idx
                        for item_idx, a, b in entries
                        if self.text[a:b] == window
                    }
                if items_by_window[window]:
                    hit_mask[start : start + width] = True
        if not hit_mask.any():
            return len(words), [], []
        word_matches = _WORD.finditer(text.decode(errors="replace"))
        hits = [
            (i, *match.span()) for i, match in enumerate(word_matches) if hit_mask[i]
        ]
        matched_ids = {
            self.item_ids[item_idx]
            for item_idx in set().union(*items_by_window.values())
        }
        return len(words), hits, list(matched_ids - {None})


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to each document.

    A word is a hit if it lies inside any occurrence of a window; every hash match is verified
    against the words. ``item_ids`` are the distinct items with a matching window, sorted ascending.
    ``spans`` are the runs of consecutive hits, as zero-based ``start`` and ``end`` code point offsets.

    Texts are scanned in full. A null or empty text has no words, and such an item has no windows.
    An item with a null id produces hits but is not listed. Duplicate document rows are preserved.

    Args:
        benchmark: the benchmark items, with ``item_id`` and ``text`` columns.
        index_bytes: approximate size of the benchmark text to broadcast at once. A larger
            benchmark is split into partitions, with one scan of the corpus for each.
    """
    annotated, word_count_col, hits_col, ids_col = _scan(
        documents, benchmark, window_words, index_bytes
    )
    result_columns = {
        "n_words": F.col(word_count_col),
        "n_hit": F.size(hits_col).cast("bigint"),
        "item_ids": F.array_sort(ids_col),
        "spans": _merge_hits_into_spans(F.col(hits_col)),
    }
    return annotated.withColumns(result_columns).drop(word_count_col, hits_col, ids_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Remove the ``documents`` flagged by ``find_contamination``, or only the matched ``spans``.

    The columns and all uncontaminated rows are preserved.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated, word_count_col, hits_col, ids_col = _scan(
        documents, benchmark, window_words, index_bytes
    )
    if remove == "documents":
        return annotated.filter(F.size(hits_col) == 0).drop(
            word_count_col, hits_col, ids_col
        )
    spans = _merge_hits_into_spans(F.col(hits_col))
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start),
    )
    clean_text = F.when(
        F.size(hits_col) > 0, F.array_join(clean_segments, "")
    ).otherwise(F.col("text"))
    return annotated.withColumn("text", clean_text).drop(
        word_count_col, hits_col, ids_col
    )


def _scan(
    documents: DataFrame, benchmark: DataFrame, window_words: int, index_bytes: int
) -> tuple[DataFrame, str, str, str]:
    """Add the word count, sorted hits and item ids; return the result and those column names."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    items = benchmark.select(
        "item_id", encode_utf8(F.col("text")).alias("text")
    ).distinct()
    total_bytes = measure(
        items, bytes=F.sum(F.length("text") + _ITEM_OVERHEAD_BYTES)
    ).bytes
    num_partitions = max(1, math.ceil((total_bytes or 0) / index_bytes))
    word_count_col, hits_col, ids_col, new_hits_col, new_ids_col = (
        unique_column_name(documents, base_name)
        for base_name in ("words", "hits", "ids", "new_hits", "new_ids")
    )
    fields = (
        f"{word_count_col} bigint, {new_hits_col} array<struct<word: int, start: int, end: int>>, "
        f"{new_ids_col} array<{items.schema['item_id'].dataType.simpleString()}>"
    )
    annotated = documents
    for partition in range(num_partitions):
        partition_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition
        )
        index = WindowIndex.build(partition_items.collect(), window_words)
        annotated = _scan_documents(
            stage(annotated) if partition else annotated, index, fields
        )
        merged_columns = {
            old: F.sort_array(F.array_union(old, new)) if partition else F.col(new)
            for old, new in ((hits_col, new_hits_col), (ids_col, new_ids_col))
        }
        annotated = annotated.withColumns(merged_columns).drop(
            new_hits_col, new_ids_col
        )
    return annotated, word_count_col, hits_col, ids_col


def _scan_documents(documents: DataFrame, index: WindowIndex, fields: str) -> DataFrame:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(vars(index))

    def make_reader() -> Reader:
        scan = WindowIndex(**broadcast_index.value).scan
        return lambda texts: map(scan, texts)

    return annotate(documents, make_reader, fields)


def _merge_hits_into_spans(hits: Column) -> Column:
    """Merge sorted hits into one span per run of consecutive words."""

    def boundary_hits(step: int) -> Column:
        return F.filter(
            hits,
            lambda hit, i: ~F.get(hits, i + step)["word"].eqNullSafe(
                hit["word"] + step
            ),
        )

    return F.zip_with(
        boundary_hits(-1),
        boundary_hits(1),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )
