"""Helpers for processing text in Arrow batches and hashing words and n-grams."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from crossgrain.functions.names import unique_column_name

# Maps a batch of UTF-8 encoded texts to one result tuple per text.
Reader = Callable[[list[bytes]], Iterable[tuple]]

_CHUNK_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def annotate(
    documents: DataFrame, reader_factory: Callable[[], Reader], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying a reader to each document's full ``text``.

    Only the text is sent to the Python workers. Each task creates one reader and calls it on
    chunks of about 1 MiB, so its memory use scales with the longest text, not the batch size.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def read_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = reader_factory()
        for batch in batches:
            arrays = [
                pa.array(list(reader(texts)), arrow_type)
                for texts in iter_chunks(batch)
            ]
            yield pa.concat_arrays(arrays or [pa.array([], arrow_type)])

    result_col = unique_column_name(documents, "result")
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    udf_call = read_texts.asNondeterministic()(encode_utf8(F.col("text")))
    output_cols = {name: F.col(result_col)[name] for name in schema.names}
    return (
        documents.withColumn(result_col, udf_call)
        .withColumns(output_cols)
        .drop(result_col)
    )


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the values of a binary array in lists of about ``chunk_bytes`` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(texts)], strict=False):
        yield texts[start:stop].to_pylist()


def iter_rows(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dicts, converting only ``chunk_size`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``width`` words; empty for shorter input."""
    num_windows = max(0, len(hashes) - width + 1)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows ^= windows >> np.uint64(29)
        windows *= _ODD_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    return windows
