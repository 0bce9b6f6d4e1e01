"""Word tokenization helpers: column expressions, and vectorized array functions that avoid a Python object per word."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

WHITE_SPACE = b"\t\n\v\f\r "
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

CHUNK_BYTES = 4 << 20


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order. Text `i` spans `offsets[i]:offsets[i + 1]`."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray
    n_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """Yield chunks of whole texts as bytes, with nulls as empty. Only a chunk's last text can overrun `max_bytes`."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    boundaries = [0, *np.flatnonzero(np.diff(starts // max_bytes)) + 1, len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]
    # Python workers are reused across tasks, and both allocators would otherwise retain their peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_words(texts: pa.LargeBinaryArray, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the ASCII `separators`, which must include the space, and lower-case A-Z."""
    texts = texts.to_pylist()
    table = bytes(
        ord(" ") if code in separators else code for code in range(256)
    ).lower()
    normalized = b" ".join([b"", *texts, b""]).translate(table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2]
    n_bytes = boundaries[1::2] - boundaries[::2]

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(n_bytes)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    offsets = np.searchsorted(starts, text_starts)
    byte_offsets = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, byte_offsets, n_bytes
    )


def hash_words(
    vocabulary: pa.LargeBinaryArray, prefix_bytes: tuple[int, ...] = ()
) -> np.ndarray:
    """Return 64-bit hashes, with one row for the whole words followed by one row per prefix length."""
    _, offset_buffer, data = vocabulary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[vocabulary.offset :][
        : len(vocabulary) + 1
    ]
    word_bytes = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    lengths = np.diff(offsets)
    # A word's hash sums one pseudorandom value per (position, byte), so a single cumulative sum covers all prefixes.
    sums = lengths_to_offsets(
        splitmix64((positions_within_runs(lengths) << 8 | word_bytes).astype(np.uint64))
    )
    ends = [
        starts + lengths,
        *(starts + np.minimum(lengths, length) for length in prefix_bytes),
    ]
    return np.stack(
        [
            splitmix64(sums[end] - sums[starts] + np.uint64(row))
            for row, end in enumerate(ends)
        ]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([np.zeros(1, lengths.dtype), np.cumsum(lengths)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into one list per parent index. The values must already be sorted by parent index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)).astype(
            np.int32
        ),
        values,
    )
