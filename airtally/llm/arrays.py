"""Texts and ragged lists as flat numpy arrays, for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# What each byte becomes in a word: A-Z in lower case, other ASCII letters and digits and all bytes of
# other characters as they are. Zero marks the bytes that separate words.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Cut an array into runs of whole texts. A run holds less than ``n_bytes`` before its last text."""
    _, offsets = flatten_bytes(texts)
    firsts = np.flatnonzero(run_start_mask(offsets[:-1] // n_bytes)).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the number of the list that each element is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts and ends. Ends are exclusive."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in some span. Spans may overlap and come in any order."""
    if not len(starts):
        return np.zeros(size, bool)
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def to_list_array(values: pa.Array, owner: np.ndarray, n_lists: int) -> pa.Array:
    """Gather values into lists by their ascending ``owner``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owner, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts:
    """The words of some texts: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    ``ids`` has each word's place in the ``vocabulary``, text after text, and ``counts`` the words per text.
    ``starts`` and ``ends`` are offsets into the bytes of all texts, as are the texts' own ``text_offsets``.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, self.text_offsets = flatten_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), np.uint8)
        in_word = data != 0
        gaps = self.text_offsets + np.arange(len(texts) + 1)
        starts, ends = find_true_runs(np.insert(in_word, self.text_offsets[1:], False))
        self.counts = np.diff(np.searchsorted(starts, gaps))
        shift = parent_indices(self.counts)
        self.starts = starts - shift
        self.ends = ends - shift
        encoded = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
