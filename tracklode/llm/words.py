"""Split Arrow text columns into words for tokenization, and regroup the token ids by text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes of text that a task splits at a time.
_CHUNK_BYTES = 4 << 20


def chunk_slices(sizes: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to about `chunk_size`, releasing unused Arrow memory after each one."""
    sizes = sizes.to_numpy()
    starts = (
        np.flatnonzero(
            np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_size)
        )
        + 1
    )
    for start, end in pairwise([0, *starts.tolist(), len(sizes)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts), _CHUNK_BYTES)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words, as zero-copy views. Texts must be non-null, valid UTF-8.

    Splits only where a pre-tokenizer is guaranteed to split too: before whitespace, between an ASCII letter
    and punctuation, and between a single newline and an ASCII letter. Finer splits are left to the tokenizer.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = (text_offsets - text_offsets[0]).astype(np.int32)

    def match_bytes(byte_values: bytes) -> np.ndarray:
        mask = np.zeros(len(data), bool)
        for byte in byte_values:
            mask |= data == byte
        return mask

    is_space = match_bytes(b" \t\n\v\f\r")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace is encoded as C2 xx or in the range E1 9A xx to E3 80 xx. Never split after such sequences.
    may_end_space = is_space.copy()
    may_end_space[1:] |= match_bytes(b"\xc2")[:-1]
    may_end_space[2:] |= (
        match_bytes(b"\xe1\xe2\xe3")[:-2] & match_bytes(b"\x80\x81\x9a")[1:-1]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (~may_end_space[:-1] & is_space[1:]) | (
        is_letter[:-1] & match_bytes(b".,;:!?")[1:]
    )
    is_boundary[text_offsets] = True
    is_boundary[1:-1] |= is_boundary[:-2] & match_bytes(b"\n")[:-1] & is_letter[1:]
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def stays_whole(added_token: dict) -> bool:
    """Return whether a tokenizer matches this `added_tokens` entry identically before and after word splitting."""
    content = added_token["content"]
    needs_context = (
        added_token["rstrip"]
        or added_token["single_word"]
        or any(map(str.isspace, content))
    )
    return not needs_context and len(split_words(pa.array([content])).values) == 1


def group_ids_by_text(
    text_offsets: np.ndarray | pa.Array, ids_by_word: pa.ListArray
) -> pa.ListArray:
    """Regroup per-word token ids into one list per text. `text_offsets` gives text boundaries as word indices."""
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(text_offsets), ids_by_word.values
    )
