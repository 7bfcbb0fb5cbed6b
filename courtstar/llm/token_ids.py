"""Pack token ids into a binary column and tokenise blocks of text with a per-word cache.

Each text's ids are stored as one binary value of little-endian unsigned 32-bit integers, the
layout that training code memory-maps: ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from courtstar.llm.arrays import WordCache, to_binary_array, get_bytes_and_offsets

ID_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())


def pack_ids(id_lists: pa.Array, bounds: np.ndarray | slice = slice(None)) -> pa.Array:
    """Pack each id list, or each group of lists between consecutive ``bounds``, as binary."""
    ids = id_lists.values.to_numpy().astype(ID_DTYPE, copy=False)
    return to_binary_array(ids, id_lists.offsets.to_numpy()[bounds].astype(np.int64))


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of known safe split points over all UTF-8 byte offsets, including the end.

    The byte-level BPE split pattern never matches across a visible character and the whitespace
    that follows it, so encoding the two sides separately produces the same ids.
    """
    is_boundary = np.append((data == 0x20) | (data == 0x0A), True)
    # Non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1, E2 or E3.
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_boundary


def build_text_encoder(
    encode_words: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Build a text encoder from a word encoder that returns ``ID_LIST_TYPE`` arrays.

    Texts are split using ``find_safe_boundaries``, so each distinct word needs encoding only once.
    """
    word_cache = WordCache(encode_words)

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.string())
        return pack_ids(word_cache(words), np.searchsorted(boundaries, offsets))

    return encode_texts
