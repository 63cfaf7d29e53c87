"""Words of whole Arrow columns of texts, as numbers, without Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def word_bytes(marks: str) -> np.ndarray:
    """What each byte becomes: A to Z and ``marks`` stay in words, lower-cased; so do non-ASCII
    bytes; all others separate words."""
    kept = set(marks.encode())
    return np.array([byte + 32 if 65 <= byte <= 90 else
                     byte if 97 <= byte <= 122 or byte > 127 or byte in kept else 32
                     for byte in range(256)], np.uint8)


LETTERS = word_bytes("")
LETTERS_AND_DIGITS = word_bytes("0123456789")


def chunks(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of whole texts that hold about ``size`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(lengths, dtype=np.int64) // size
    borders = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return zip(borders, borders[1:]) if len(texts) else iter(())


def numbered_words(texts: pa.Array, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of every word in ``texts``, where each text ends, and the distinct words.

    ``kept`` comes from ``word_bytes``. A NULL text has no words.
    """
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, borders, data = filled.buffers()
    borders = np.frombuffer(borders, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = kept[np.frombuffer(data or b"", np.uint8)[borders[0]:borders[-1]]]
    inside, borders = data != 32, borders - borders[0]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts = borders[borders < len(data)]
    opens[starts] = inside[starts]
    letters, first = data[inside], np.flatnonzero(opens[inside])
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [
        None, pa.py_buffer(np.append(first, len(letters))), pa.py_buffer(letters)]
        ).dictionary_encode()
    ends = np.searchsorted(np.flatnonzero(opens), borders[1:])
    return words.indices.to_numpy(), ends, words.dictionary.cast(pa.string())
