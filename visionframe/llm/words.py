"""Cutting a batch of texts into lower-cased words at once, inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from visionframe.llm.buffers import binary_array, get_data_and_offsets


class TokenizedTexts(NamedTuple):
    """The words of some texts, end to end, as ``numbers`` in a ``vocabulary``.

    ``firsts`` has the place of each text's first word, and then the number of all words.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.firsts)


def alphabet(ascii_characters: str) -> bytes:
    """A table for :func:`split_words`. Words are made of these characters, their capitals, and all beyond ASCII."""
    return bytes(
        byte if byte >= 0x80 or chr(byte) in ascii_characters else 0
        for byte in bytes(range(256)).lower()
    )


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """The longest runs of the characters of an :func:`alphabet`, with only A-Z lower-cased."""
    raw, text_bounds = get_data_and_offsets(texts)
    data = np.frombuffer(raw.tobytes().translate(table) + b"\0", np.uint8)
    in_word = data != 0
    begins = in_word & ~np.roll(in_word, 1)
    begins[text_bounds] = in_word[text_bounds]
    letters = data[in_word]
    words = binary_array(
        letters, np.append(np.flatnonzero(begins[in_word]), len(letters))
    ).dictionary_encode()
    firsts = np.searchsorted(np.flatnonzero(begins), text_bounds)
    return TokenizedTexts(
        words.dictionary.cast(pa.binary()), words.indices.to_numpy(), firsts
    )
