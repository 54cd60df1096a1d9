"""Tokenize documents and split them into pieces that fit the training sequence length."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from visionframe.llm.buffers import binary_array, get_data_and_offsets, iter_chunks
from visionframe.llm.text import text_or_empty
from visionframe.runtime import ship_package

MAX_CACHE_BYTES = 16 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BATCH_BYTES = 8 << 20
_WORD_BATCH_SIZE = 2_000
_UNSPLIT_TOKEN_PATTERN = re.compile(r"[\w<>|/\[\]-]+", re.ASCII)
_IS_SPACE, _IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (" \t\r\n", ascii_letters, ",.")
)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split sequences longer than ``max_tokens``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only the driver needs to read. Every piece of a document
    except the first has exactly ``max_tokens`` tokens. The output columns are ``doc_id``, ``piece`` (zero-based index),
    ``start`` (token offset in the document), ``length``, ``ids_crc32`` (checksum of the token IDs as little-endian
    uint32) and, if ``keep_ids`` is set, ``ids``.

    Null or empty text yields the single token ``end_id``. Rows are tokenized independently, so duplicate rows produce
    duplicate pieces and a null ``doc_id`` stays null. Columns in ``carry`` are passed through and all others are
    dropped. Empty input produces empty output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        docs["doc_id"].cast("long"), *carry, text_or_empty().alias("text")
    )
    carry_schema = texts.drop("text").schema
    definition = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for chunk in iter_chunks(batches, _TEXT_BATCH_BYTES):
            yield _build_piece_batch(
                chunk.select(carry_schema.names),
                encoder.encode(chunk["text"]),
                max_tokens,
                end_id,
                keep_ids,
            )
            # Arrow would otherwise retain about 200 MB of freed buffers in a worker that is reused by other stages.
            pa.default_memory_pool().release_unused()

    schema = (
        f"{carry_schema.toDDL()}, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * keep_ids
    )
    return texts.mapInArrow(tokenize_partition, schema)


class CachingWordEncoder:
    """Tokenizer wrapper that caches token IDs per word without changing the output.

    A byte-level tokenizer always starts a new token at the last whitespace before a visible character, and at a comma
    or period after a letter, so text can safely be split there. Other tokenizer types receive the text unsplit.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_visible = _build_visible_byte_mask(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known_words = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token IDs of each text, packed as little-endian uint32."""
        if not self.is_visible.any():
            return [self._tokenize(text).tobytes() for text in texts.to_pylist()]
        data, text_offsets = get_data_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _IS_SPACE[data[:-1]] & self.is_visible[data[1:]]
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_STOP[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_data_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(
                id_offsets[np.searchsorted(word_offsets, text_offsets)].tolist()
            )
        ]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for an array of distinct words and update the LRU cache."""
        is_hit = pc.is_in(self.known_words, words)
        hits = self.known_words.filter(is_hit)
        is_unused = pc.invert(is_hit)
        misses = words.filter(pc.invert(pc.is_in(words, hits)))
        all_words = pa.concat_arrays([hits, misses, self.known_words.filter(is_unused)])
        all_ids = pa.concat_arrays(
            [
                self.known_ids.filter(is_hit),
                *self._new_ids(misses),
                self.known_ids.filter(is_unused),
            ]
        )
        n_cached = (
            int(
                np.searchsorted(
                    get_data_and_offsets(all_words)[1], MAX_CACHE_BYTES, side="right"
                )
            )
            - 1
        )
        self.known_words, self.known_ids = all_words[:n_cached], all_ids[:n_cached]
        return all_ids.take(pc.index_in(words, all_words[: len(words)]))

    def _new_ids(self, words: pa.Array) -> Iterator[pa.Array]:
        """Tokenize words in batches, then recover each word's token IDs from the byte lengths of the tokens."""
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE)
            ids = self._tokenize(
                batch.cast(pa.large_string()).to_numpy(False).tolist(),
                is_pretokenized=True,
            )
            offsets = np.searchsorted(
                self.token_bytes[ids].cumsum(),
                get_data_and_offsets(batch)[1],
                side="right",
            )
            yield binary_array(ids, offsets * _TOKEN_ID_DTYPE.itemsize)

    def _tokenize(self, text: str | list[str], **options: bool) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast(
            [text], add_special_tokens=False, **options
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingWordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingWordEncoder(definition)


def _build_visible_byte_mask(definition: dict) -> np.ndarray:
    """Return a mask of bytes that always start a visible character, or all False if splitting the text is unsafe."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    preserves_added_tokens = all(
        _UNSPLIT_TOKEN_PATTERN.fullmatch(t["content"])
        and not (t["lstrip"] or t["rstrip"])
        for t in added_tokens
    )
    has_all_bytes = is_plain_byte_level and set(ByteLevel.alphabet()) <= set(
        definition["model"]["vocab"]
    )
    is_visible = np.zeros(256, bool)
    if has_all_bytes and preserves_added_tokens and not definition.get("normalizer"):
        is_visible[ord("!") :] = True
        # Exclude the leading bytes of non-ASCII whitespace and of added tokens, which match before pre-tokenization.
        is_visible[
            [
                0xC2,
                0xE1,
                0xE2,
                0xE3,
                *(ord(token["content"][0]) for token in added_tokens),
            ]
        ] = False
    return is_visible


def _build_piece_batch(
    docs: pa.RecordBatch,
    encoded: list[bytes],
    max_tokens: int,
    end_id: int,
    keep_ids: bool,
) -> pa.RecordBatch:
    end_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    rows = []
    piece_ids = []
    for row_index, id_bytes in enumerate(encoded):
        ids = np.frombuffer(id_bytes + end_bytes, _TOKEN_ID_DTYPE)
        boundaries = [
            0,
            *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens),
        ]
        for piece, (start, stop) in enumerate(pairwise(boundaries)):
            rows.append(
                (row_index, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )
            piece_ids.append(ids[start:stop])
    row_index, piece, start, length, checksum = np.array(rows, np.int64).T
    columns = {
        **{name: docs[name].take(row_index) for name in docs.column_names},
        "piece": piece.astype(np.int32),
        "start": start,
        "length": length,
        "ids_crc32": checksum,
    }
    if keep_ids:
        offsets = np.concatenate([[0], length.cumsum()]).astype(np.int32)
        columns["ids"] = pa.ListArray.from_arrays(
            offsets, np.concatenate(piece_ids).astype(np.int32)
        )
    return pa.record_batch(columns)
