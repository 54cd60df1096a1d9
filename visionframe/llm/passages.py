"""Deduplicate repeated passages using a sparse suffix array.

Every n-gram of ``min_words`` words has a *minimiser*: the position in it where the *seed*, the hash of the next
``seed_words`` words, is smallest (Roberts et al., 2004). Identical n-grams have their minimisers at the same offset, so
only suffixes that start at a minimiser are kept, about one in 18 with the defaults.

1. Range-sort the suffixes by seed. Drop those whose seed differs from both neighbours, as they cannot be duplicates.
2. Attach the left and right context spanned by each remaining suffix's n-grams, and use it to break ties in the sort.
3. Compare each suffix with its neighbour and extend the match in both directions to find their shared n-grams.
4. Regroup identical n-grams by hash, as a batch boundary or a suffix that matches only to the right can separate them.

This finds every duplicate. The range partitioning key includes the ids, which avoids skew by spreading a heavily
duplicated passage across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from visionframe.llm.buffers import iter_chunks
from visionframe.llm.text import WORD_PATTERN
from visionframe.runtime import materialize, ship_package, get_target_partitions

_SEEDS_SCHEMA = pa.schema(
    {"seed": pa.int64(), "doc_id": pa.int64(), "place": pa.int32()}
)
_SUFFIXES_SCHEMA = pa.schema(
    [
        *_SEEDS_SCHEMA,
        ("range", pa.int32()),
        ("after", pa.binary()),
        ("before", pa.binary()),
    ]
)
_SUFFIX_ORDER = ("seed", "after", "before", "doc_id", "place")
# A repeated word span. A non-null ``run_hash`` marks a pending n-gram that may have duplicates in other batches.
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_later": pa.bool_(),
        "run_hash": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_repeated_words": pa.int64(),
        "n_removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)
_WORD_PATTERN = re.compile(WORD_PATTERN)
_CHUNK_BYTES = 4 << 20
_SUFFIX_BATCH_SIZE = 4_096


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove all but the first occurrence, by ``doc_id`` and then position, of every n-gram of ``min_words`` words.

    Words must match exactly; whitespace differences are ignored. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_repeated_words`` (words in n-grams that occur more than once, including the first occurrence),
    ``n_removed_words``, ``removed_spans`` (``start`` and ``end`` in code points) and ``text`` with those spans removed.

    Null, empty and short texts are unchanged. Rows are deduplicated by id, keeping the text that sorts first. Very long
    texts are processed whole, and duplicates within a document are removed too. Rows with a null id are dropped, other
    columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words.")
    ship_package(docs.sparkSession)
    finder = _RepeatFinder(min_words, seed_words)
    num_partitions = get_target_partitions(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull()
    )
    seeds = materialize(
        texts.mapInArrow(finder.seeds, from_arrow_schema(_SEEDS_SCHEMA))
    )
    sorted_seeds = seeds.repartitionByRange(
        num_partitions, *seeds.columns
    ).sortWithinPartitions(*seeds.columns)
    candidates = sorted_seeds.mapInArrow(
        _filter_duplicate_seeds, seeds.schema
    ).withColumn("range", F.spark_partition_id())
    positions = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "range")).alias("places")
    )

    # Both joins reuse this single shuffle of the texts.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    unique_docs = (
        texts.repartition(num_partitions, "doc_id")
        .withColumn("copy", row_number)
        .where(F.col("copy") == 1)
        .drop("copy")
    )
    suffixes = unique_docs.join(positions, "doc_id").mapInArrow(
        finder.suffixes, from_arrow_schema(_SUFFIXES_SCHEMA)
    )
    sorted_suffixes = suffixes.repartitionById(
        num_partitions, F.col("range")
    ).sortWithinPartitions(*_SUFFIX_ORDER)
    matches = _resolve_pending_matches(
        sorted_suffixes.mapInArrow(finder.matches, from_arrow_schema(_MATCHES_SCHEMA))
    )
    doc_matches = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "is_later")).alias("matches")
    )
    return unique_docs.join(doc_matches, "doc_id", "left").mapInArrow(
        _remove_passages_from_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


@dataclass(frozen=True)
class _RepeatFinder:
    min_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede the minimiser in an n-gram."""
        return self.min_words - self.seed_words

    @cached_property
    def multipliers(self) -> np.ndarray:
        """Random odd multipliers that make a sum of word hashes sensitive to word order."""
        return (
            np.random.default_rng(0).integers(
                1 << 63, size=self.reach + self.min_words, dtype=np.uint64
            )
            * 2
            + 1
        )

    def minimisers(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return each minimiser's seed and position, and the start and end of the span covered by its n-grams."""
        if len(words) < self.min_words:
            return (np.empty(0, np.int64),) * 4
        seeds = np.correlate(
            _hash_words(words), self.multipliers[: self.seed_words]
        ).view(np.int64)
        positions = sliding_window_view(seeds, self.reach + 1).argmin(axis=1)
        positions += np.arange(len(positions))
        starts = np.flatnonzero(np.diff(positions, prepend=-1))
        return (
            seeds[positions[starts]],
            positions[starts],
            starts,
            np.append(starts[1:], len(positions)) - 1 + self.min_words,
        )

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            seeds, positions, _, _ = zip(
                *(self.minimisers(_split_words(text)) for text in chunk["text"]),
                strict=True,
            )
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, seeds)))
            yield pa.record_batch(
                [np.concatenate(seeds), doc_ids, np.concatenate(positions)],
                _SEEDS_SCHEMA,
            )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text, candidates in zip(
                batch["doc_id"].to_pylist(), batch["text"], batch["places"], strict=True
            ):
                words = _split_words(text)
                partition_ids = dict(
                    zip(
                        *(
                            field.to_numpy().tolist()
                            for field in candidates.values.flatten()
                        ),
                        strict=True,
                    )
                )
                for seed, position, start, end in np.stack(
                    self.minimisers(words), axis=1
                ).tolist():
                    if position in partition_ids:
                        after = b" ".join(words[position:end])
                        before = b" ".join(words[start:position][::-1])
                        yield seed, doc_id, position, partition_ids[
                            position
                        ], after, before

        for batch in batches:
            for rows in batched(iter_rows(batch), _SUFFIX_BATCH_SIZE):
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), _SUFFIXES_SCHEMA
                )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            yield from self._matches_among(chunk)

    def _matches_among(self, suffixes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_ids = suffixes["doc_id"].to_numpy()
        positions = suffixes["place"].to_numpy().astype(np.int64)
        word_ids, hashes = self._aligned(suffixes)
        equals_prev = np.vstack(
            [
                np.zeros_like(word_ids[:1], bool),
                (word_ids[1:] == word_ids[:-1]) & (word_ids[1:] >= 0),
            ]
        )

        # An n-gram starts ``offset`` words before its suffix (``row``). Adjacent suffixes that share it form a chain.
        offset, row = np.nonzero(self._runs_within(word_ids >= 0))
        is_chain_start = ~self._runs_within(equals_prev)[offset, row]
        prefix_sums = np.pad(
            (hashes * self.multipliers).cumsum(axis=1), [(0, 0), (1, 0)]
        )
        ngram_hashes = (
            prefix_sums[row, self.reach - offset + self.min_words]
            - prefix_sums[row, self.reach - offset]
        ).view(np.int64)
        ngram_ids = np.unique(ngram_hashes[is_chain_start], return_inverse=True)[1][
            is_chain_start.cumsum() - 1
        ]

        rank = np.lexsort((positions, doc_ids)).argsort()[row]
        min_rank = np.full(len(row), len(word_ids))
        np.minimum.at(min_rank, ngram_ids, rank)
        is_later = rank > min_rank[ngram_ids]
        starts = positions[row] - offset

        # All n-grams of a suffix contain its seed, so any subset of them merges into one contiguous span.
        for flag, mask in (
            (True, is_later),
            (False, ~is_later & (np.bincount(ngram_ids)[ngram_ids] > 1)),
        ):
            min_start = positions + 1
            max_start = np.full(len(word_ids), -1)
            np.minimum.at(min_start, row[mask], starts[mask])
            np.maximum.at(max_start, row[mask], starts[mask])
            matched = max_start >= 0
            yield _build_match_batch(
                doc_ids[matched],
                min_start[matched],
                max_start[matched] + self.min_words,
                flag,
            )

        seed_group = np.cumsum(~equals_prev[:, self.reach : self.min_words].all(axis=1))
        is_pending = ~is_later & np.isin(seed_group, seed_group[[0, -1]])[row]
        starts = starts[is_pending]
        yield _build_match_batch(
            doc_ids[row[is_pending]],
            starts,
            starts + self.min_words,
            False,
            ngram_hashes[is_pending],
        )

    def _aligned(self, suffixes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return word id and hash matrices with every suffix starting at column ``reach``. Ids are padded with -1."""
        contexts = [
            pc.split_pattern(suffixes[name], " ") for name in ("after", "before")
        ]
        encoded = pa.concat_arrays(
            [context.flatten() for context in contexts]
        ).dictionary_encode()
        rows, columns = [], []
        for context, start, direction in zip(
            contexts, (self.reach, self.reach - 1), (1, -1), strict=True
        ):
            rows.append(pc.list_parent_indices(context).to_numpy())
            columns.append(
                start
                + direction
                * (np.arange(len(rows[-1])) - context.offsets.to_numpy()[rows[-1]])
            )
        vocabulary = encoded.dictionary.to_numpy(False)
        indices = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[indices] > 0
        word_ids = np.full(
            (suffixes.num_rows, self.reach + self.min_words), -1, np.int32
        )
        word_ids[np.concatenate(rows)[is_word], np.concatenate(columns)[is_word]] = (
            indices[is_word]
        )
        return word_ids, _hash_words(vocabulary)[word_ids]

    def _runs_within(self, mask: np.ndarray) -> np.ndarray:
        """Flag the n-grams for which ``mask`` is true at every word, indexed by left offset and suffix."""
        left = np.logical_and.accumulate(mask[:, : self.reach][:, ::-1], axis=1).sum(
            axis=1
        )
        right = np.logical_and.accumulate(mask[:, self.reach :], axis=1).sum(axis=1)
        offsets = np.arange(self.reach + 1)[:, None]
        return (left >= offsets) & (right >= self.min_words - offsets)


def _filter_duplicate_seeds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep rows that share a seed with an adjacent row, plus batch boundary rows, whose match may be in another batch."""
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        same_seed = np.concatenate([[True], seeds[1:] == seeds[:-1], [True]])
        yield batch.filter((same_seed[1:] | same_seed[:-1])[: len(seeds)])


def _resolve_pending_matches(matches: DataFrame) -> DataFrame:
    """Resolve pending n-grams across batches. Each batch emits at most one row per hash, so there are no hot keys."""
    is_resolved = F.col("run_hash").isNull()
    window = Window.partitionBy(
        "run_hash", F.when(is_resolved, F.col("doc_id"))
    ).orderBy("doc_id", "start")
    has_earlier = F.row_number().over(window) > 1
    has_later = F.lead("start").over(window).isNotNull()
    resolved = matches.withColumns(
        {
            "is_later": F.when(is_resolved, F.col("is_later")).otherwise(has_earlier),
            "is_repeated": is_resolved | has_earlier | has_later,
        }
    )
    return resolved.where("is_repeated")


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        rows = map(
            _remove_passages_from_text, chunk["text"].to_pylist(), chunk["matches"]
        )
        yield pa.record_batch(
            [chunk["doc_id"], *map(list, zip(*rows, strict=True))], _RESULT_SCHEMA
        )


def _remove_passages_from_text(text: str | None, matches: pa.ListScalar) -> tuple:
    if not matches.is_valid:
        return len((text or "").encode().split()), 0, 0, [], text
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    starts, ends, is_later = (
        field.to_numpy(False) for field in matches.values.flatten()
    )

    def coverage_mask(selection: np.ndarray | slice) -> np.ndarray:
        start_counts, end_counts = (
            np.bincount(bounds[selection], minlength=len(word_spans) + 1)
            for bounds in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts) > 0

    is_removed = coverage_mask(is_later)
    removed_ranges = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
    spans = [
        (word_spans[start][0], word_spans[end - 1][1])
        for start, end in removed_ranges.tolist()
    ]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    clean_text = "".join(text[start:end] for start, end in batched(boundaries, 2))
    return (
        len(word_spans),
        int(coverage_mask(slice(None)).sum()),
        int(is_removed.sum()),
        spans,
        clean_text,
    )


def _build_match_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_later: bool,
    ngram_hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    hashes = (
        pa.nulls(len(doc_ids), pa.int64()) if ngram_hashes is None else ngram_hashes
    )
    return pa.record_batch(
        [doc_ids, starts, ends, np.full(len(doc_ids), is_later), hashes],
        _MATCHES_SCHEMA,
    )


def _split_words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split() if text.is_valid else []


def _hash_words(words: list[bytes] | np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
