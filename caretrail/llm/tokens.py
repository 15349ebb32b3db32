"""Tokenize text with a fixed public vocabulary. Token ids are stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.arrays import (
    to_binary_array,
    byte_view,
    hash_values,
    lengths_to_offsets,
    concat_ranges,
    iter_row_ranges,
    sliced_udf,
    iter_slices,
)

ID_TYPE = "<u4"
TEXT_BYTES_PER_SLICE = 2 << 20
MAX_CACHED_FRAGMENTS = 1_000_000
MAX_CACHED_IDS = 8_000_000
BYTES_PER_CALL = 1 << 15
WORDS_PER_TEXT = 100

# Pre-tokenization pattern that byte-level BPE rank files expect to be applied before merging.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Detects tokenizers that add a prefix or merge across words: their ids change when this text is split.
SPLIT_PROBE_TEXT = (
    "It's one of the 12 cafés, e.g.  in New York...\n\n  (see example.com), she said."
)


class Vocabulary:
    """A vocabulary loaded from a ``tokenizers`` ``.json`` file or a ``.tiktoken`` rank file.

    Relative paths are resolved against ``TOKENIZER_DIR``, if set. The file content is serialized with
    the tasks, so the file only needs to exist on the driver.
    """

    def __init__(self, path: str):
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        self.name = file.name
        self._content = file.read_text(encoding="utf-8")

    def pieces(self) -> dict[bytes, int]:
        """Parse a rank file into a mapping from token bytes to token id."""
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, self._content.splitlines())
        }

    def encoder(self) -> Encoder:
        """Create an encoder with an empty cache."""
        return (
            _TiktokenEncoder(self.pieces())
            if self.name.endswith(".tiktoken")
            else _JsonEncoder(self._content)
        )

    def shared_encoder(self) -> Callable[[], Encoder]:
        """Return a getter that lets a job's tasks share one lazily created encoder per worker process."""
        # Broadcasts pickle classes by reference, so broadcast an empty holder that contains none of our classes.
        encoder_cache = SparkSession.active().sparkContext.broadcast({})

        def get_encoder() -> Encoder:
            if "encoder" not in encoder_cache.value:
                encoder_cache.value["encoder"] = self.encoder()
            return encoder_cache.value["encoder"]

        return get_encoder


def token_ids(
    text: Column | str, vocabulary: Vocabulary, end_id: int, lower_ascii: bool = False
) -> Column:
    """Return the token ids of the full text followed by ``end_id``. Null text is treated as empty."""
    get_encoder = vocabulary.shared_encoder()

    def make_encode_fn():
        encoder = get_encoder()
        return lambda texts: to_binary_array(
            *encoder.encode(pc.ascii_lower(texts) if lower_ascii else texts, end_id)
        )

    return sliced_udf(make_encode_fn, "binary", TEXT_BYTES_PER_SLICE)(text)


def count_token_ids(df: DataFrame, n_ids: int) -> np.ndarray:
    """Count the occurrences of each token id in the ``ids`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for values in iter_slices(batch["ids"] for batch in batches):
            counts += np.bincount(byte_view(values, ID_TYPE)[0], minlength=n_ids)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    return merge_partial_counts(
        df.select("ids").mapInArrow(count_partition, "id long, n long"), n_ids
    )


def merge_partial_counts(partial_counts: DataFrame, n_ids: int = 1) -> np.ndarray:
    """Sum ``n`` by ``id`` into an array of at least ``n_ids`` elements, bounded by the vocabulary size."""
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), n_ids).astype(
        np.int64
    )


class Encoder:
    """A tokenizer wrapper that produces identical ids while caching the result for each distinct text fragment.

    Texts are split where no token can span the boundary: before a space that follows a visible character, and
    between a letter and a period or comma. Most fragments repeat, so caching saves over 90% of the work.
    """

    def __init__(self, has_word_marker: np.ndarray, marks_ends: bool):
        self.n_ids = len(has_word_marker)
        self._marked = has_word_marker
        self._marks_ends = marks_ends
        self._may_cut = True
        self._forget()
        split_ids = self.encode(pa.array([SPLIT_PROBE_TEXT]), 0)[0][:-1].tolist()
        self._may_cut = [split_ids] == self._tokenize([SPLIT_PROBE_TEXT])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offset of each text."""
        content, offsets = byte_view(texts)
        splits = (
            _find_safe_split_points(content)
            if self._may_cut
            else np.zeros(len(content) + 1, bool)
        )
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        starts, lengths = self._remember(to_binary_array(content, splits))
        bounds = lengths_to_offsets(lengths)[splits.searchsorted(offsets)]
        return np.insert(
            self._ids[concat_ranges(starts, lengths)], bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self._known, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, ID_TYPE),
            np.zeros(1, np.int64),
        )
        self._hashes, self._place_by_hash = np.zeros(0, np.uint64), np.zeros(
            0, np.int32
        )

    def _remember(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache any new fragments, then return each fragment's start offset and length in the cached ids."""
        if len(self._known) > MAX_CACHED_FRAGMENTS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        encoded = fragments.dictionary_encode()
        hashes = hash_values(encoded.dictionary)
        order = hashes.argsort()
        distinct = encoded.dictionary.take(order)
        hashes = hashes[order]

        hash_positions = self._hashes.searchsorted(hashes)
        is_new = np.ones(len(hashes), bool)
        cache_indices = np.zeros(len(hashes), np.int64)
        if len(self._known):
            cache_indices[order] = self._place_by_hash.take(hash_positions, mode="clip")
            is_new = pc.not_equal(
                self._known.take(cache_indices[order]), distinct
            ).to_numpy(zero_copy_only=False)

        new_fragments = distinct.filter(is_new)
        new_indices = cache_indices[order[is_new]] = len(self._known) + np.arange(
            len(new_fragments)
        )
        ids, lengths = self._learn(new_fragments.cast(pa.string()))
        self._hashes = np.insert(self._hashes, hash_positions[is_new], hashes[is_new])
        self._place_by_hash = np.insert(
            self._place_by_hash, hash_positions[is_new], new_indices
        )
        self._known, self._ids = pa.concat_arrays(
            [self._known, new_fragments]
        ), np.concatenate([self._ids, ids])
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + lengths.cumsum()]
        )

        codes = encoded.indices.to_numpy().astype(np.intp)
        starts = self._offsets[cache_indices]
        return starts.take(codes), (self._offsets[cache_indices + 1] - starts).take(
            codes
        )

    def _learn(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize fragments and return their concatenated ids and per-fragment token counts."""
        is_plain_word = pc.match_substring_regex(fragments, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        chunks = [self._each([])]
        for mask, tokenize in (
            (~is_plain_word, self._each),
            (is_plain_word, self._together),
        ):
            group = fragments.filter(mask)
            texts = group.to_numpy(zero_copy_only=False).tolist()
            chunks += [
                tokenize(texts[start:end])
                for start, end in iter_row_ranges(byte_view(group)[1], BYTES_PER_CALL)
            ]
        ids, lengths = map(np.concatenate, zip(*chunks))
        input_order = is_plain_word.argsort(kind="stable").argsort()
        return (
            ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[input_order], lengths[input_order]
                )
            ],
            lengths[input_order],
        )

    def _each(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenize(fragments)
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), np.fromiter(
            map(len, encoded), np.int64
        )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate plain words to tokenize them faster, then split the ids at word-boundary markers."""
        ids, _ = self._each(
            [
                "".join(words[i : i + WORDS_PER_TEXT])
                for i in range(0, len(words), WORDS_PER_TEXT)
            ]
        )
        boundaries = np.flatnonzero(self._marked[ids])
        if len(boundaries) != len(words) or not self._may_cut:
            return self._each(words)
        return ids, (
            np.diff(boundaries, prepend=-1)
            if self._marks_ends
            else np.diff(boundaries, append=len(ids))
        )


class _JsonEncoder(Encoder):
    def __init__(self, content: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        has_word_marker = np.zeros(max(vocab.values()) + 1, bool)
        has_word_marker[list(vocab.values())] = [
            token.endswith(suffix) if suffix else token.startswith("Ġ")
            for token in vocab
        ]
        super().__init__(has_word_marker, marks_ends=bool(suffix))

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _TiktokenEncoder(Encoder):
    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        has_word_marker = np.zeros(max(ranks.values()) + 1, bool)
        has_word_marker[list(ranks.values())] = [
            token.startswith(b" ") for token in ranks
        ]
        super().__init__(has_word_marker, marks_ends=False)

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, texts))


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return a mask over all UTF-8 byte boundaries, including both ends, flagging those no token can span."""
    before, after = content[:-1], content[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter[1:] |= (before[:-1] == 0xC3) & ((before[1:] | 0x20) != 0xB7)
    splits = np.zeros(len(content) + 1, bool)
    splits[1:-1] = (is_visible & (after == ord(" "))) | (
        is_letter & ((after == ord(".")) | (after == ord(",")))
    )
    return splits
