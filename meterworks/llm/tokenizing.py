"""Tokenize text using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterworks.executors import Batches, Columns, map_batches
from meterworks.llm.arrays import sizes_to_offsets, pack, unpack
from meterworks.llm.batches import chunks, batch_to_columns
from meterworks.llm.words import Words

# Size limit of each worker's word-to-ids cache, and the number of slots in its hash table.
_CACHE_BYTES = 40 << 20
_CACHE_SLOTS = 1 << 22
_WORDS_PER_REQUEST = 512

# A sentinel that rarely occurs in real text, used to delimit the words in a single tokenizer call.
_WORD_SEPARATOR = b" \x01 "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file on the driver. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer definition and its end-of-document token id.

    Set ``by_word`` only if the tokenizer discards whitespace and never uses context across it. Each worker
    then tokenizes each distinct word once, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    id_count: int
    by_word: bool

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Tokenization":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max(end_id, *ids, *(token["id"] for token in config["added_tokens"]))
        return cls(definition, end_id, max_id + 1, by_word)

    @property
    def id_type(self) -> str:
        return "<u2" if self.id_count <= 1 << 16 else "<u4"

    @cached_property
    def _encoder(self) -> "_Encoder":
        """The per-worker encoder, created lazily, reused across tasks and released with the broadcast variable."""
        return _Encoder(self)


def tokenize(df: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Replace the binary ``text`` column with ``ids``: its token ids plus the end id, packed as ``id_type``."""
    tokenization_bc = df.sparkSession.sparkContext.broadcast(tokenization)

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, limit=1 << 20):
            yield batch_to_columns(chunk) | {
                "ids": tokenization_bc.value._encoder.encode(chunk["text"].to_pylist())
            }

    return map_batches(
        df,
        tokenize_partition,
        f"{df.drop('text').schema.toNullable().toDDL()}, ids binary",
    )


class _Encoder:
    def __init__(self, tokenization: Tokenization):
        # A task gets one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = tokenization.end_id
        self._id_type = tokenization.id_type
        self._by_word = tokenization.by_word
        self._tokenizer = Tokenizer.from_str(tokenization.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids, _ = self._text_by_text([_WORD_SEPARATOR])
        # Empty slots point to entry 0, a placeholder that matches no word.
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._known_words = self._known_ids = pa.array([b""])

    def encode(self, texts: list[bytes]) -> pa.Array:
        ids, offsets = (
            self._word_by_word(texts) if self._by_word else self._text_by_text(texts)
        )
        return pack(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    def _text_by_text(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), self._id_type
        ), sizes_to_offsets(list(map(len, id_lists)))

    def _word_by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize using the word cache, looking up each word by hash and comparing bytes to detect collisions."""
        words = Words(texts)
        word_bytes = words.spellings()
        slots = words.hashes().view(np.int64) & (_CACHE_SLOTS - 1)
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known_words.take(entries), word_bytes)
        )
        empty_slot_misses = misses[entries[misses] == 0]

        uncached = word_bytes.take(misses).dictionary_encode()
        entries[misses] = len(self._known_words) + uncached.indices.to_numpy()
        new_ids = map(
            self._ask,
            batched(
                uncached.dictionary.to_numpy(zero_copy_only=False), _WORDS_PER_REQUEST
            ),
        )
        all_ids = _joined(self._known_ids, *new_ids)
        # The cache needs no eviction because frequent words tend to appear early.
        if self._known_words.nbytes + all_ids.nbytes < _CACHE_BYTES:
            self._known_words, self._known_ids = (
                _joined(self._known_words, uncached.dictionary),
                all_ids,
            )
            self._slots[slots[empty_slot_misses]] = entries[empty_slot_misses]
        ids, word_offsets = unpack(all_ids.take(entries), self._id_type)
        return ids, word_offsets[words.bounds]

    def _ask(self, words: Sequence[bytes]) -> pa.Array:
        """Return each word's packed ids, tokenizing all words as one text unless the separator is ambiguous."""
        ids, _ = self._text_by_text([_WORD_SEPARATOR.join([b"", *words, b""])])
        separator_indices = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(separator_indices) != len(words) + 1:
            return pack(*self._text_by_text(words))
        return pack(
            np.delete(ids, separator_indices),
            separator_indices - np.arange(len(separator_indices)),
        )


def _joined(*arrays: pa.Array) -> pa.Array:
    # Use the system pool: Arrow's default allocator is slow to release the large arrays being replaced.
    return pa.concat_arrays(arrays, pa.system_memory_pool())
