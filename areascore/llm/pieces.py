"""Tokenise documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from areascore.llm.corpus import select_keyed_texts
from areascore.llm.tokens import RaggedArray, sizes_to_offsets, split_batches
from areascore.session import register_module_by_value

register_module_by_value(__name__)

PIECE_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids binary"
)
# Each worker clears its token id cache once it exceeds this many words (about 25 bytes each).
REMEMBERED_WORDS = 1_500_000
_BATCH_TEXT_BYTES = 2_200_000
_WORDS_PER_CALL = 500


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], False, False
    )
    return np.array(encoding.ids, "<u4")


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    ids = [_encode(tokenizer, text) for text in texts.cast(pa.binary()).to_pylist()]
    return RaggedArray(
        np.concatenate(ids), sizes_to_offsets(np.array([len(row) for row in ids]))
    )


class _WordEncoder:
    """Encodes texts word by word, caching the token ids of each distinct word."""

    def __init__(self, tokenizer: Tokenizer):
        # Words are encoded in batches, delimited by a newline that has its own token id.
        tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        id_dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())
        self._ids = RaggedArray(np.empty(0, id_dtype), np.zeros(1, np.int32))

    def _learn(self, words: pa.Array) -> None:
        word_batches = (
            b"\n".join([*words[start : start + _WORDS_PER_CALL].to_pylist(), b""])
            for start in range(0, len(words) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [_encode(self._tokenizer, batch) for batch in word_batches]
        )
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        values = self._ids.values
        offsets = self._ids.offsets
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words)) + len(values)
        self._ids = RaggedArray(
            np.append(values, ids[~is_delimiter].astype(values.dtype)),
            np.append(offsets, end_offsets.astype(offsets.dtype)),
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Look up each word's cache row by hash, encoding and caching any missing words."""
        if len(self._ids) > REMEMBERED_WORDS:
            self._forget()
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        digests = map(
            xxhash.xxh3_64_intdigest,
            dict_encoded.dictionary.to_numpy(zero_copy_only=False),
        )
        hashes, first_indices, inverse = np.unique(
            np.fromiter(digests, np.uint64), return_index=True, return_inverse=True
        )
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, "right")
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._rows = np.insert(
            self._rows, positions[is_new], len(self._ids) + np.arange(is_new.sum())
        )
        self._learn(dict_encoded.dictionary.take(first_indices[is_new]))
        return self._rows[positions + is_new.cumsum() - is_new][inverse][
            dict_encoded.indices.to_numpy()
        ]

    def __call__(self, texts: pa.Array) -> RaggedArray:
        word_lists = pc.ascii_split_whitespace(texts)
        cache_rows = self._rows_of(word_lists.flatten())
        word_tokens = self._ids.take(cache_rows)
        return RaggedArray(
            word_tokens.values.astype("<u4"),
            word_tokens.offsets[word_lists.offsets.to_numpy()],
        )


def _tokenise_and_split(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    capacity: int,
    end_id: int,
    wordwise: bool,
) -> Iterator[pa.RecordBatch]:
    # Cache the encoder in the broadcast value: each worker process reuses its copy across tasks.
    if "encoder" not in (worker_state := shared.value):
        tokenizer = Tokenizer.from_str(worker_state["definition"])
        worker_state["encoder"] = (
            _WordEncoder(tokenizer) if wordwise else partial(_encode_texts, tokenizer)
        )
    for docs in split_batches(batches, _BATCH_TEXT_BYTES):
        encoded = worker_state["encoder"](docs["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
        doc_lengths = encoded.sizes() + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * capacity, capacity
        )
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(ids.itemsize * piece_lengths).astype(np.int32), ids),
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "text_hash": docs["text_hash"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(doc_idx), [None, *buffers]
                ),
            }
        )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    wordwise: bool = False,
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    The output follows PIECE_SCHEMA: ``start`` is the piece's token offset in the document and
    ``ids`` holds little-endian uint32 values. Null or empty text yields one piece containing only
    ``end_id``. A null doc_id stays null.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and is only read on the driver. If the tokenizer
    splits on whitespace and discards it, ``wordwise`` produces the same ids much faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    split_fn = partial(
        _tokenise_and_split,
        shared=tokenizer_broadcast,
        capacity=capacity,
        end_id=end_id,
        wordwise=wordwise,
    )
    return select_keyed_texts(docs).mapInArrow(split_fn, PIECE_SCHEMA)
