"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gaugeflow.llm.batches import Rows, document_id, map_slices, sanitized_text

TOKEN_BYTES = 4
REMEMBERED_WORDS = 1_350_000
WORD_BATCH_SIZE = 128

# Separates words that are encoded in a single call; chosen because it rarely occurs in real text.
WORD_SEPARATOR = b" \x01 "


class TokenEncoder:
    """Encode texts as packed token ids, either whole or word by word using a cache."""

    def __init__(self, tokenizer: Tokenizer, word_cache: dict[bytes, bytes]) -> None:
        self.tokenizer, self.known = tokenizer, word_cache
        (self.divider,) = self.whole([WORD_SEPARATOR])

    def whole(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [_pack_ids(encoding.ids) for encoding in encodings]

    def word_by_word(self, texts: list[bytes]) -> list[bytes]:
        # Evict the newest cache entries first, since frequent words tend to be cached early.
        while len(self.known) > REMEMBERED_WORDS:
            self.known.popitem()
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        dict_encoded = words.values.dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        token_ids = list(map(self.known.get, unique_words))
        cache_misses = (index for index, ids in enumerate(token_ids) if ids is None)
        while indices := list(islice(cache_misses, WORD_BATCH_SIZE)):
            new_words = unique_words[indices].tolist()
            for index, word, ids in zip(indices, new_words, self._together(new_words)):
                self.known[word] = token_ids[index] = ids
        ids_per_word = pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)
        ids_per_text = pa.ListArray.from_arrays(words.offsets, ids_per_word)
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _together(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids, encoding all words as one text to avoid per-text overhead.

        Falls back to encoding words individually unless the separator id occurs once per word.
        """
        if len(self.divider) == TOKEN_BYTES:
            (joined,) = self.whole([WORD_SEPARATOR.join([*words, b""])])
            is_separator = np.frombuffer(joined, "<u4") == np.frombuffer(
                self.divider, "<u4"
            )
            ends = (np.flatnonzero(is_separator) * TOKEN_BYTES).tolist()
            if len(ends) == len(words):
                boundaries = pairwise([-TOKEN_BYTES, *ends])
                return [
                    joined[prev_end + TOKEN_BYTES : end] for prev_end, end in boundaries
                ]
        return self.whole(words)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    piece_tokens: int,
    eos_id: int = 0,
    word_by_word: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` per piece.

    Each document is tokenized, terminated with ``eos_id`` and split if it exceeds ``piece_tokens``.
    ``ids`` holds little-endian unsigned 32-bit integers. Null or empty text yields only ``eos_id``.
    Duplicate rows and rows with null ids are tokenized like any other. Empty input produces no
    rows, and other columns are ignored.

    ``word_by_word`` is several times faster because each worker encodes a word only once. It gives
    the same ids if and only if the tokenizer drops whitespace and no token spans whitespace.
    """
    sc = documents.sparkSession.sparkContext
    # Worker processes reuse broadcast values, so the word cache persists across tasks.
    encoder_state = sc.broadcast((Tokenizer.from_file(tokenizer_file), {}))
    piece_bytes = piece_tokens * TOKEN_BYTES

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Rows:
        # Each task has one core, and every extra thread would allocate its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TokenEncoder(*encoder_state.value)
        encode = encoder.word_by_word if word_by_word else encoder.whole
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
            ):
                for index, piece in enumerate(
                    _split_bytes(ids + _pack_ids([eos_id]), piece_bytes)
                ):
                    extent = index * piece_tokens, len(piece) // TOKEN_BYTES
                    yield doc_id, index, *extent, zlib.crc32(piece), (
                        piece if with_ids else None
                    )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    texts = documents.select(
        document_id(), sanitized_text().cast("binary").alias("text")
    )
    pieces = map_slices(texts, tokenize_batches, schema)
    return pieces if with_ids else pieces.drop("ids")


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_bytes(data: bytes, size: int) -> Iterator[bytes]:
    return (data[start : start + size] for start in range(0, len(data), size))
