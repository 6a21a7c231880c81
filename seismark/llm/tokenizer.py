"""Encode whole documents using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from seismark.llm.batches import TextBuffer, sizes_to_offsets, translate_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# These limits cap each Python worker's cache of token ids by word at about 45 MB.
MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 32

_BPE_VARIANT_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
_WORD_END_CHARS = ",.\n"
_BYTE_VALUES = np.arange(256)
_IS_WORD_END = np.isin(_BYTE_VALUES, list(_WORD_END_CHARS.encode()))
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# Non-ASCII whitespace starts with one of these lead bytes in UTF-8.
_IS_NON_SPACE_START = (_BYTE_VALUES > ord(" ")) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class TokenBatch:
    """Token spans for concatenated texts; the tokens of text ``i`` start at index ``bounds[i]``.

    ``starts`` and ``ends`` are code point offsets from the start of the first text. When a
    character is split across tokens, each of those tokens spans the whole character.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_to_char_offsets(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte offset to the number of code points that start before it."""
    return sizes_to_offsets((data & 0xC0) != 0x80)


class Encoder:
    """Encodes each text in one call, without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        return self._ids_of(texts.to_arrow().to_pylist())

    def spans(self, texts: TextBuffer) -> TokenBatch:
        """Return the character span of each token."""
        strings = [text.decode() for text in texts.to_arrow().to_pylist()]
        encodings = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        sizes = [len(encoding) for encoding in encodings]
        spans = np.array(
            [span for e in encodings for span in e.offsets], np.int64
        ).reshape(-1, 2)
        text_starts = np.repeat(sizes_to_offsets(list(map(len, strings)))[:-1], sizes)
        return TokenBatch(
            sizes_to_offsets(sizes),
            spans[:, 0] + text_starts,
            spans[:, 1] + text_starts,
        )

    def _ids_of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode() for text in texts]
        ids = [
            e.ids
            for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            list(map(len, ids))
        )


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder that caches ids by word, giving the same output several times faster.

    These tokenizers always split before a space that precedes a word, and between a letter and a
    comma, full stop or line break. A document's ids are therefore the concatenated ids of the words
    between those boundaries. Tokens cover every byte, so offsets can be derived from their lengths.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.memo: dict[bytes, bytes] = {}

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether this encoder gives exact results for the tokenizer definition."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            config["normalizer"] is None
            and config["post_processor"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(map(model.get, _BPE_VARIANT_OPTIONS))
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(
                token["content"].isascii()
                and not set(token["content"]) & set(" " + _WORD_END_CHARS)
                and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
                for token in config["added_tokens"]
            )
        )

    def ids(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        prev_bytes = texts.data[:-1]
        next_bytes = texts.data[1:]
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = translate_bytes(_IS_LETTER, prev_bytes) & translate_bytes(
            _IS_WORD_END, next_bytes
        )
        is_boundary[:-2] |= (prev_bytes == ord(" ")) & translate_bytes(
            _IS_NON_SPACE_START, next_bytes
        )
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)

        words, word_indices = TextBuffer(texts.data, boundaries).distinct()
        cached = list(map(self.memo.get, words))
        encoded = self._encode_words(
            [word for word, ids in zip(words, cached) if ids is None]
        )
        if len(self.memo) + len(encoded) <= MAX_CACHED_WORDS:
            self.memo.update(
                item
                for item in encoded.items()
                if len(item[0]) <= MAX_CACHED_WORD_BYTES
            )
        ids_by_word = pa.array(
            [ids or encoded[word] for word, ids in zip(words, cached)],
            pa.large_binary(),
        )
        packed = TextBuffer.of(ids_by_word.take(word_indices))
        return (
            packed.data.view(np.uint32),
            packed.bounds[np.searchsorted(boundaries, texts.bounds)] // 4,
        )

    def spans(self, texts: TextBuffer) -> TokenBatch:
        ids, bounds = self.ids(texts)
        byte_offsets = sizes_to_offsets(self.token_bytes.take(ids))
        char_offsets = byte_to_char_offsets(texts.data)
        return TokenBatch(
            bounds,
            char_offsets.take(byte_offsets[:-1] + 1) - 1,
            char_offsets.take(byte_offsets[1:]),
        )

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed ids. Space-prefixed words can be encoded as one string."""
        prefixed, unprefixed = [], []
        for word in words:
            has_space = (
                len(word) > 1 and word[0] == ord(" ") and _IS_NON_SPACE_START[word[1]]
            )
            (prefixed if has_space else unprefixed).append(word)
        ids, _ = self._ids_of([*map(b"".join, batched(prefixed, 200)), *unprefixed])
        words = prefixed + unprefixed
        word_offsets = sizes_to_offsets(list(map(len, words)))
        packed_offsets = 4 * np.searchsorted(
            sizes_to_offsets(self.token_bytes.take(ids)), word_offsets
        )
        packed = ids.tobytes()
        return {
            word: packed[start:end]
            for word, (start, end) in zip(words, pairwise(packed_offsets.tolist()))
        }


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that gets the current worker's encoder.

    ``path`` only needs to exist on the driver. It defaults to the byte-level BPE tokenizer in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = tokenizer_file.read_text(encoding="utf-8")
    encoder_cls = ByteLevelEncoder if ByteLevelEncoder.suits(definition) else Encoder
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder and its cache persist too.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = encoder_cls(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder
