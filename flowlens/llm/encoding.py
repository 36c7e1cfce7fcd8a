"""Encode texts to token ids with a `tokenizers` file, caching the ids of each distinct word."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flowlens.llm.words import TokenizedTexts, bounds_of, string_bytes

# Per-worker size limit for the cache of each word's token ids.
REMEMBERED_BYTES = 48 << 20

_WORDS_PER_CALL = 1_024
_SPECIAL_TOKEN = "<[A-Za-z0-9_|/]+>"
# Words with leading but no trailing whitespace can be concatenated without their tokens merging.
_PLAIN_WORD = r"(?s)^[ \n].*[\p{L}!-~]$"


class TextEncoder:
    """Encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across word boundaries, so words are encoded independently and
    cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_word = _supports_wordwise_encoding(json.loads(self._definition))
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.max_id = max(vocabulary.values())
        self._id_type = np.min_scalar_type(self.max_id)
        self._token_bytes = np.zeros(self.max_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered: list[pa.RecordBatch] = []

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._one_by_one(texts)
        words = _pretokenize(texts)
        return words.substitute(self._ids_of(words.vocabulary))

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        word_indices = [np.empty(0, np.int32)]
        id_lists = []
        if self._remembered:
            cached = pa.Table.from_batches(self._remembered)
            cached_indices = pc.index_in(cached["word"], words)
            word_indices.append(cached_indices.drop_null().to_numpy())
            id_lists += cached["ids"].filter(cached_indices.is_valid()).chunks
        cache_misses = np.delete(np.arange(len(words)), np.concatenate(word_indices))
        can_concat = pc.match_substring_regex(words.take(cache_misses), _PLAIN_WORD)
        can_concat = can_concat.to_numpy(zero_copy_only=False)
        cache_has_capacity = (
            sum(batch.nbytes for batch in self._remembered) < REMEMBERED_BYTES
        )
        for mask, encode in (
            (can_concat, self._in_a_row),
            (~can_concat, self._one_by_one),
        ):
            new_words = words.take(cache_misses[mask])
            word_indices.append(cache_misses[mask])
            id_lists.append(encode(new_words))
            if cache_has_capacity and len(new_words):
                self._remembered.append(
                    pa.record_batch({"word": new_words, "ids": id_lists[-1]})
                )
        return pa.concat_arrays(id_lists).take(np.argsort(np.concatenate(word_indices)))

    def _one_by_one(self, texts: pa.Array) -> pa.LargeListArray:
        list_type = pa.large_list(pa.from_numpy_dtype(self._id_type))
        return pa.array(map(self._ids, texts.to_pylist()), list_type)

    def _in_a_row(self, words: pa.Array) -> pa.LargeListArray:
        """Encode `_PLAIN_WORD` matches in concatenated chunks, then split the ids by byte length."""
        data, bounds = string_bytes(words)
        chunks = np.split(data, bounds[_WORDS_PER_CALL:-1:_WORDS_PER_CALL])
        ids = np.concatenate(
            [np.array(self._ids(str(c, "utf-8")), self._id_type) for c in chunks]
        )
        offsets = bounds_of(self._token_bytes[ids]).searchsorted(bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _ids(self, text: str) -> list[int]:
        # A batch of one runs on the task's own thread, and skips the offsets that `encode` tracks.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether tokens preserve the text's bytes and never span a `_pretokenize` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch(_SPECIAL_TOKEN, token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )


def _pretokenize(texts: pa.Array) -> TokenizedTexts:
    """Split where a space or newline follows non-whitespace, or a period or comma follows a-z."""
    data, bounds = string_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    before = data[:-1]
    after = data[1:]
    is_boundary[1:-1] = ((after == 0x20) | (after == 0x0A)) & (before > 0x20)
    # Characters with these UTF-8 lead bytes may be whitespace themselves.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= ((after == ord(".")) | (after == ord(","))) & (
        before - ord("a") < 26
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), offsets.searchsorted(bounds)
    )
