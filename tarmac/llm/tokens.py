"""Batch encoding of texts to token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Iterable
from itertools import batched, count, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tarmac.llm.words import build_byte_class_table, lengths_to_offsets

_SPACE = build_byte_class_table(r"[\x20\x0A]")
_VISIBLE = build_byte_class_table(r"[\x21-\x7E]")
# Lead bytes of the two-byte UTF-8 ranges that contain no whitespace characters.
_LETTER_LEAD = build_byte_class_table(r"[\xC3-\xDF]")
_LETTER = build_byte_class_table(r"[A-Za-z]")
_PUNCTUATION = build_byte_class_table(r'[!"#$%&)*,.:;?]')
_WORDS_PER_RUN, _RUNS_PER_CALL = 64, 8
# The word cache is cleared once it holds more than this many token ids.
_MAX_REMEMBERED_IDS = 3_000_000


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _splits_at_spaces(config: dict) -> bool:
    """Return whether tokens are plain bytes and never span a word and its trailing space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            re.fullmatch(r"[\w<|>/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


class Encoder:
    """Batch encoder that produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    For byte-level tokenizers, ids are cached per word, which avoids most of the tokenization cost.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # The BPE cache outlives the model, so a reused worker would leak memory on every task.
            self._tokenizer.model._resize_cache(0)
        self._by_word = _splits_at_spaces(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return a uint32 array of token ids for each UTF-8 text."""
        if not self._by_word:
            return [self._ids([text]) for text in texts]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.split(ids_per_word.values.to_numpy(), token_offsets[1:-1])

    def _ids(self, texts: Iterable[bytes]) -> np.ndarray:
        """Encode each text independently and return the concatenated token ids."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [[text.decode() for text in texts]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._remembered = pa.array([], pa.large_list(pa.uint32()))

    def _look_up(self, unique_words: pa.Array) -> pa.LargeListArray:
        if len(self._remembered.values) > _MAX_REMEMBERED_IDS:
            self._forget()
        words = unique_words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._rows.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._rows) + np.arange(len(cache_misses))
            self._remember(words[cache_misses].tolist())
        return self._remembered.take(cache_indices)

    def _remember(self, words: list[bytes]) -> None:
        """Encode and cache words, concatenating them for speed where that preserves boundaries."""
        data = b"".join(words)
        word_offsets = lengths_to_offsets(list(map(len, words)))
        continues_run = _word_boundary_mask(data)[word_offsets]
        continues_run[::_WORDS_PER_RUN] = continues_run[-1] = False
        runs = (
            data[start:end]
            for start, end in pairwise(word_offsets[~continues_run].tolist())
        )
        ids = np.concatenate(
            [self._ids(batch) for batch in batched(runs, _RUNS_PER_CALL)]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        self._rows.update(zip(words, count(len(self._rows))))
        new_entries = pa.LargeListArray.from_arrays(token_offsets, ids)
        self._remembered = pa.concat_arrays([self._remembered, new_entries])


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Mark offsets where a space follows a visible character or punctuation follows a letter."""

    def match_byte_class(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = match_byte_class(_VISIBLE)
    is_boundary[2:] |= match_byte_class(_LETTER_LEAD)[:-1]
    is_boundary[:-1] &= match_byte_class(_SPACE)
    is_boundary[1:-1] |= (
        match_byte_class(_LETTER)[:-1] & match_byte_class(_PUNCTUATION)[1:]
    )
    return is_boundary
