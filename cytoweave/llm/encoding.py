"""Encode texts as token ids with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import array
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 600_000
# Designed to detect tokenizers that are sensitive to case, whitespace or a word's surrounding context.
_PROBE_TEXT = " The cat's  HAT,\tisn't\r\nit?! e.g. 3.14 x2 (naïve ΣΟΦΟΣ) 東京 a b J̌ under_score -- end. "


class CachingEncoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens, truncation or padding.

    Tokenizers spend nearly all their time on repeated words. If the tokenizer ignores case and whitespace and splits
    punctuation from words, each distinct word is encoded once and cached. Otherwise, texts are encoded in full.
    """

    def __init__(self, tokenizer_json: str, plain_special_tokens: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_special_tokens
        self._word_ids = _WordIdCache(self._tokenizer)
        added_token_patterns = (
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._delicate = "|".join([r"\pM", *added_token_patterns])

    @property
    def n_ids(self) -> int:
        return self._tokenizer.get_vocab_size()

    @cached_property
    def works_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT, " ".join(added_tokens)])
        return all(map(np.array_equal, self._by_word(probe), self._whole(probe)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the token count of each text. Texts must not be null."""
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.array(ids, np.uint32) for ids in encoded]), np.array(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Lowercasing and splitting off punctuation reduces the number of distinct words. It could create or break a
        # special token, or change how a combining mark composes, so texts containing either are left unchanged.
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(texts), "([a-z])([[:punct:]])", r"\1 \2"
        )
        skip_normalization = pc.match_substring_regex(
            texts, self._delicate, ignore_case=True
        )
        words = pc.ascii_split_whitespace(
            pc.if_else(skip_normalization, texts, normalized)
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = list(
            map(
                self._word_ids.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        _, offsets, ids = (
            pa.array(ids_per_word, pa.large_binary())
            .take(dict_encoded.indices)
            .buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()] // 4
        return np.frombuffer(ids, np.uint32, text_offsets[-1]), np.diff(text_offsets)


class _WordIdCache(dict):
    """Maps words to their token ids, packed as bytes. Only the first `MAX_CACHED_WORDS` distinct words are cached."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode = tokenizer.encode
        self._split = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            ids = [token.id for token in self._split(word)]
        else:
            ids = self._encode(word, add_special_tokens=False).ids
        packed = array.array("I", ids).tobytes()
        if len(self) < MAX_CACHED_WORDS:
            self[word] = packed
        return packed
