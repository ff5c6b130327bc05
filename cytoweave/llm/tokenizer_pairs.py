"""Encode text with both a byte-level BPE tokenizer and a SentencePiece model, tracking each token's byte width."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from cytoweave.arrow import to_list_array

SPACE_MARK = "▁"
BYTE_LEVEL_SPACE = "Ġ"
CACHED_WORDS = 1 << 16

_SPACE_BYTE = ord(" ")
_PLAIN_WORD = re.compile(" ([A-Za-z]+)([.,;:!?]*)")
_MULTIBYTE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
] + [SPACE_MARK.encode()]


class Tokens(NamedTuple):
    """The concatenated tokens of several texts: their ``ids``, ``widths`` in bytes, and ``counts`` per text."""

    ids: np.ndarray
    widths: np.ndarray
    counts: np.ndarray


class TokenizerPair:
    """Tokenizer A, loaded from a ``tokenizers`` JSON string, and B, loaded from a serialized SentencePiece model.

    No special tokens are added, and their strings are encoded as plain text. B is assumed to add its own prefix space.
    """

    def __init__(self, tokenizer_json: str, model_proto: bytes) -> None:
        self._a = Tokenizer.from_str(tokenizer_json)
        self._b = SentencePieceProcessor(model_proto=model_proto)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        bpe_tokenize = self._a.model.tokenize
        self._merged = lru_cache(CACHED_WORDS)(
            lambda word: [token.id for token in bpe_tokenize(word)]
        )
        pieces = self._b.id_to_piece(list(range(len(self._b))))
        self._a_bytes = _decode_byte_level_vocab(
            map(self._a.id_to_token, range(self._a.get_vocab_size()))
        )
        self._b_bytes = pa.array(
            map(_piece_to_bytes, pieces, self._b.is_byte(list(range(len(pieces))))),
            pa.binary(),
        )
        self.splits_at_spaces = self._a_splits_at_spaces() and not any(
            map(re.compile("[^▁]▁").search, pieces)
        )

    def segments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Prefix each non-empty text with a space and split it into segments that can be tokenized independently.

        If both tokenizers split at spaces, a boundary is placed before each space that follows a non-whitespace
        character and is not the text's last byte. Returns all segments and the number of segments per text.
        """
        prefixed = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            is_boundary[1:-1] = (data[1:] == _SPACE_BYTE) & (data[:-1] > _SPACE_BYTE)
            after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
            for space in _MULTIBYTE_SPACES:
                byte_matches = (
                    data.take(after_non_ascii - len(space) + i, mode="clip") == byte
                    for i, byte in enumerate(space)
                )
                is_boundary[
                    after_non_ascii[np.logical_and.reduce(list(byte_matches))]
                ] = False
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.diff(np.searchsorted(boundaries, text_offsets))

    def encode(self, segments: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode segments with A and B. A segment that either fails to round-trip gets no tokens on both sides."""
        texts = [
            segment.decode(errors="replace")
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        a_ids = list(map(self._by_a, texts))
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        sides = [
            (
                np.fromiter(chain.from_iterable(id_lists), np.int32),
                np.fromiter(map(len, id_lists), int),
                vocab,
            )
            for id_lists, vocab in ((a_ids, self._a_bytes), (b_ids, self._b_bytes))
        ]
        decoded_sides = (
            pc.binary_join(to_list_array(vocab.take(ids), counts), b"")
            for ids, counts, vocab in sides
        )
        is_lossless = np.logical_and(
            *(
                pc.equal(decoded.cast(segments.type), segments)
                for decoded in decoded_sides
            )
        )

        def filter_lossless(
            ids: np.ndarray, counts: np.ndarray, vocab: pa.Array
        ) -> Tokens:
            ids = ids[np.repeat(is_lossless, counts)]
            return Tokens(
                ids, pc.binary_length(vocab).to_numpy()[ids], counts * is_lossless
            )

        return filter_lossless(*sides[0]), filter_lossless(*sides[1])

    def _by_a(self, segment: str) -> list[int]:
        """Encode a segment with tokenizer A.

        Pre-tokenization costs twice as much as BPE merging, so it is skipped when it could only separate a word from
        its trailing punctuation.
        """
        word_match = self.splits_at_spaces and _PLAIN_WORD.fullmatch(segment)
        if word_match:
            return self._merged(BYTE_LEVEL_SPACE + word_match[1]) + self._merged(
                word_match[2]
            )
        return self._a.encode(segment, add_special_tokens=False).ids

    def _a_splits_at_spaces(self) -> bool:
        pre_tokenizer = self._a.pre_tokenizer
        added_tokens = self._a.get_added_tokens_decoder().values()
        uses_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        return (
            uses_regex
            and self._a.normalizer is None
            and all(token.special for token in added_tokens)
        )


def _decode_byte_level_vocab(tokens: Iterable[str]) -> pa.Array:
    """Decode byte-level vocabulary tokens to raw bytes.

    These vocabularies map each visible Latin-1 byte to itself, and the rest to consecutive code points from U+0100.
    """
    remapped_bytes = (
        byte
        for byte in range(256)
        if byte == _SPACE_BYTE or not chr(byte).isprintable()
    )
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
    return pa.array(
        (
            token.translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in tokens
        ),
        pa.binary(),
    )


def _piece_to_bytes(piece: str, is_byte: bool) -> bytes:
    return (
        bytes.fromhex(piece[3:-1])
        if is_byte
        else piece.replace(SPACE_MARK, " ").encode()
    )
