"""Encode the same bytes with two tokenizers: A, a byte-level BPE, and B, a SentencePiece model.

SentencePiece prepends a space to every text. A receives that space too, so both cover the same bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmine.llm.buffers import pack, unpack
from reelmine.llm.tokens import (
    TOKEN_ID_DTYPE,
    ByteLevelEncoder,
    WordEncoder,
    byte_level_sizes,
    splits_at_words,
    resolve_tokenizer_path,
    find_word_boundaries,
)

_SPACE, _PIECE_SPACE = ord(" "), "▁"


@dataclass(frozen=True)
class TokenSizes:
    """Byte length of each token of A and B, indexed by token id."""

    a: np.ndarray
    b: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits all token ids, used for binary id columns."""
        return (
            np.dtype("<u2")
            if max(len(self.a), len(self.b)) <= 1 << 16
            else TOKEN_ID_DTYPE
        )


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized definitions of tokenizers A and B."""

    byte_level: str
    piece_model: bytes
    sizes: TokenSizes

    @classmethod
    def load(
        cls, bpe_file: str, sentencepiece_file: str, folder: str | None = None
    ) -> TokenizerPair:
        """Load a ``tokenizers`` file and a SentencePiece model. Neither may merge across words."""
        definition = resolve_tokenizer_path(bpe_file, folder).read_text(
            encoding="utf-8"
        )
        model = resolve_tokenizer_path(sentencepiece_file, folder).read_bytes()
        tokenizer = Tokenizer.from_str(definition)
        pieces = _piece_bytes(SentencePieceProcessor(model_proto=model))
        if not splits_at_words(tokenizer):
            raise ValueError(f"{bpe_file} is not a plain byte-level BPE")
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{sentencepiece_file} has pieces that span several words")
        sizes = TokenSizes(
            byte_level_sizes(tokenizer), np.array([len(piece) for piece in pieces])
        )
        return cls(definition, model, sizes)


class PairEncoder:
    """Encodes texts with both tokenizers. Special token strings are treated as plain text."""

    def __init__(self, pair: TokenizerPair) -> None:
        tokenizer = Tokenizer.from_str(pair.byte_level)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self._a = ByteLevelEncoder(tokenizer)
        self._b = _PieceEncoder(pair.piece_model)
        self._id_type = pair.sizes.id_type

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Return A and B ids per space-prefixed binary text, or ``None`` if B does not round-trip."""
        (a_ids, a_offsets), (b_ids, b_offsets) = self._a.encode(texts), self._b.encode(
            texts
        )
        round_trips = pc.equal(
            self._b.decode(b_ids, b_offsets), texts.cast(pa.binary())
        ).to_pylist()
        encodings = zip(
            np.split(a_ids.astype(self._id_type), a_offsets[1:-1]),
            np.split(b_ids.astype(self._id_type), b_offsets[1:-1]),
        )
        return [
            encoding if is_lossless else None
            for encoding, is_lossless in zip(encodings, round_trips)
        ]


def find_common_split_offsets(text: bytes) -> np.ndarray:
    """Return offsets where splitting the text changes neither tokenization, including both ends."""
    data = np.frombuffer(text, np.uint8)
    return np.r_[
        0, np.flatnonzero(find_word_boundaries(data)[:-1] & (data == _SPACE)), len(data)
    ]


class _PieceEncoder(WordEncoder):
    """SentencePiece word encoder. Each word's leading space is stripped, as the model adds it back."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pieces = pa.array(_piece_bytes(self._processor), pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, piece_offsets = unpack(self._pieces.take(ids), np.uint8)
        return pack(data, piece_offsets[offsets])

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == _SPACE
        return np.r_[False, is_space[1:] & ~is_space[:-1], False]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        space_ids = [self._processor.piece_to_id(_PIECE_SPACE)]
        stripped_words = [word[1:] for word in words.cast(pa.string()).to_pylist()]
        ids_per_word = self._processor.encode(stripped_words, num_threads=1)
        return pa.array(
            [ids or space_ids for ids in ids_per_word], pa.large_list(pa.uint32())
        )


def _piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes of each piece by id, decoding byte-fallback pieces such as ``<0x0A>``."""
    ids = range(processor.get_piece_size())
    pieces = (processor.id_to_piece(i).replace(_PIECE_SPACE, " ") for i in ids)
    return [
        bytes.fromhex(piece[3:5]) if processor.is_byte(i) else piece.encode()
        for i, piece in zip(ids, pieces)
    ]
