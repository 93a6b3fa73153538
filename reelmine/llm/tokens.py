"""Encode texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmine.llm.buffers import lengths_to_offsets, pack, rebatch_by_bytes, unpack

#: Element dtype of the binary ``token_ids`` output columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 3 << 20
_CALL_BYTES = 4096
# Limits of the per-worker word cache: maximum number of entries and maximum word length in bytes.
_REMEMBERED_WORDS = 500_000
_REMEMBERED_WORD_BYTES = 32


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return a tokenizer file's path, resolving relative names in ``folder`` or ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition and its end-of-document token id."""

    definition: str
    end_id: int
    #: The smallest dtype that fits every token id, used in shuffles and files.
    storage_type: np.dtype

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load the tokenizer file located by ``resolve_tokenizer_path``."""
        if not 0 <= end_id < 1 << 32:
            raise ValueError(f"end_id must be an unsigned 32-bit number, got {end_id}")
        definition = resolve_tokenizer_path(name, folder).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition, end_id, np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE
        )


class TaskEncoder:
    """Encodes documents inside Spark tasks. Executors do not need a copy of the tokenizer file.

    The definition is broadcast; it is a few megabytes regardless of corpus size. Workers reuse
    broadcast values across tasks, so the encoder built from it is cached in that value too.
    """

    def __init__(self, spark_context: SparkContext, vocabulary: Vocabulary) -> None:
        self._shared = spark_context.broadcast({"definition": vocabulary.definition})
        self._end_id = vocabulary.end_id
        self.storage_type = vocabulary.storage_type

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode ``doc_id, text`` rows, yielding batches of doc ids, token ids and offsets.

        Each text is encoded without truncation, padding or added special tokens, and followed by
        the end-of-document id.
        """
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            tokenizer = Tokenizer.from_str(worker_cache["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encoder_cls = (
                ByteLevelEncoder if splits_at_words(tokenizer) else _TextEncoder
            )
            worker_cache["encoder"] = encoder_cls(tokenizer)
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            ids, offsets = worker_cache["encoder"].encode(batch["text"])
            terminated_ids = np.insert(
                ids.astype(self.storage_type), offsets[1:], self._end_id
            )
            yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))


class _TextEncoder:
    """Passes each text to the tokenizer unchanged."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode_batch = self._tokenizer.encode_batch_fast
        ids_per_text = [
            np.array(
                encode_batch([text], add_special_tokens=False)[0].ids, TOKEN_ID_DTYPE
            )
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            np.array([len(ids) for ids in ids_per_text])
        )


class WordEncoder(ABC):
    """Deduplicates words before tokenizing them and caches their token ids.

    Only valid for tokenizers that never merge across word boundaries, so that a text's ids are the
    concatenation of its words' ids. Most words in a corpus are repeats, which makes this much faster.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    @abstractmethod
    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a word boundary mask over all UTF-8 byte offsets, including both ends."""

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = unpack(texts, np.uint8)
        is_boundary = self._find_cuts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Arrow builds a hash table from the second argument, so pass the smaller set there.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if not len(misses):
            return self._ids.take(cache_indices)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices)
        cacheable = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= _REMEMBERED_WORD_BYTES
        )
        if len(to_cache := cacheable[: _REMEMBERED_WORDS - len(self._words)]):
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words.take(to_cache)]),
                pa.concat_arrays([self._ids, new_ids.take(to_cache)]),
            )
        return ids


class ByteLevelEncoder(WordEncoder):
    """Word encoder for byte-level BPE tokenizers that satisfy ``splits_at_words``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._texts = _TextEncoder(tokenizer)
        self._token_bytes = byte_level_sizes(tokenizer)

    def _find_cuts(self, data: np.ndarray) -> np.ndarray:
        return find_word_boundaries(data)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch many words per tokenizer call, then split the ids by word using token byte lengths."""
        data, offsets = unpack(words, np.uint8)
        is_chunk_start = ~find_word_boundaries(data)[offsets] | (
            np.diff(offsets // _CALL_BYTES, prepend=0) > 0
        )
        ids, _ = self._texts.encode(pack(data, offsets[is_chunk_start]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)


def byte_level_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level tokens use one character per byte."""
    vocab = tokenizer.get_vocab()
    sizes = np.zeros(max(vocab.values()) + 1, np.int64)
    sizes[list(vocab.values())] = [len(token) for token in vocab]
    return sizes


def _build_byte_flag_table(**byte_sets: bytes) -> bytes:
    """Build a translation table mapping each byte to a bitmask (1, 2) of the sets containing it."""
    flagged_sets = list(zip((1, 2), byte_sets.values()))
    return bytes(
        sum(flag for flag, byte_set in flagged_sets if byte in byte_set)
        for byte in range(256)
    )


# Two adjacent bytes are split if the first's "before" flags and the second's "after" flags overlap.
_BEFORE_SPLIT_FLAGS = _build_byte_flag_table(
    visible=bytes(range(0x21, 0x100)),
    alphanumeric=(string.ascii_letters + string.digits).encode(),
)
_AFTER_SPLIT_FLAGS = _build_byte_flag_table(
    space=string.whitespace.encode(), stop=b".,;:!?"
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_FLAGS = _build_byte_flag_table(wide=b"\x80\x81\x9a\xa0\xc2")


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pre-tokenizer always splits.

    It splits before whitespace that follows a visible character, and before punctuation such as a
    period or comma that follows a letter or digit. The first and last offsets are always false.
    """
    raw_bytes = data.tobytes()
    before_flags, after_flags, wide_space_flags = (
        np.frombuffer(raw_bytes.translate(table), np.uint8)
        for table in (_BEFORE_SPLIT_FLAGS, _AFTER_SPLIT_FLAGS, _WIDE_SPACE_FLAGS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before_flags[:-1] & after_flags[1:]
    is_boundary[2:-1] &= (wide_space_flags[:-2] == 0) | (data[1:-1] < 0x80)
    return is_boundary


def splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE that encodes every byte, one word at a time."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            and not any(token.content.encode().translate(_AFTER_SPLIT_FLAGS))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
