"""Exact tokenisation that minimises the text passed through the tokenizer's merge step.

Texts are split into pre-tokens at boundaries that no token can span. Each vocabulary string is
encoded up front, and those that encode to a single token are stored in a lookup table.
Pre-tokens in that table skip merging. The rest are deduplicated, encoded by the underlying
tokenizer library and cached.

If splitting cannot be verified as safe for a tokenizer, texts are encoded whole, which is slower
but still exact.
"""

from __future__ import annotations

import json
import os
import re
import string
import sys
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgersieve.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
)
from ledgersieve.llm.words import SPACE, WHITE_SPACE

# Each slice is matched against the entire cache, so slices must be large to amortise the cost.
TOKENIZER_SLICE_BYTES = 3 << 20
CACHE_BYTES = 8 << 20
STRINGS_PER_CALL = 2048
ID_LIST_TYPE = pa.list_(pa.uint32())
# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _byte_membership_mask(content: np.ndarray, members: bytes) -> np.ndarray:
    table = bytes(byte in members for byte in range(256))
    return np.frombuffer(content.tobytes().translate(table), bool)


class _SentencePiece:
    """Backend for ``.model`` files. A pre-token is a run of spaces plus the following word."""

    def __init__(self, content: bytes, cuts_texts: bool) -> None:
        self._library = SentencePieceProcessor(model_proto=content)
        self._cuts_texts = cuts_texts

    def _pieces(self) -> list[str]:
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        return [piece.replace(SPACE_MARK, " ") for piece in pieces]

    def vocabulary(self) -> list[str]:
        """Return the pieces that could be a pre-token."""
        return [piece for piece in self._pieces() if piece.startswith(" ")]

    def cuts_are_safe(self) -> bool:
        """Check that normalisation only prepends a space and no piece spans a split point."""
        characters = map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
        probe = f"  {''.join(characters)}  "
        pieces = self._pieces()
        return (
            self._library.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
            and " " in pieces
            and not any(re.search("[^ ] ", piece) for piece in pieces)
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        prefix = pc.if_else(pc.equal(texts, empty), empty, space)
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        content, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(prefix, normalized, empty)
        )
        split_mask = np.zeros(len(content) + 1, bool)
        split_mask[1:-1] = (content[1:] == SPACE) & (content[:-1] != SPACE)
        return content, offsets, split_mask

    def merge(self, strings: list[str]) -> pa.Array:
        if not self._cuts_texts:
            return pa.array(self._library.encode(strings, num_threads=1), ID_LIST_TYPE)
        # SentencePiece adds the leading space back, unless the input is empty.
        encoded = self._library.encode([text[1:] for text in strings], num_threads=1)
        space_ids = [self._library.piece_to_id(SPACE_MARK)]
        return pa.array([ids or space_ids for ids in encoded], ID_LIST_TYPE)


class _ByteLevel:
    """Backend for ``.json`` files. Splits only where the byte-level regex is guaranteed to."""

    def __init__(self, content: bytes) -> None:
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = list(self._library.get_added_tokens_decoder().values())

    def vocabulary(self) -> list[str]:
        return [
            self._library.decode([token_id])
            for token_id in range(self._library.get_vocab_size())
        ]

    def cuts_are_safe(self) -> bool:
        config = json.loads(self._library.to_str())
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return (
            config["normalizer"] is None and required.items() <= pre_tokenizer.items()
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        content, offsets = get_bytes_and_offsets(texts)
        before, after = content[:-1], content[1:]
        split_mask = np.zeros(len(content) + 1, bool)
        split_mask[1:-1] = _byte_membership_mask(after, WHITE_SPACE.encode()) & (
            before > SPACE
        )
        # Non-ASCII whitespace in UTF-8 starts with C2 (two bytes) or E1 to E3 (three bytes).
        split_mask[2:] &= content[:-1] != 0xC2
        split_mask[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
        ends_word = _byte_membership_mask(
            before, (string.ascii_letters + string.digits).encode()
        )
        split_mask[1:-1] |= ends_word & _byte_membership_mask(
            after, string.punctuation.encode()
        )
        if self._added:
            # The library matches added tokens before splitting, so keep texts containing them whole.
            added_pattern = "|".join(re.escape(token.content) for token in self._added)
            for text_idx in np.flatnonzero(
                pc.match_substring_regex(texts, added_pattern)
            ):
                split_mask[offsets[text_idx] : offsets[text_idx + 1]] = False
        return content, offsets, split_mask

    def merge(self, strings: list[str]) -> pa.Array:
        encoded = self._library.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(strings)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts), pa.array(encoded.ids, pa.uint32())
        )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its verified properties, serialised with each task.

    Attributes:
        cuts_texts: Whether texts can safely be split into pre-tokens.
        whole_tokens: JSON mapping each string that encodes to a single token to its token id.
    """

    content: bytes
    suffix: str
    cuts_texts: bool = False
    whole_tokens: str = "{}"

    def open(self) -> _SentencePiece | _ByteLevel:
        if self.suffix == ".model":
            return _SentencePiece(self.content, self.cuts_texts)
        if self.suffix == ".json":
            return _ByteLevel(self.content)
        raise ValueError(
            f"A tokenizer is a .model or a .json file, not {self.suffix!r}."
        )


@lru_cache(maxsize=4)
def _build_verified_vocabulary(content: bytes, suffix: str) -> Vocabulary:
    unverified = Vocabulary(content, suffix)
    if not unverified.open().cuts_are_safe():
        return unverified
    backend = Vocabulary(content, suffix, cuts_texts=True).open()
    strings = backend.vocabulary()
    encoded = backend.merge(strings).to_pylist()
    whole_tokens = {
        text: ids[0] for text, ids in zip(strings, encoded) if len(ids) == 1
    }
    return Vocabulary(content, suffix, True, json.dumps(whole_tokens))


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizers`` or SentencePiece file and build its single-token lookup table.

    The file is only needed on the machine that submits the job.
    """
    return _build_verified_vocabulary(Path(path).read_bytes(), Path(path).suffix)


class Encoder:
    """Batch encoder that matches the tokenizer library's output, without adding special tokens."""

    def __init__(
        self, vocabulary: Vocabulary, remembered_bytes: int = CACHE_BYTES
    ) -> None:
        whole_tokens = json.loads(vocabulary.whole_tokens)
        self._library = vocabulary.open()
        self._cuts_texts = vocabulary.cuts_texts
        self._remembered_bytes = remembered_bytes
        self._whole = pa.array(list(whole_tokens), pa.binary())
        self._merged = pa.array([], pa.binary())
        # Token ids for the single-token strings, followed by those for the cached strings.
        self._ids = pa.array(
            [[token_id] for token_id in whole_tokens.values()], ID_LIST_TYPE
        )

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self._cuts_texts:
            return texts.cast(pa.binary()), np.arange(len(texts) + 1)
        content, offsets, split_mask = self._library.cut(texts)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        return to_binary_array(content, split_offsets), np.searchsorted(
            split_offsets, offsets
        )

    def _merge(self, strings: pa.Array) -> np.ndarray:
        """Encode any uncached strings and return each string's index into ``_ids``."""
        while self._merged.nbytes > self._remembered_bytes:
            # Frequent strings tend to be cached early, so evict the newer half.
            self._merged = self._merged[: len(self._merged) // 2]
        num_cached = len(self._merged)
        dict_array = pa.concat_arrays([self._merged, strings]).dictionary_encode()
        ids = [self._ids[: len(self._whole) + num_cached]]
        for start in range(num_cached, len(dict_array.dictionary), STRINGS_PER_CALL):
            uncached = dict_array.dictionary.slice(start, STRINGS_PER_CALL).cast(
                pa.string()
            )
            ids.append(self._library.merge(uncached.to_pylist()))
        self._merged, self._ids = dict_array.dictionary, pa.concat_arrays(ids)
        return dict_array.indices.to_numpy()[num_cached:] + len(self._whole)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's index into ``_ids`` and the token count per text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        matches = pc.index_in(pre_tokens, self._whole)
        indices = matches.fill_null(-1).to_numpy().copy()
        indices[np.flatnonzero(indices < 0)] = self._merge(
            pre_tokens.filter(matches.is_null())
        )
        return indices, segment_sums(
            self._ids.value_lengths().to_numpy().take(indices), offsets
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return self._look_up(texts)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        indices, counts = self._look_up(texts)
        return self._ids.take(indices).flatten().to_numpy(), counts


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return a per-process encoder so that its cache is reused across tasks."""
    return Encoder(vocabulary)
