"""Pretrained tokenizers, loaded once from a file and serialized to tasks as bytes."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from array import array
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from filmkin.llm.tasks import as_list
from filmkin.llm.words import WordMemo

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4

_LIBRARY_BY_SUFFIX = {".json": tokenizers, ".model": sentencepiece}

# The lowercase letters of Latin-1.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = f" Two  words,\tit's\n\n4.2,\r\n\v{_PLAIN_LETTERS}\f (end). A.B,'S... "


def serialize_token_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Tokenizer:
    """A tokenizer backed by a ``tokenizers`` (.json) or SentencePiece (.model) file.

    Encoding adds no special tokens and never truncates or pads. Special token strings that appear
    in a text get the library's default handling.
    """

    def __init__(self, content: bytes, suffix: str):
        if suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARY_BY_SUFFIX)}, not {suffix!r}"
            )
        self._content = content
        self._suffix = suffix

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Tokenizer:
        """Load the file ``name`` from a local ``directory``, by default ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_bytes(), path.suffix)

    def __reduce__(self):
        return Tokenizer, (self._content, self._suffix)

    @property
    def version_digest(self) -> str:
        """A digest of everything that determines token ids: the file, library and its version."""
        library = _LIBRARY_BY_SUFFIX[self._suffix]
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        return hashlib.sha256(library_version + self._content).hexdigest()

    def pieces(self) -> list[str]:
        """Return the SentencePiece vocabulary, with word boundary markers replaced by spaces."""
        if self._suffix != ".model":
            raise ValueError("only a SentencePiece file lists its pieces as plain text")
        return [
            self._model.id_to_piece(n).replace("▁", " ")
            for n in range(len(self._model))
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, serialized as bytes."""
        if self._by_word:
            return self._by_word.encode(texts)
        return pa.array(
            [serialize_token_ids(self._ids(text)) for text in as_list(texts)],
            pa.binary(),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        return pc.divide(
            pc.binary_length(self.encode(texts)).cast(pa.int64()), ID_BYTES
        )

    def _ids(self, text: str) -> list[int]:
        if self._suffix == ".model":
            return self._model.encode(text)
        return self._model.encode(text, add_special_tokens=False).ids

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer:
        if self._suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _by_word(self) -> _WordEncoder | None:
        """The per-word encoder, if it reproduces this tokenizer's ids on a text of edge cases."""
        if self._suffix == ".model" or self._model.pre_tokenizer is None:
            return None
        encoder = _WordEncoder(self._model)
        ids_match = encoder.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == serialize_token_ids(self._ids(_PROBE_TEXT))
        return encoder if ids_match and encoder.keeps_special_tokens else None


class _WordEncoder:
    """Encodes each distinct word once, for tokenizers that ignore case and whitespace.

    This is several times faster than encoding full texts. Words made up of ``_PLAIN_LETTERS`` are
    already normalised and pre-tokenized, so they are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Leave a text unchanged if case or a space before punctuation could affect its tokens.
        self._delicate = "|".join(
            [r"\pM", "_[.,]", *(f"(?i:{re.escape(s)})" for s in special_tokens)]
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS
        }
        self.keeps_special_tokens = all(
            s.split() == [s] and not s.isalpha() for s in special_tokens
        )
        self._memo = WordMemo(partial(_encode_words, tokenizer, spelling))

    def encode(self, texts: pa.Array) -> pa.Array:
        words, ids = self._memo.look_up(self._simplified(texts))
        ids_per_text = pa.LargeListArray.from_arrays(
            words.offsets, ids.take(words.index)
        )
        return pc.binary_join(ids_per_text, b"")

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII and split off periods and commas to get far fewer distinct words."""
        simplified = pc.replace_substring_regex(
            pc.ascii_lower(texts), r"\b[.,]", r" \0"
        )
        return pc.if_else(
            pc.match_substring_regex(texts, self._delicate), texts, simplified
        )


def _encode_words(
    tokenizer: tokenizers.Tokenizer, spelling: dict[int, str], words: pa.Array
) -> pa.Array:
    """Return each word's token ids. ``spelling`` maps plain letters to the model's alphabet."""
    plain_mask = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")
    tokenize = tokenizer.model.tokenize
    ids = array("I")
    offsets = [0]
    for word, is_plain in zip(as_list(words), as_list(plain_mask)):
        if is_plain:
            ids.fromlist([token.id for token in tokenize(word.translate(spelling))])
        else:
            ids.fromlist(tokenizer.encode(word, add_special_tokens=False).ids)
        offsets.append(len(ids))
    buffers = (np.array(offsets, np.int32) * ID_BYTES, np.array(ids, "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
    )
