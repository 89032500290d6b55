"""Token ids and token counts from a byte-level BPE vocabulary in the ``.tiktoken`` format."""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.llm.arrays import TextBuffer, binary_array, sizes_to_offsets
from shoplake.llm.corpus import text_bytes, make_text_udf

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex applied before BPE merges. Whitespace runs are capped in length, because
# longer ones would overflow the regex engine's stack.
PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""
# Lookup table of the bytes that can start a UTF-8 whitespace character.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b" \t\n\v\f\r", 0xC2, 0xE1, 0xE2, 0xE3]
)
# Delimits words encoded in a single call. No word can contain it, because texts are split before each such space.
SEPARATOR = " \x00 \x01"
# Larger slices contain more repeated words, which only need to be encoded once.
COUNT_SLICE_BYTES = 4 << 20


class Tokenizer:
    """Column expressions that tokenize ``text``. Every text, even if empty or null, ends with the end-of-text token.

    ``vocabulary`` is a file on the machine that submits the job, by default in the ``TOKENIZER_DIR`` directory.
    It is serialized with the tasks, and its size does not depend on the corpus.
    """

    def __init__(self, vocabulary: str | None = None):
        if not vocabulary and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a vocabulary file, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}"
            )
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        self._encoder = _Encoder(path.read_bytes())

    def ids(self) -> Column:
        return make_text_udf(self._encoder.ids, "array<int>")(_valid_utf8_text())

    def count(self) -> Column:
        """Return the token count. Equivalent to the size of ``ids()``, but cheaper to compute."""
        return make_text_udf(self._encoder.counts, "long", COUNT_SLICE_BYTES)(
            _valid_utf8_text()
        )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_bytes().cast("string"))


class _Encoder:
    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.end_of_text = len(ranks.splitlines())

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        special_tokens = {SEPARATOR: self.end_of_text}
        return tiktoken.Encoding(
            "corpus",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def ids(self, texts: pa.Array) -> pa.Array:
        encode = self.encoding.encode_ordinary
        return pa.array(
            [[*encode(text), self.end_of_text] for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def counts(self, batch: pa.Array) -> pa.Array:
        """Count tokens, encoding each distinct word once, as no token extends back past a word's leading space."""
        texts = TextBuffer(batch)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        spaces = np.flatnonzero(texts.data == 0x20)
        is_boundary[spaces] = ~IS_WHITESPACE_LEAD_BYTE[texts.data[spaces + 1]]
        is_boundary[texts.begin] = is_boundary[texts.end] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(texts.data, boundaries).dictionary_encode()
        delimited_words = pc.binary_join_element_wise(
            words.dictionary.cast(pa.binary()), b"", SEPARATOR.encode()
        )
        tokens = self.encoding.encode_to_numpy(
            delimited_words.buffers()[2].to_pybytes().decode(), allowed_special="all"
        )
        tokens_per_word = (
            np.diff(np.flatnonzero(tokens == self.end_of_text), prepend=-1) - 1
        )
        token_offsets = sizes_to_offsets(tokens_per_word[words.indices.to_numpy()])
        return pa.array(
            token_offsets[np.searchsorted(boundaries, texts.end)]
            - token_offsets[np.searchsorted(boundaries, texts.begin)]
            + 1
        )
