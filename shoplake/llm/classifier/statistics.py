"""Language-agnostic character, word and line statistics, used as features by the rule classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shoplake.llm.arrays import WordTokens, rolling_hashes, struct_array, within
from shoplake.llm.corpus import text_bytes, make_text_udf

# Character classes, defined by leading UTF-8 byte. Each yields one statistic: its share of the text's characters.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0xC0, 0x100)),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()[]{}",
    "symbol": b"#$%&*+-/<=>@\\^_`|~",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
LETTER_CLASSES = ("lower_case", "upper_case", "non_ascii")

STATISTICS = [
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "n_words",
    "chars_per_word",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "non_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
]

SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

BYTE_CLASS_TABLE = np.column_stack(
    [np.isin(np.arange(256), list(members)) for members in CHARACTER_CLASSES.values()]
)
STARTS_LETTER = np.isin(
    np.arange(256),
    [byte for name in LETTER_CLASSES for byte in CHARACTER_CLASSES[name]],
)


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` computed over the full ``text``. All fields are 0 for null or empty text."""
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text_bytes())


def _compute_statistics(batch: pa.Array) -> pa.StructArray:
    words, n_texts = WordTokens(batch), len(batch)
    texts = words.texts
    n_words = words.end - words.begin
    text_ids = np.repeat(np.arange(n_texts), n_words)
    word_lengths = words.ends - words.starts
    spans = zip(texts.begin, texts.end)
    char_counts = np.array(
        [
            np.bincount(texts.data[lo:hi], minlength=256) @ BYTE_CLASS_TABLE
            for lo, hi in spans
        ]
    )
    counts_by_class = dict(zip(CHARACTER_CLASSES, char_counts.T))

    def share_per_text(
        item_text_ids: np.ndarray, totals: np.ndarray = n_words
    ) -> np.ndarray:
        return np.bincount(item_text_ids, minlength=n_texts) / np.maximum(totals, 1)

    def duplicate_share(item_text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        first_idx = np.unique(within(item_text_ids, hashes), return_index=True)[1]
        return share_per_text(
            np.delete(item_text_ids, first_idx),
            np.bincount(item_text_ids, minlength=n_texts),
        )

    _, distinct_idx, word_counts = np.unique(
        within(text_ids, words.hashes), return_index=True, return_counts=True
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_ids[distinct_idx], word_counts)
    trigram_idx = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    line_text_ids, line_hashes = _hash_lines(words, text_ids)

    return struct_array(
        **{
            f"{name}_share": count / np.maximum(char_counts.sum(axis=1), 1)
            for name, count in counts_by_class.items()
        },
        n_words=n_words,
        chars_per_word=(char_counts.sum(axis=1) - counts_by_class["space"])
        / np.maximum(n_words, 1),
        words_per_line=n_words
        / np.maximum(np.bincount(line_text_ids, minlength=n_texts), 1),
        short_word_share=share_per_text(text_ids[word_lengths <= SHORT_WORD_BYTES]),
        long_word_share=share_per_text(text_ids[word_lengths >= LONG_WORD_BYTES]),
        non_word_share=share_per_text(
            text_ids[~STARTS_LETTER[texts.data[words.starts]]]
        ),
        distinct_word_share=share_per_text(text_ids[distinct_idx]),
        top_word_share=top_word_counts / np.maximum(n_words, 1),
        repeated_trigram_share=duplicate_share(
            text_ids[trigram_idx], rolling_hashes(words.hashes, 3)[trigram_idx]
        ),
        repeated_line_share=duplicate_share(line_text_ids, line_hashes),
    )


def _hash_lines(
    words: WordTokens, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each line that contains a word, hashing from its first word to its last."""
    line_ids = np.searchsorted(np.flatnonzero(words.texts.data == 0x0A), words.starts)
    first_word = np.flatnonzero(np.diff(line_ids, prepend=-1))
    last_word = np.flatnonzero(np.diff(line_ids, append=-1))
    return text_ids[first_word], words.texts.hashes(
        words.starts[first_word], words.ends[last_word]
    )
