"""Tests for the array-based tokenization and chunking helpers shared by all operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm.texts import iter_text_chunks
from jobtide.llm.words import Alphabet, split_words


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\0 \t\n\xa0😀"), max_size=4))
def test_split_words_returns_correct_offsets_and_collision_free_hashes(texts):
    words = split_words(texts, Alphabet.NON_SPACE)
    tokens = [
        texts[n][start:end]
        for n, start, end in zip(words.owners, words.starts, words.ends)
    ]
    assert tokens == [
        word for text in texts for word in re.findall(r"[^ \t-\r]+", text)
    ]
    lowercased = [word.replace("A", "a") for word in tokens]
    assert (
        len(set(lowercased))
        == len(set(words.hashes))
        == len(set(zip(lowercased, words.hashes)))
    )


def test_alphanumeric_words_ignore_case_and_punctuation():
    words = split_words(["Été, 2 x-ray!", "", "éTÉ 2 X RAY"])
    assert words.counts.tolist() == [4, 0, 4]
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_chunking_keeps_texts_intact_and_replaces_invalid_utf8():
    # The last text is deliberately invalid UTF-8.
    texts = pa.array([b"a" * 500, None, b"b", b"c" * 90, b"d\xff"])
    chunks = list(iter_text_chunks(texts, size=200))
    assert len(chunks) > 1
    assert [text for _, chunk in chunks for text in chunk] == [
        "a" * 500,
        "",
        "b",
        "c" * 90,
        "d�",
    ]
    assert list(iter_text_chunks(texts[:0])) == []
