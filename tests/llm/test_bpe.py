import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobtide.llm import bpe, queries
from jobtide.llm.arrays import to_list_array
from jobtide.llm.token_automaton import BpeAutomaton
from jobtide.llm.words import to_code_points
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import documents, make_df, make_text, stored

EDGE_CASE_TEXTS = [
    "It's WE'LL  'd x's 123,45!",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́a",
    "a\x1cb\x85c\xa0d᠎e​f　g\0h",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|startoftext|> </w> a</w>",
    "日本語のテキスト 👩‍👩‍👧 \U0010ffff",
    " \n\t ",
    "a" * 5_001 + "!" * 999,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request) -> tuple[bpe.BytePairCodec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.BytePairCodec(path), Tokenizer.from_file(path)


def round_trip_with_library(
    reference_tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for merge in merges:
        index = 0
        while index < len(tokens):
            if tuple(tokens[index : index + 2]) == merge:
                tokens[index : index + 2] = ["".join(merge)]
            index += 1
    return tokens


def tokenize_with_automaton(
    words: list[str], merges: list[tuple[str, str]]
) -> list[list[str]]:
    automaton = BpeAutomaton("ab", merges)
    labels, counts = automaton.paths(
        to_code_points("".join(words)), np.array([*map(len, words)])
    )
    return to_list_array(
        [automaton.labels[label] for label in labels], counts
    ).to_pylist()


def test_automaton_matches_sequential_merges():
    rng = random.Random(0)
    for _ in range(300):
        tokens, merges = ["a", "b"], []
        while len(merges) < 12:
            left = rng.choice(tokens[:6])
            right = rng.choice(tokens)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        words = ["".join(rng.choices("aab", k=length)) for length in range(24)]
        assert tokenize_with_automaton(words, merges) == [
            apply_merges_sequentially(word, merges) for word in words
        ]


def test_rejects_unsupported_merges_characters_and_dropout(tmp_path):
    with pytest.raises(ValueError, match="known ones"):
        BpeAutomaton("ab", [("ab", "a"), ("a", "b")])
    with pytest.raises(ValueError, match="lacks"):
        tokenize_with_automaton(["abc"], [])
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_bytes()
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(tmp_path / "random.json")


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS), min_size=1, max_size=3)
)
def test_round_trip_matches_reference_tokenizer(codecs, texts):
    codec, reference_tokenizer = codecs
    ids = codec.encode(texts)
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [
        round_trip_with_library(reference_tokenizer, text) for text in texts
    ]


def test_encodes_and_decodes_edge_case_rows(spark, codecs):
    codec, reference_tokenizer = codecs
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, make_text(60_000, 1)),
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS, 5))
    result = bpe.decode_documents(
        bpe.encode_documents(documents(spark, rows), codec), codec
    )
    expected = [
        (doc_id, *round_trip_with_library(reference_tokenizer, text))
        for doc_id, text in rows
    ]
    assert_rows(
        result, [(doc_id, ids, len(ids), text) for doc_id, ids, text in expected]
    )
    assert bpe.decode_documents(
        bpe.encode_documents(documents(spark, []), codec), codec
    ).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, codecs):
    codec, _ = codecs
    ids = make_df(
        spark, [(None,), ([],), ([-1, 0, None, 10**6],)], "token_ids array<int>"
    )
    assert_rows(
        bpe.decode_documents(ids, codec).select("decoded"), [("",), ("",), ("!",)]
    )


def test_token_digests_match_reference_tokenizer(spark, sample_data):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc in stored(sample_data, "documents"):
        ids, decoded = round_trip_with_library(reference_tokenizer, doc["text"])
        texts = " ".join(map(str, ids)), decoded
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.token_digests(spark, sample_data)
    assert get_physical_plan(result).count(") ArrowEvalPython") == 1
    assert_rows(result, expected)
