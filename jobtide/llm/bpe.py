"""Byte-level BPE encoding and decoding with a tokenization automaton.

A Hugging Face `tokenizers` file is loaded and compiled once, then broadcast. The library is used
only for normalization and pre-tokenization, so that its Unicode tables apply; the automaton
produces the tokens. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size
from tokenizers import PreTokenizedString, Tokenizer

from jobtide.llm.arrays import lengths_to_offsets, to_list_array
from jobtide.llm.texts import release_memory, make_text_udf
from jobtide.llm.token_automaton import BpeAutomaton
from jobtide.llm.words import to_code_points
from jobtide.runtime import ship_package, ensure_parallelism

# Words are deduplicated within chunks of this size, so each is encoded once per chunk.
_CHUNK_BYTES = 8 * 1024 * 1024
_WORD_BATCH_SIZE = 16_384
_PIECES_PER_CALL = 256
_DECODE_BATCH_SIZE = 128
# Code point offset that distinguishes an end-of-word symbol from its regular form.
_WORD_END_SHIFT = 0x1000
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairCodec:
    """BPE encoder and decoder compiled from a tokenizer file.

    Rejects unsupported options that would otherwise silently produce different tokens.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_space = [word for word, *_ in self._split("a \t\n\v\f\rb")] == [
            "a",
            "b",
        ]

        token_to_id = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._automaton = BpeAutomaton(
            (token for token in token_to_id if len(token) == 1),
            [(left, self._symbols(right)) for left, right in merges],
        )
        self._label_ids = np.array(
            [token_to_id[label] for label in self._automaton.labels], np.int32
        )

        self._restores_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        to_bytes = _build_token_decoder() if self._restores_bytes else str.encode
        self._emitted = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ]
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces = pa.array(map(self._added_pattern.split, texts), pa.list_(pa.string()))
        if self._drops_space:
            pieces = _gather_and_flatten(
                pieces, pc.ascii_split_whitespace(pieces.flatten())
            )
        return _encode_deduplicated(pieces, self._encode_pieces)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string.

        Uses byte-level decoding if the tokenizer has a decoder; otherwise joins tokens with spaces.
        """
        starts = range(0, len(token_ids) + 1, _DECODE_BATCH_SIZE)
        batches = (token_ids[start : start + _DECODE_BATCH_SIZE] for start in starts)
        return pa.concat_arrays([self._emit_labels(batch) for batch in batches])

    def _emit_labels(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._emitted)))
        tokens = self._emitted.take(pc.if_else(in_range, ids, None))
        row_indices = (
            pc.list_parent_indices(token_ids).filter(tokens.is_valid()).to_numpy()
        )
        token_lists = to_list_array(
            tokens.drop_null(), np.bincount(row_indices, minlength=len(token_ids))
        )
        joined = pc.binary_join(token_lists, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, each an added token or text that can be pre-tokenized independently."""
        text_pieces = [
            "" if piece in self._added else piece for piece in pieces.to_pylist()
        ]
        encoded = _encode_deduplicated(self._words(text_pieces), self._encode_words)
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], encoded.type
        )
        added_indices = pc.index_in(pieces, pa.array(list(self._added), pa.string()))
        return pc.coalesce(added_ids.take(added_indices), encoded)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = []
        for start in range(0, len(words) + 1, _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            symbols = to_code_points("".join(batch.to_pylist())).copy()
            lengths = pc.utf8_length(batch).to_numpy()
            if self._word_end:
                symbols[lengths.cumsum() - 1] += _WORD_END_SHIFT
            labels, counts = self._automaton.paths(symbols, lengths)
            encoded.append(to_list_array(self._label_ids[labels], counts))
        return pa.concat_arrays(encoded)

    def _words(self, pieces: list[str]) -> pa.ListArray:
        """Split each piece into words, batching calls if the tokenizer drops whitespace."""
        batch_size = _PIECES_PER_CALL if self._drops_space else 1
        words, counts = [], []
        for start in range(0, len(pieces), batch_size):
            batch = pieces[start : start + batch_size]
            splits = self._split(" ".join(batch))
            words += [word for word, _, _ in splits]
            piece_starts = lengths_to_offsets(
                [len(piece.encode()) + 1 for piece in batch]
            )
            counts.append(
                np.diff(
                    np.searchsorted([span[0] for _, span, _ in splits], piece_starts)
                )
            )
        return to_list_array(pa.array(words, pa.string()), np.concatenate(counts))

    def _split(self, text: str) -> list[tuple]:
        """Normalize and pre-tokenize `text`, returning words with their original byte offsets."""
        pretokenized = PreTokenizedString(text)
        if self._normalizer is not None:
            pretokenized.normalize(self._normalizer.normalize)
        self._pre_tokenizer.pre_tokenize(pretokenized)
        return pretokenized.get_splits(
            offset_referential="original", offset_type="byte"
        )

    def _symbols(self, token: str) -> str:
        """Convert a token to one character per symbol, shifting the last if it ends a word."""
        stem = token.removesuffix(self._word_end)
        return (
            token
            if stem in (token, "")
            else stem[:-1] + chr(ord(stem[-1]) + _WORD_END_SHIFT)
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decoded: bool = False
) -> DataFrame:
    """Tokenize every row, regardless of its id, returning `doc_id`, `token_ids` and `n_tokens`.

    Null and empty texts produce no tokens. There is no truncation or padding. Special tokens are
    not added, but those that appear literally in the text are encoded as such. If `decoded` is
    true, the tokens are also decoded into a `decoded` column in the same pass.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(texts: list[str]) -> pa.Array:
        columns = {"token_ids": broadcast_codec.value.encode(texts)}
        # Splitting a chunk into words allocates many times its size in memory.
        release_memory()
        if decoded:
            columns["decoded"] = broadcast_codec.value.decode(columns["token_ids"])
        return pa.record_batch(columns).to_struct_array()

    result_schema = "token_ids array<int>" + ", decoded string" * decoded
    encoded = make_text_udf(encode, result_schema, _CHUNK_BYTES)("text").alias("coded")
    return (
        ensure_parallelism(docs.select("doc_id", "text"))
        .select("doc_id", encoded)
        .select(
            "doc_id", "coded.*", size("coded.token_ids").cast("long").alias("n_tokens")
        )
    )


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, skipping null and unknown ids."""
    ship_package(encoded_docs.sparkSession)
    broadcast_codec = encoded_docs.sparkSession.sparkContext.broadcast(codec)

    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(token_ids)

    return encoded_docs.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def _gather_and_flatten(outer: pa.ListArray, inner: pa.ListArray) -> pa.ListArray:
    """Replace each element of `outer` with its corresponding list in `inner`, flattened per row."""
    return pa.ListArray.from_arrays(inner.offsets.take(outer.offsets), inner.values)


def _encode_deduplicated(
    strings: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each list of strings as token ids, passing only distinct strings to `encode`."""
    dict_array = strings.flatten().dictionary_encode()
    return _gather_and_flatten(
        strings, encode(dict_array.dictionary).take(dict_array.indices)
    )


def _build_token_decoder() -> Callable[[str], bytes]:
    """Build a function that converts a byte-level token back to raw bytes."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return lambda token: (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if model.get("type") != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("the tokenizer is not byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {config['decoder']['type']}")
    unsupported = [
        o
        for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(o)
    ]
    for token in config["added_tokens"]:
        unsupported += [o for o in ("single_word", "lstrip", "rstrip") if token[o]]
        if token["normalized"] and config["normalizer"]:
            unsupported.append("normalized")
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {sorted(set(unsupported))}")
