"""Tokenizers decomposed into two stages: splitting texts into pre-tokens, and BPE-merging each into tokens."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from airtally.llm import arrays

# All pre-tokens of a batch of texts in order, the row index of each, and the special token count per row.
SplitResult = tuple[pa.DictionaryArray, np.ndarray, np.ndarray]
Splitter = Callable[[pa.Array], SplitResult]

# Returns the number of tokens in a single pre-token.
TokenCounter = Callable[[str], int]

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)

# Contraction suffixes that byte-level tokenizers split off together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# SentencePiece replaces spaces with this character and attaches them to the start of the next word.
_METASPACE = "▁"
_METASPACE_WORD_PATTERN = re.compile(f"{_METASPACE}+[^{_METASPACE}]*")


def load_tokenizer(
    spark: SparkSession, path: Path, split_pattern: str | None = None
) -> tuple[Callable[[], Splitter], Callable[[], TokenCounter]]:
    """Broadcast a BPE tokenizer file and return factories that build its splitter and token counter inside a task.

    A ``.model`` file is loaded with ``sentencepiece``, a ``.tiktoken`` file holds the merge ranks for
    ``split_pattern``, and any other file is loaded with ``tokenizers``. Raises ``ValueError`` for tokenizers
    that cannot encode each pre-token independently.
    """
    if (path.suffix == ".tiktoken") != bool(split_pattern):
        raise ValueError(
            "a .tiktoken file needs a split_pattern, and any other file brings its own"
        )
    content = path.read_bytes()
    content_bc = spark.sparkContext.broadcast(content)
    if split_pattern:
        pattern = regex.compile(split_pattern)
        return lambda: _make_regex_splitter(pattern), lambda: _make_tiktoken_counter(
            content_bc.value
        )
    if path.suffix == ".model":
        _validate_sentencepiece_model(content)
        return lambda: _make_sentencepiece_splitter(
            content_bc.value
        ), lambda: _make_sentencepiece_counter(content_bc.value)

    definition = json.loads(content)
    _validate_tokenizer_definition(definition)
    pre_tokenizer = definition["pre_tokenizer"]
    is_byte_level = (
        pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if is_byte_level and not definition["normalizer"]:
        special_tokens = _sort_longest_first(
            token["content"] for token in definition["added_tokens"]
        )
        return lambda: _ByteLevelSplitter(
            special_tokens
        ).split, lambda: _make_byte_level_counter(content_bc.value)
    return lambda: _make_generic_splitter(
        content_bc.value
    ), lambda: _make_generic_counter(content_bc.value)


def _validate_tokenizer_definition(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"]
    model = definition["model"]
    if "merges" not in model or model.get("dropout"):
        raise ValueError("only BPE without dropout is supported")
    if not pre_tokenizer or any(
        step.get("prepend_scheme") == "first"
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ):
        raise ValueError(
            "only tokenizers that cut every part of a text into pre-tokens alike are supported"
        )
    if any(
        token[option]
        for token in definition["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ):
        raise ValueError(
            "only special tokens that match whatever surrounds them are supported"
        )


def _validate_sentencepiece_model(content: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=content)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if processor.normalize("a") != f"{_METASPACE}a" or any(
        _METASPACE in piece.lstrip(_METASPACE) for piece in pieces
    ):
        raise ValueError(
            "only models that put a space before a text and never merge across words are supported"
        )


def _make_sentencepiece_splitter(content: bytes) -> Splitter:
    normalize = SentencePieceProcessor(model_proto=content).normalize
    return partial(
        _split_texts, lambda text: (_METASPACE_WORD_PATTERN.findall(normalize(text)), 0)
    )


def _make_sentencepiece_counter(content: bytes) -> TokenCounter:
    """Build a token counter that strips the leading space, which SentencePiece adds back.

    No space is added to empty input, so a lone space is explicitly counted as one token.
    """
    encode = SentencePieceProcessor(model_proto=content).encode
    return lambda pre_token: len(encode(pre_token[1:])) or 1


def _make_regex_splitter(pattern: regex.Pattern) -> Splitter:
    return partial(
        _split_texts, lambda text: ([match[0] for match in pattern.finditer(text)], 0)
    )


def _make_tiktoken_counter(content: bytes) -> TokenCounter:
    """Build a token counter from lines of Base64 token and rank. Pre-tokens are encoded without being split again."""
    fields = content.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    encode = Encoding(
        "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    return lambda pre_token: len(encode(pre_token))


def _make_generic_splitter(content: bytes) -> Splitter:
    """Build a splitter from the tokenizer's own normalizer and pre-tokenizer.

    Special tokens are extracted before or after normalization, according to their ``normalized`` flag.
    """
    tokenizer = Tokenizer.from_buffer(content)
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    raw_pattern = _compile_alternation(
        token.content for token in added_tokens if not token.normalized
    )
    normalized_pattern = _compile_alternation(
        normalize(token.content) for token in added_tokens if token.normalized
    )

    def split(text: str) -> tuple[list[str], int]:
        segments = [
            segment
            for raw in raw_pattern.split(text)
            for segment in normalized_pattern.split(normalize(raw))
        ]
        return [
            pre_token
            for segment in segments
            if segment
            for pre_token, _ in pre_tokenize(segment)
        ], len(segments) - 1

    return partial(_split_texts, split)


def _make_generic_counter(content: bytes) -> TokenCounter:
    tokenize = _build_uncached_bpe(json.loads(content)["model"]).tokenize
    return lambda pre_token: len(tokenize(pre_token))


def _make_byte_level_counter(content: bytes) -> TokenCounter:
    to_byte_level = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    count_tokens = _make_generic_counter(content)
    return lambda pre_token: count_tokens(to_byte_level(pre_token)[0][0])


def _build_uncached_bpe(model: dict) -> BPE:
    """Build a BPE model with caching disabled.

    Pre-tokens are already deduplicated, and the library never frees a model's cache, so worker memory would
    grow with each task.
    """
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    options = {
        name: value
        for name, value in model.items()
        if value and name not in ("type", "vocab", "merges")
    }
    return BPE(model["vocab"], merges, cache_capacity=0, **options)


def _split_texts(
    split: Callable[[str], tuple[list[str], int]], texts: pa.Array
) -> SplitResult:
    pre_tokens, n_special_tokens = zip(*map(split, texts.to_pylist()))
    list_array = pa.array(pre_tokens, pa.list_(pa.binary()))
    return (
        list_array.flatten().dictionary_encode(),
        arrays.parent_indices(list_array.value_lengths().to_numpy()),
        np.array(n_special_tokens),
    )


def _sort_longest_first(strings: Iterable[str]) -> list[str]:
    return sorted(strings, key=len, reverse=True)


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex that matches any of ``strings``, preferring the longest. It never matches if there are none."""
    return re.compile("|".join(map(re.escape, _sort_longest_first(strings))) or "(?!)")


class _ByteLevelSplitter:
    """Vectorized byte-level pre-tokenizer for batches of texts.

    Character classes are derived from the ``tokenizers`` library, so results match it on every Unicode version.
    """

    def __init__(self, special_tokens: list[str]) -> None:
        self._special_pattern = "|".join(rf"\Q{token}\E" for token in special_tokens)
        self._kinds = np.zeros(0x110000, np.uint8)
        self._byte_kinds = self._kinds_of(np.arange(256)).tobytes()

    def split(self, texts: pa.Array) -> SplitResult:
        """Split texts into pre-tokens of raw bytes, not yet mapped to the tokenizer's byte-level alphabet."""
        n_segments = np.ones(len(texts), np.int64)
        if self._special_pattern:
            segments = pc.split_pattern_regex(texts, self._special_pattern)
            texts = segments.flatten()
            n_segments = segments.value_lengths().to_numpy()
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        counts = np.diff(
            np.searchsorted(boundaries, offsets[arrays.lengths_to_offsets(n_segments)])
        )
        pre_tokens = (
            arrays.to_binary_array(data, boundaries)
            .cast(pa.binary())
            .dictionary_encode()
        )
        return pre_tokens, arrays.parent_indices(counts), n_segments - 1

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the last one."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._byte_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data > 0x7F)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]

        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[offsets] = True
        is_boundary = is_text_boundary.copy()
        is_boundary[:-1] |= arrays.run_start_mask(char_classes)

        # Split the last whitespace character off a run followed by other text. A space prefixes the next pre-token.
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, byte in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + distance]]
                matches = matches[data[matches + distance] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return np.flatnonzero(is_boundary)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matching_classes = (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _BLANK)
        return self._kinds[code_points]
