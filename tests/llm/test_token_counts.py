"""Test token counts against encoding each text with the tokenizer's own library."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from airtally.llm.queries import token_count_report
from airtally.llm.token_counts import (
    MAX_COMMON_PRE_TOKENS,
    DEFAULT_TOKENIZER,
    count_tokens,
)
from tests.builders import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, load_texts

TEXT_FRAGMENTS = [
    *"aZé中1½٣!'  \n\t\r\x0b\x1c\x85\xa0 ᠎́😀\U0001e4d0stmd",
    "'re",
    "'ve",
    "'ll",
    "'S",
    "the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endoftext", "  ", "<|ENDOFTEXT|>", "<s>", "▁"]

# The standard byte-level pre-tokenization regex, and a custom one that has a capture group and skips whitespace.
DEFAULT_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CUSTOM_SPLIT_PATTERN = r"(\p{N}{1,3})|[^\s\p{N}]+"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_edge_case_texts(seed):
    rng = Random(seed)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
    ]
    return [
        *texts,
        "".join(chr(rng.randrange(0xD800)) for _ in range(500)),
        "x" * 5000,
        " " * 999,
        *EDGE_CASE_TEXTS,
    ]


def write_modified_tokenizer(output_dir, name, alter):
    config = json.loads(Path(get_tokenizer_path(name)).read_bytes())
    alter(config)
    (output_dir / name).write_text(json.dumps(config))
    return str(output_dir / name)


@pytest.fixture(scope="module")
def n_tokens():
    return make_reference_counter(get_tokenizer_path(DEFAULT_TOKENIZER))


@pytest.mark.parametrize("n_common", [0, 30, MAX_COMMON_PRE_TOKENS])
def test_handles_whitespace_contractions_special_tokens_and_unicode(
    spark, n_tokens, n_common
):
    texts = generate_edge_case_texts(n_common)
    assert collect_by_doc_id(
        count_tokens(documents(spark, texts), n_common=n_common), "n_tokens"
    ) == list(map(n_tokens, texts))


@pytest.mark.parametrize(
    ("name", "alter"),
    [
        ("piece_bpe_32k.model", None),
        ("word_bpe_49k.json", None),
        (
            "word_bpe_49k.json",
            lambda config: config["added_tokens"][-1].update(normalized=True),
        ),
        (
            DEFAULT_TOKENIZER,
            lambda config: config["pre_tokenizer"].update(add_prefix_space=True),
        ),
    ],
    ids=["sentencepiece", "normaliser", "normalised special string", "prefix space"],
)
def test_supports_non_default_pre_tokenization(spark, tmp_path, name, alter):
    path = (
        write_modified_tokenizer(tmp_path, name, alter)
        if alter
        else get_tokenizer_path(name)
    )
    texts = generate_edge_case_texts(1)
    actual = collect_by_doc_id(
        count_tokens(documents(spark, texts), path, n_common=30), "n_tokens"
    )
    assert actual == list(map(make_reference_counter(path), texts))


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k.tiktoken", CUSTOM_SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", DEFAULT_SPLIT_PATTERN),
    ],
    ids=["other split", "many languages"],
)
def test_supports_tiktoken_file_with_split_pattern(spark, name, pattern):
    path = get_tokenizer_path(name)
    texts = generate_edge_case_texts(2)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encode = Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    actual = collect_by_doc_id(
        count_tokens(documents(spark, texts), path, n_common=30, split_pattern=pattern),
        "n_tokens",
    )
    assert actual == [len(encode(text or "")) for text in texts]


@pytest.mark.parametrize(
    ("name", "pattern"), [("byte_bpe_50k.tiktoken", None), (DEFAULT_TOKENIZER, r"\S+")]
)
def test_rejects_missing_or_unexpected_split_pattern(spark, name, pattern):
    with pytest.raises(ValueError, match="split_pattern"):
        count_tokens(
            documents(spark, []), get_tokenizer_path(name), split_pattern=pattern
        )


@pytest.mark.parametrize(
    "alter",
    [
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config.update(pre_tokenizer=None),
        lambda config: config["added_tokens"][0].update(lstrip=True),
    ],
    ids=["dropout", "no pre-tokens", "special string that takes blanks"],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, alter):
    with pytest.raises(ValueError, match="supported"):
        count_tokens(
            documents(spark, []),
            write_modified_tokenizer(tmp_path, DEFAULT_TOKENIZER, alter),
        )


def test_handles_hot_pre_token_too_long_to_broadcast(spark, n_tokens):
    texts = [f"{'=' * 70}\n{n}" for n in range(1000)]
    assert collect_by_doc_id(count_tokens(documents(spark, texts)), "n_tokens") == list(
        map(n_tokens, texts)
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir, n_tokens):
    texts = load_texts(sample_dir).items()
    expected = [
        (doc_id, len(text.encode()), n_tokens(text), n_tokens(text) > 512)
        for doc_id, text in texts
    ]
    assert collect_rows(token_count_report(spark, sample_dir)) == expected
