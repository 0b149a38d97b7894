"""Encode text as token ids using a pretrained tokenizer file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenizer pattern for byte-level BPE, and the bytes that map to themselves in its vocabulary.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# tiktoken's regex engine overflows its stack on very long runs of a single character class.
_MAX_FAST_TEXT_LENGTH = 400_000
# Byte-level tokens never extend back past the last whitespace before a word, so it is safe to split there.
_SAFE_SPLIT_PATTERN = re.compile(r"[ \n](?=\S)")
_STRETCH = 100_000

Encoder = Callable[[str], np.ndarray]


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerSpec:
    """The contents of a ``tokenizer.json``, serialised with each task so executors need no access to the file."""

    text: str

    @classmethod
    def read(cls, path: str | Path) -> TokenizerSpec:
        """Load a tokenizer file in the Hugging Face ``tokenizers`` format."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encoder(self) -> Encoder:
        """Return a function that encodes text as token ids, without truncating or adding special tokens.

        Plain byte-level BPE uses ``tiktoken``, which produces the same ids four times as fast.
        """
        tokenizer = Tokenizer.from_str(self.text)
        fast_encoder = _build_tiktoken_encoding(json.loads(self.text))
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> np.ndarray:
            if fast_encoder and 0 < len(text) <= _MAX_FAST_TEXT_LENGTH:
                return fast_encoder.encode_to_numpy(text, allowed_special="all")
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )

        return (
            (lambda text: np.concatenate(list(map(encode, _chunk_text(text)))))
            if fast_encoder
            else encode
        )


def _chunk_text(text: str) -> Iterator[str]:
    """Split long text into chunks to bound encoder memory, without changing the resulting token ids."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _STRETCH):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert ``spec`` for ``tiktoken``, or return None unless it is plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [re.search(r"\s", token["content"]) for token in added_tokens]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        return None
    non_printable_bytes = [code for code in range(256) if code not in _PRINTABLE_BYTES]
    byte_map = {256 + i: code for i, code in enumerate(non_printable_bytes)}
    special = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        t.translate(byte_map).encode("latin-1"): rank
        for t, rank in model["vocab"].items()
        if t not in special
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
