"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Split pattern of the byte-level pre-tokenizer. Grouping the alternatives that need no
# lookahead lets the regex engine try them in one step.
_BYTE_LEVEL_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A whitespace run several times longer than this overflows the stack of tiktoken's regex engine.
_MAX_SPACES = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_SPACES}}}")


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in the ``TOKENIZER_DIR`` directory."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    For a plain byte-level BPE whose ids are in merge order, ``tiktoken`` can use the ids as ranks and
    returns the same result five times faster. This fast path is used for texts without special tokens.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = None
        spec = json.loads(definition)
        self._specials = [token["content"] for token in spec["added_tokens"]]
        self._fast = None
        if _is_ranked_byte_bpe(spec):
            ranks = _build_token_ranks(spec["model"]["vocab"], self._specials)
            self._fast = tiktoken.Encoding(
                "bpe",
                pat_str=_BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, text: str) -> np.ndarray:
        would_overflow = len(text) > _MAX_SPACES and _LONG_WHITESPACE_PATTERN.search(
            text
        )
        if (
            self._fast
            and not would_overflow
            and not any(token in text for token in self._specials)
        ):
            return (
                self._fast.encode_to_numpy(text, disallowed_special=())
                if text
                else np.zeros(0, np.uint32)
            )
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_ranked_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    n_regular_tokens = len(
        model["vocab"].keys() - {token["content"] for token in spec["added_tokens"]}
    )
    return merge_ids == list(range(256, n_regular_tokens))


def _build_token_ranks(
    vocabulary: dict[str, int], special_tokens: list[str]
) -> dict[bytes, int]:
    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
    }
    regular_tokens = (
        (token, rank)
        for token, rank in vocabulary.items()
        if token not in special_tokens
    )
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in regular_tokens
    }
