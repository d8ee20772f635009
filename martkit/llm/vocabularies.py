"""Locate and load the vocabulary files of public tokenizers."""

import base64
import os
import re
from collections.abc import Sequence

from tiktoken import Encoding

# The pre-tokenization regex that common byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A much longer run of whitespace would overflow the stack of the tokenizer's regex engine.
MAX_WHITESPACE_RUN = 4_096


def vocabulary_path(file_name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable.

    Only the driver reads the file. Tasks receive what they need from the driver.
    """
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"give the path of a vocabulary, or put {file_name} in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_byte_bpe(
    path: str, special_tokens: Sequence[str] = (), pattern: str = SPLIT_PATTERN
) -> Encoding:
    """Load a tokenizer from a tiktoken rank file, giving `special_tokens` the next free ids."""
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    special_ids = {
        token: i
        for i, token in enumerate(special_tokens, start=max(ranks.values()) + 1)
    }
    return Encoding(
        path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_ids
    )


def encode_text(tokenizer: Encoding, text: str) -> list[int]:
    """Encode a text of any length to token ids, treating special tokens as ordinary text."""
    chunks = (
        re.split(rf"(\s{{{MAX_WHITESPACE_RUN}}})", text)
        if len(text) > MAX_WHITESPACE_RUN
        else [text]
    )
    return [token for chunk in chunks for token in tokenizer.encode_ordinary(chunk)]
