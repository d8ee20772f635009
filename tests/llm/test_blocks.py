"""Tests for splitting texts into blocks and tokenizing them."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from martkit.llm.blocks import NOT_SPACE, TokenizedBlock, block_slices

TEXTS = st.lists(st.text("ab \n\x00é😀", max_size=12), max_size=6)


@given(TEXTS, TEXTS)
def test_tokenizing_sliced_array_matches_regex(prefix_texts, texts):
    block = TokenizedBlock(
        pa.array(prefix_texts + texts, pa.string())[len(prefix_texts) :], NOT_SPACE
    )
    expected = [re.findall("[^ \n]+", text) for text in texts]
    assert block.counts.tolist() == list(map(len, expected))
    assert block.strings().to_pylist() == [word for words in expected for word in words]
    non_empty_rows = np.flatnonzero(block.counts)
    phrases = block.phrases(
        block.bounds[non_empty_rows], block.bounds[non_empty_rows + 1]
    )
    assert list(phrases) == [" ".join(words).encode() for words in expected if words]


@given(TEXTS, st.integers(1, 20))
def test_block_slices_cover_each_text_exactly_once(texts, block_bytes):
    slices = block_slices(pa.array(texts, pa.string()), block_bytes)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts
