"""Token counts against the tokenizer library itself. All texts are made up for the tests."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from vitrine.llm import token_counts

PARTS = ["a", "b", "the", "ing", " ", "'s", "'", ".", "!", "<|endoftext|>", "<|end", "東京", "é", "é", "\n", "\x1c", "\xa0", "12", "½", "ᄀ", "ᅡ", "İ", "ß"]


@pytest.fixture(scope="module")
def vocabulary():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")


def test_counts_equal_the_library(vocabulary):
    whole = Tokenizer.from_str(vocabulary)
    draw = random.Random(1)
    for _ in range(1500):
        parts = draw.sample(PARTS, draw.choice([1, 2, 4, len(PARTS)]))
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(400)))
        expected = len(whole.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_huge(token_counts.load(vocabulary)[0], text, chunk=90, overlap=48) == expected
        assert token_counts.count_tokens([text], vocabulary) == [expected]


def test_overlaps_widen_until_chunks_meet(vocabulary, monkeypatch):
    tokenizer = token_counts.load(vocabulary)[0]
    met = []
    monkeypatch.setattr(token_counts, "common_boundary", lambda *ends: met.append(ends[2:]) or None)
    text = "one two three " * 40
    assert token_counts.count_huge(tokenizer, text, chunk=100, overlap=20) == 120
    assert [stop - begin for begin, stop in met] == [20, 40, 80]


def test_a_word_without_end(vocabulary):
    """A million letters without a space are counted in chunks, not as one word."""
    tokenizer = token_counts.load(vocabulary)[0]
    text = "abcab" * 40_000
    assert token_counts.count_tokens([text, None, ""], vocabulary) == [len(tokenizer.encode(text, add_special_tokens=False).ids), 0, 0]
