"""Tokenising for packing: words are remembered from one batch of texts to the next."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa

from orderlens.llm.packing import WordTokens


def test_words_of_a_large_vocabulary_are_tokenised_once(monkeypatch):
    """300,000 made-up words, read twice in batches: the second time none is new."""
    texts = pa.array([" ".join(f"w{i}" for i in range(k, k + 1_000)) for k in range(0, 300_000, 1_000)])
    tokens, learned = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    learn = tokens._learn
    monkeypatch.setattr(tokens, "_learn", lambda codes, words: (learned.append(len(words)), learn(codes, words)))
    first, again = ([x.tolist() for k in range(0, 300, 50) for x in tokens.encode(texts.slice(k, 50))] for _ in range(2))
    assert first == again and sum(learned) == 300_000
    assert first[7] == tokens.tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(texts[7].as_py(), add_special_tokens=False).ids


def test_remembered_words_take_little_memory():
    """100,000 made-up words: a worker process holds them for as long as it lives, whatever it does next."""
    tokens = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(100_000)]
    list(tokens.encode(pa.array(["a b"])))  # tables of fixed size
    tracemalloc.start()
    try:
        for k in range(0, 100_000, 10_000):
            list(tokens.encode(pa.array([" ".join(letters[k : k + 10_000])])))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 100 * len(letters)
