"""The memory of tokenized words."""

from __future__ import annotations

import sys

from lakemarts.llm import tokenizing


def test_text_without_spaces_is_not_remembered():
    """Made-up paragraphs of Chinese characters, each a single word."""
    memory = tokenizing.WordMemory(lambda word: bytes(2 * len(word)))
    for start in range(3000):
        word = "".join(chr(0x4E00 + (start * 7 + i) % 20_000) for i in range(500)).encode()
        assert memory[word] == bytes(2 * len(word))
    assert len(memory) == 0


def test_memory_stays_below_its_bound(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 1000)
    memory = tokenizing.WordMemory(lambda word: bytes(4 * len(word)))
    for number in range(5000):
        memory[str(number).encode().rjust(tokenizing.LONGEST_WORD, b"x")]
    assert 0 < len(memory) <= 1000
    assert max(sys.getsizeof(k) + sys.getsizeof(v) for k, v in memory.items()) < 500
