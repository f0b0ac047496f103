"""Word-level memory for tokenizers whose tokens never span white space.

Running text repeats its words, so each executor process tokenizes a word once and looks it
up afterwards. The result equals tokenizing the whole text, because nothing in these
tokenizers looks across white space.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Words that an executor process remembers before it starts afresh, and the longest ones in
# bytes. In text without spaces a word may be a whole paragraph, which hardly comes again. With
# up to 500 bytes a word, the memory stays below 200 MB.
REMEMBERED_WORDS = 400_000
LONGEST_WORD = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordMemory(dict):
    """A dict from a word to what ``compute`` made of it.

    All memories of a process are emptied when they are full together, because a process goes
    on from stage to stage and would otherwise keep what earlier ones needed.
    """

    _all: list[WordMemory] = []

    def __init__(self, compute):
        super().__init__()
        self._compute = compute
        self._all.append(self)

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) > LONGEST_WORD:
            return value
        if sum(map(len, self._all)) >= REMEMBERED_WORDS:
            for memory in self._all:
                memory.clear()
        self[word] = value
        return value


def pack_ids(ids) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    packed = array("I", ids)
    if packed.itemsize != 4:
        packed = array("L", ids)
    if os.sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class SpacelessEncoder:
    """Token ids of whole texts under a ``tokenizers`` file that discards white space.

    ``encode(data)`` takes UTF-8 bytes and returns packed ids, the same as
    ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._memory = WordMemory(self._word)

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only: the tokenizer lower-cases them, nothing else
            lower = word.lower()
            if lower != word:
                return self._memory[lower]
            return pack_ids([t.id for t in self._model.tokenize(word.decode())])
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            # A mark after a letter is always a piece of its own.
            return self._memory[word[:-1]] + self._memory[word[-1:]]
        return pack_ids(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def encode(self, data: bytes) -> bytes:
        return b"".join(map(self._memory.__getitem__, data.split()))


@lru_cache(maxsize=2)
def spaceless_encoder(definition: str) -> SpacelessEncoder:
    """The encoder for a tokenizer definition, kept for the life of the executor process."""
    return SpacelessEncoder(definition)
