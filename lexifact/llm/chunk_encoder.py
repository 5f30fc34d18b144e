"""Byte-level BPE ids of whole texts, with work shared between equal words.

Byte-level BPE never merges across pre-tokens, and a pre-token always starts at a space that
stands alone between two other characters. A text can therefore be cut at such spaces and every
chunk be encoded by itself; equal chunks are encoded once and looked up afterwards.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from string import punctuation

# U+180E counts as white space in some Unicode versions only, so no cut is made beside it.
_LONE_SPACE = re.compile("\x20(?<=[^\\s᠎]\x20)(?=[^\\s᠎])")
# The same holds for a line break that stands alone; it is a pre-token of its own.
_LONE_BREAK = re.compile("(?<=[^\\s᠎])\n(?=[^\\s᠎])")
# A Latin word with closing punctuation is two pre-tokens: the word with its space, and all the marks.
_WORD_AND_MARKS = re.compile(f"([A-Za-zÀ-ÖØ-öø-ɏ]+)([{re.escape(punctuation)}]*)")

MAX_CHUNKS = 700_000


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _cut(text: str) -> list[str]:
    """The text cut at its lone spaces. In most texts all spaces are, which a few plain searches show."""
    crowded = "\x20\x20" in text or "\x20\n" in text or "\n\x20" in text or text[0] == "\x20" or text[-1] == "\x20"
    if not crowded and text.replace("\n", "-").isprintable():  # no other white space
        return text.split("\x20")
    return _LONE_SPACE.split(text)


class ChunkEncoder(dict):
    """Maps a chunk (the text after its leading space) to its ids as little-endian 32-bit bytes.

    ``encode`` takes any text, ``encode_pretoken`` one pre-token. Chunks that start with a line break
    stand for themselves, without a space before. Memory is bounded: after ``max_chunks`` entries the
    present ones become the old generation, and those not used again are forgotten.
    """

    def __init__(self, encode: Callable[[str], list[int]], encode_pretoken: Callable[[str], list[int]], max_chunks: int = MAX_CHUNKS):
        super().__init__()
        self._encode = encode
        self._encode_pretoken = encode_pretoken
        self._max_chunks = max_chunks
        self._old: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return _packed(self._encode(text))

    def _marks_ids(self, marks: str) -> bytes:
        if marks not in self._marks:
            if len(self._marks) > 10_000:
                self._marks.clear()
            self._marks[marks] = self._ids(marks)
        return self._marks[marks]

    def __missing__(self, chunk: str) -> bytes:
        ids = self._old.get(chunk)
        if ids is None and chunk.isascii() and (word := chunk.rstrip(punctuation)).isalpha():
            # Most new chunks are plain words, so they take the shortest way.
            ids = _packed(self._encode_pretoken("\x20" + chunk)) if word == chunk else self[word] + self._marks_ids(chunk[len(word) :])
        elif ids is None:
            starts_line = chunk[0] == "\n"
            word = _WORD_AND_MARKS.fullmatch(chunk, starts_line)
            if word and word[2]:
                ids = self[chunk[: word.end(1)]] + self._marks_ids(word[2])
            elif word and starts_line:
                ids = self._marks_ids("\n") + _packed(self._encode_pretoken(word[1]))
            elif word:
                ids = _packed(self._encode_pretoken("\x20" + chunk))
            elif len(lines := _LONE_BREAK.split(chunk)) > 1:
                return self[lines[0]] + b"".join([self["\n" + line] for line in lines[1:]])
            else:
                ids = self._ids(chunk if starts_line else "\x20" + chunk)
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if len(self) > self._max_chunks:
            self._old = dict(self)
            self.clear()
        first, *rest = _cut(text)
        plain = first.isascii() and first.isalpha()
        return (_packed(self._encode_pretoken(first)) if plain else self._ids(first)) + b"".join(map(self.__getitem__, rest))


_LOADED: dict[tuple[int, int], ChunkEncoder] = {}


def _shown_bytes() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters as themselves, the
    others in order from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def tokenizers_encoder(definition: str, max_chunks: int = MAX_CHUNKS) -> ChunkEncoder:
    """The encoder of a byte-level tokenizer definition (JSON text), one per Python worker.

    It remembers up to twice ``max_chunks`` chunks, which take about 180 bytes each.
    """
    key = hash(definition), max_chunks
    if key not in _LOADED:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        model = tokenizer.model

        def pretoken(text: str) -> list[int]:
            # Among ASCII letters and the space before them, only the space is written differently.
            written = text.replace("\x20", shown[0x20]) if text.isascii() else text.encode().decode("latin-1").translate(shown)
            return [t.id for t in model.tokenize(written)]

        shown = _shown_bytes()
        _LOADED[key] = ChunkEncoder(lambda text: tokenizer.encode(text, add_special_tokens=False).ids, pretoken, max_chunks)
    return _LOADED[key]


def release_encoders() -> None:
    """Free what a reused Python worker still holds from an earlier encoding stage."""
    _LOADED.clear()


def tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer definition; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    import os

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
