"""Token ids of whole texts through the ``tokenizers`` library, memoised.

A byte-pair tokenizer splits a text before it merges pairs, and it always
splits at white space. The ids of a text are therefore those of its chunks
laid end to end. ``ChunkEncoder`` sends each different chunk to the library
once per worker and keeps its ids in two generations of bounded size, so
frequent chunks stay while rare ones go. A run of Latin letters is always one
piece of the split, so such a run goes straight to the library's merge model.
Tokens that the tokenizer file adds, such as an end-of-text marker, are cut out
of a text first, as the library does.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

from linkloom.llm.common import worker_memory

#: Unicode white space, as the library's split patterns see it.
_WS = "\t-\r \x85\xa0  -     　"

#: Chunks for tokenizers that drop white space.
DROPPED_SPACE = re.compile(f"[^{_WS}]+")

#: Chunks for byte-level tokenizers, where one space belongs to the next word.
LEADING_SPACE = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]")

#: Letters that no normalizer composes, and what may follow them in a chunk.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"[!-&(-/:-@\[-`{-~]"
WORD = re.compile(f"( ?[{_LETTERS}]+)({_MARKS}*)")

#: Chunks kept in each of the two generations.
GENERATION = 1_000_000


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {t.content: _packed([i]) for i, t in added.items()}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(longest_first)})") if added else None
        #: Added tokens that take in their surroundings are left to the library.
        self.whole = any(t.normalized or t.single_word or t.lstrip or t.rstrip for t in added.values())
        self.chunks = LEADING_SPACE if self._keeps_space() else DROPPED_SPACE
        self.lowers = self._ids("A") == self._ids("a")
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0x20, 0x100) if c == 0x20 or re.match(f"[{_LETTERS}]", chr(c))]
        self.byte_names = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _keeps_space(self) -> bool:
        return bool(self._ids(" "))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; NULL and empty texts have none."""
        if not text:
            return b""
        if self.whole:
            return _packed(self._ids(text))
        if any(token in text for token in self.added):
            pieces = self.cuts.split(text)
            return b"".join(self.added[p] if i % 2 else self._encode_piece(p) for i, p in enumerate(pieces))
        return self._encode_piece(text)

    def _encode_piece(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        chunks = self.chunks.findall(text)
        missing = set(chunks).difference(self.young)
        if missing:
            if len(self.young) > GENERATION:
                self.old, self.young = self.young, {}
                missing = set(chunks)
            old = self.old
            fresh = []
            for chunk in missing:
                ids = old.get(chunk)
                if ids is None:
                    fresh.append(chunk)
                else:
                    self.young[chunk] = ids
            self._learn(fresh)
        return b"".join(map(self.young.__getitem__, chunks))

    def _learn(self, chunks: list[str]) -> None:
        for chunk in chunks:
            word = WORD.fullmatch(chunk)
            if not word:
                self.young[chunk] = _packed(self._ids(chunk))
                continue
            letters, marks = word.groups()
            ids = self.young.get(letters)
            if ids is None:
                name = (letters.lower() if self.lowers else letters).translate(self.byte_names)
                ids = _packed([token.id for token in self.tokenizer.model.tokenize(name)])
                self.young[letters] = ids
            if marks:
                if marks not in self.young:
                    self.young[marks] = _packed(self._ids(marks))
                self.young[chunk] = ids + self.young[marks]


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def encoder(path: str) -> ChunkEncoder:
    """The encoder of a tokenizer file, one per worker process."""
    encoders = worker_memory()
    if path not in encoders:
        encoders[path] = ChunkEncoder(path)
    return encoders[path]
