"""Token ids of whole texts, each distinct stretch of text being encoded once."""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
MOST_KNOWN = 1_500_000

# Byte-level models see each byte as a character: printable Latin-1 as it is, others from code 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    No token of the tokenizers used here reaches from a word into the white
    space after it, so a text may be cut there and each chunk (white space and
    the word after it) encoded by itself.  Corpora repeat their words, so most
    chunks are looked up.  If the tokenizer ignores case and white space, the
    chunks do too.  When the lookup holds ``most_known`` chunks, the half learnt
    first stays, as frequent words are met early; that bounds its memory.
    """

    def __init__(self, definition: bytes, most_known: int = MOST_KNOWN):
        self.most_known = most_known
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.special = [t.content.lower().encode()
                        for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = self._ids(["\n A", "a"])[0] == self._ids(["a"])[0]
        self.marks = dict(zip(".,", self._ids([".", ","])))
        self.known: dict[str | bytes, bytes] = {}
        self.stays_letter = lru_cache(None)(self._stays_letter)

    def _ids(self, chunks: list[str]) -> list[bytes]:
        return [_packed(found.ids) for found in
                self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _stays_letter(self, char: str) -> bool:
        """Whether the tokenizer sees one letter; some become a letter and a mark, which joins what follows."""
        normal = self.tokenizer.normalizer
        char = normal.normalize_str(char) if normal and char else char
        return len(char) == 1 and char.isalpha()

    def _is_word(self, chunk: str) -> bool:
        """Whether the tokenizer hands the chunk to its model unchanged and in one piece."""
        if self.plain:
            return chunk.isalpha() and chunk.islower() and unicodedata.is_normalized("NFC", chunk)
        return (chunk[1:] if chunk[0] == " " else chunk).isalpha()

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk; single words go to the model directly, which is much faster."""
        model = self.tokenizer.model
        found = {c: _packed([t.id for t in model.tokenize(c.encode().decode("latin-1").translate(_BYTES))])
                 for c in chunks if self._is_word(c)}
        others = [c for c in chunks if c not in found]
        found.update(zip(others, self._ids(others)))
        return [found[c] for c in chunks]

    def _chunks(self, text: str) -> list[str] | list[bytes]:
        if self.plain:
            folded = text.encode().lower()  # ASCII letters only
            if not any(token in folded for token in self.special):
                return folded.split()  # at ASCII white space only
        return _CHUNK.findall(text)

    def _learn(self, unseen: set[str | bytes]) -> None:
        """Encode new chunks; a full stop or comma after a letter is a token of its own."""
        texts = {c: c if isinstance(c, str) else c.decode() for c in unseen}
        marked = {c for c, t in texts.items() if t[-1] in self.marks and self.stays_letter(t[-2:-1])}
        stems = list({c[:-1] for c in marked}.union(unseen - marked).difference(self.known))
        self.known.update(zip(stems, self._chunk_ids([c if isinstance(c, str) else c.decode() for c in stems])))
        for c in marked:
            self.known[c] = self.known[c[:-1]] + self.marks[texts[c][-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.most_known:
            self.known = dict(islice(self.known.items(), self.most_known // 2))
        chunks = [self._chunks(text) for text in texts]
        self._learn(set(chain.from_iterable(chunks)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, row)) for row in chunks]


@lru_cache(maxsize=2)
def encoder(definition: bytes, most_known: int = MOST_KNOWN) -> ChunkEncoder:
    """The encoder of this process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    return ChunkEncoder(definition, most_known)


def in_groups(texts: pa.Array, characters: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of about so many characters, nulls as empty texts.

    Each run is read from the Arrow array when it is asked for.
    """
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
