"""Encode texts through a cache of short pieces.

A byte-level or word-level tokenizer never forms a token across a space that is
followed by a visible character, so a text can be cut before each such space and
the pieces encoded on their own. Most pieces are words seen before: only new ones
are encoded, in batches of about equal bytes. A text that holds one of the
tokenizer's special strings is encoded whole, as the tokenizer cuts it first.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

BATCH_BYTES = 1 << 17
CACHED_PIECES = 400_000
#: A lone surrogate marks a text's first piece, which has no space before it; no valid text holds one.
FIRST = "\ud800"
_SPACE_BEFORE_VISIBLE = re.compile(r" (?=\S)")
_SPACE_BEFORE_OTHER = re.compile(r" (?:\s|$)")


def cut(text: str) -> list[str]:
    """Pieces of a text, cut at each space before a visible character; that space is left out."""
    return _SPACE_BEFORE_VISIBLE.split(text) if _SPACE_BEFORE_OTHER.search(text) else text.split(" ")


def balanced(pieces: Iterable[str]) -> Iterator[list[str]]:
    """Batches of pieces of like length and about ``BATCH_BYTES`` characters each."""
    batch, size = [], 0
    for piece in sorted(pieces, key=len):
        batch.append(piece)
        size += len(piece) + 16
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceCache:
    """What ``encode`` gives for each piece of a text; about ``CACHED_PIECES`` are kept, those in current use first."""

    def __init__(self, encode: Callable[[list[str]], list], special: Iterable[str] = ()):
        self.encode, self.special, self.known = encode, tuple(special), {}

    def __call__(self, texts: list[str]) -> Iterator[Iterator]:
        pieces = []
        for text in texts:
            parts = [text] if any(s in text for s in self.special) else cut(text)
            parts[0] = FIRST + parts[0]
            pieces.append(parts)
        wanted = set().union(*pieces)
        new = wanted - self.known.keys()
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known = {piece: self.known[piece] for piece in wanted - new}
        for batch in balanced(new):
            self.known.update(zip(batch, self.encode([p[1:] if p[0:1] == FIRST else " " + p for p in batch])))
        get = self.known.__getitem__
        return (map(get, parts) for parts in pieces)


_loaded: dict = {}


def library_cache(definition: str, kind: str) -> PieceCache:
    """Cache over a tokenizer of the tokenizers library, one per worker process and ``kind``.

    ``definition`` is the text of the tokenizer's JSON file. ``kind`` 'lengths' keeps
    token counts, 'ids' keeps ids as little-endian unsigned 32-bit integers.
    """
    key = (hash(definition), kind)
    if key not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import numpy as np
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(pieces: list[str]) -> list:
            found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return [len(x) for x in found] if kind == "lengths" else [np.array(x.ids, "<u4").tobytes() for x in found]

        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        _loaded[key] = PieceCache(encode, special)
    return _loaded[key]


def _bytes_of_characters() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: visible Latin-1 stands for itself, 256 on for the rest."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoder(definition: str, pattern: str) -> Callable[[str], bytes]:
    """Encoder of whole texts to ids (little-endian unsigned 32-bit integers), one per worker process.

    ``definition`` is the text of a byte-level BPE's JSON file whose merges are in the order
    of their ids, ``pattern`` how it splits texts. tiktoken does the work, at about an eighth
    of the tokenizers library's time and with the same ids. Its split fails on runs of
    hundreds of thousands of blanks; texts with such runs go to the tokenizers library.
    """
    key = (hash(definition), pattern)
    if key not in _loaded:
        import tiktoken

        parsed = json.loads(definition)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        vocab, byte = parsed["model"]["vocab"], _bytes_of_characters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        merged = [vocab[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's merges are not in the order of their ids")
        ranks = {bytes(map(byte.__getitem__, token)): rank for token, rank in vocab.items() if token not in special}
        coder = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> bytes:
            try:
                return coder.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
            except ValueError:
                return b"".join(next(library_cache(definition, "ids")([text])))

        _loaded[key] = encode
    return _loaded[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
