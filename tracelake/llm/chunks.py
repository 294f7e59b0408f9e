"""Encoding of whole texts through a cache of space-separated chunks.

Byte-level tokenizers with the usual split pattern never join a character other than white
space with the space after it. A text may therefore be cut before each such space, and
its ids are those of its chunks in order. Most chunks repeat, so each is encoded once per
worker and looked up from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

#: A cut before a space is wrong where white space stands before it; such texts are encoded whole.
_RUNS = tuple(chr(c) + " " for c in range(0x3001) if chr(c).isspace())


class ChunkCache:
    """Turns texts into ids, as little-endian unsigned 32-bit integers.

    ``encode`` gives the ids of each of many strings. ``encode_run`` does so for chunks that may also be
    joined and encoded as one string, as none of them ends in white space; without it ``encode`` does that too.
    The cache is emptied when it holds ``most`` chunks, which bounds memory and never changes a result.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        encode_run: Callable[[list[str]], Iterable[bytes]] | None = None,
        most: int = 1_000_000,
    ):
        self.encode = encode
        self.encode_run = encode_run or encode
        self.most = most
        self.known: dict[str, bytes] = {}

    def _chunks(self, parts: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct part with a space before it."""
        found = dict.fromkeys(parts)
        found = dict(zip(found, map(self.known.get, found)))
        new = [part for part, ids in found.items() if ids is None]
        last = [part for part in new if not part or part[-1].isspace()]  # only at the end of a text
        if last:
            ends = set(last)
            new = [part for part in new if part not in ends]
        for some, encode in ((new, self.encode_run), (last, self.encode)):
            if some:
                got = dict(zip(some, encode([" " + part for part in some])))
                self.known.update(got)
                found.update(got)
        return found

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, none for a null or empty one."""
        if len(self.known) > self.most:
            self.known.clear()
        starts: list[str] = []
        rest: list[list[str] | None] = []
        for text in texts:
            if not text:
                rest.append(None)
            elif text[0] == " " or any(run in text for run in _RUNS):
                starts.append(text)
                rest.append([])
            else:
                start, *parts = text.split(" ")
                starts.append(start)
                rest.append(parts)
        # Looked up once for all these texts: the few chunks of a group are quicker to reach than those of the whole cache.
        found = self._chunks(chain.from_iterable(filter(None, rest)))
        begun = iter(self.encode(starts))
        for parts in rest:
            yield b"" if parts is None else next(begun) + b"".join(map(found.__getitem__, parts))


def in_groups(values: Iterable[str | None], most_chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Cut an iterable of texts into lists of about ``most_chars`` characters."""
    group: list[str | None] = []
    size = 0
    for value in values:
        group.append(value)
        size += len(value or "")
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group
