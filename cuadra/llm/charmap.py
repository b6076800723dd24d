"""Normalisation through a SentencePiece model's compiled character map, with alignment.

The map is a double-array trie from byte strings to replacements. At each place of a text
the longest string in the trie is replaced; other characters stay. Every byte of the result
remembers which bytes of the source it stands for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MARK = "▁"     # stands for a space inside pieces
MARK_BYTES = MARK.encode()


def fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """(number, value) of the fields of a serialised protocol buffer message."""
    at, out = 0, []

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            out.append((number, varint()))
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        out.append((number, message[at:at + size]))
        at += size
    return out


@dataclass
class Normalized:
    """``data`` in UTF-8; byte i of it stands for the source bytes begin[i] to end[i]."""

    data: bytes
    begin: np.ndarray
    end: np.ndarray


class CharacterMap:
    """The normaliser of a serialised SentencePiece model (or of a normaliser alone)."""

    def __init__(self, model: bytes):
        # In a model, field 3 is the normaliser; in it, field 2 is the compiled map and
        # fields 3 to 5 are switches that are on when absent.
        spec = dict(fields(b"".join(v for k, v in fields(model) if k == 3)))
        self.prefix, self.squeeze, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        compiled = spec.get(2, b"")
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        self.simple = not self.units and not self.squeeze

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest trie entry that starts at ``at``."""
        found = None
        unit = self.units[0]
        node = _offset(unit)
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= _offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found

    def __call__(self, text: str) -> Normalized:
        data = text.encode("utf-8", "replace")
        if self.simple:
            source = np.frombuffer(data, np.uint8)
            begin = np.repeat(np.arange(len(data), dtype=np.int32), np.where(source == 32, len(MARK_BYTES), 1)) \
                if self.escape else np.arange(len(data), dtype=np.int32)
            out, end = data.replace(b" ", MARK_BYTES) if self.escape else data, begin + 1
        else:
            out, begin, end = self._replace(data)
        if self.prefix and out:
            mark = MARK_BYTES if self.escape else b" "
            nothing = np.zeros(len(mark), np.int32)
            out, begin, end = mark + out, np.concatenate((nothing, begin)), np.concatenate((nothing, end))
        return Normalized(out, begin, end)

    def _replace(self, data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        mark = MARK_BYTES if self.escape else b" "
        parts: list[tuple[bytes, int, int]] = []
        at = 0
        while at < len(data):
            size, new = (self.units and self.longest(data, at)) or (_width(data[at]), None)
            new = data[at:at + size] if new is None else new
            # Only a space that follows no other space is kept when spaces are squeezed.
            for j in range(len(new)):
                if new[j] != 32:
                    parts.append((new[j:j + 1], at, at + size))
                elif not self.squeeze or parts and parts[-1][0] != mark:
                    parts.append((mark, at, at + size))
            at += size
        if self.squeeze and parts and parts[-1][0] == mark:
            parts.pop()
        lengths = [len(p) for p, _, _ in parts]
        begin, end = (np.repeat(np.array([p[k] for p in parts], np.int32), lengths) for k in (1, 2))
        return b"".join(p for p, _, _ in parts), begin, end


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 1 << 9) >> 6)


def _width(first: int) -> int:
    """Bytes of the UTF-8 character that starts with ``first``."""
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
