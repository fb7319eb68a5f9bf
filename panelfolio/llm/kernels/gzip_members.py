"""Random access to a gzip member of any size, caching only a few decompressed blocks in memory."""

import zlib
from collections import OrderedDict

import pyarrow as pa

CHUNK_BYTES = 16 << 10
BLOCK_BYTES = 1 << 20
HELD_BLOCKS = 4
# A decompressor checkpoint takes 40 kB, so keep one only for the last N blocks and for every Nth older block.
RESUMABLE_BLOCKS = 256


class GzipMember:
    """A reader for the member at ``start``. An initial scan checks its CRC and length, and finds its ``end``.

    The scan raises ``zlib.error`` if the member is corrupt, and ``EOFError`` if it is truncated.
    """

    def __init__(self, file: pa.NativeFile, start: int):
        self._file, self._size, self.end = file, 0, None
        self._states = {0: (zlib.decompressobj(wbits=31), start)}
        self._held = OrderedDict()
        while self.end is None:
            self._size += len(self._block(self._size // BLOCK_BYTES))

    def size(self) -> int:
        """Return the decompressed size in bytes."""
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        """Read up to ``length`` decompressed bytes starting at ``offset``."""
        stop = min(offset + length, self._size)
        starts = range(offset - offset % BLOCK_BYTES, stop, BLOCK_BYTES)
        return b"".join(
            self._block(pos // BLOCK_BYTES)[max(offset - pos, 0) : stop - pos]
            for pos in starts
        )

    def _block(self, target: int) -> bytes:
        if target not in self._held:
            for number in range(
                max(checkpoint for checkpoint in self._states if checkpoint <= target),
                target + 1,
            ):
                self._held[number] = self._inflate(number)
                if len(self._held) > HELD_BLOCKS:
                    self._held.popitem(last=False)
                if number % RESUMABLE_BLOCKS:
                    self._states.pop(number - RESUMABLE_BLOCKS, None)
        return self._held[target]

    def _inflate(self, number: int) -> bytes:
        decompressor, position = self._states[number]
        decompressor = decompressor.copy()
        block = bytearray()
        while len(block) < BLOCK_BYTES and not decompressor.eof:
            if not (chunk := decompressor.unconsumed_tail):
                chunk = self._file.read_at(CHUNK_BYTES, position)
                position += len(chunk)
            if not chunk:
                raise EOFError
            block += decompressor.decompress(chunk, BLOCK_BYTES - len(block))
        if decompressor.eof:
            self.end = position - len(decompressor.unused_data)
        else:
            self._states[number + 1] = decompressor, position
        return bytes(block)
