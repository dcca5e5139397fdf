"""Multi-member gzip files, whose independently compressed members are accessed by byte range.

Folders are URIs as returned by ``filesystem.to_arrow_uri``, on any filesystem that Arrow supports.
"""

import hashlib
import uuid
import zlib

from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
# For members of a few kilobytes, higher levels are much slower and save little space.
_COMPRESSION_LEVEL = 3


class MemberWriter:
    """Appends gzip members to a hidden temporary file and renames it once complete.

    File names are content-addressed, so a retried task writes either an identical file or one with
    a different name. It never changes the bytes that an earlier attempt's offsets point to.
    """

    def __init__(self, folder: str):
        self._system, self._folder = fs.FileSystem.from_uri(folder)
        self._system.create_dir(self._folder)
        self._hidden = f"{self._folder}/_{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._hidden, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append ``content`` as a gzip member and return its offset and compressed length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, suffix: str) -> str:
        """Close the file, move it to its final path and return the file name."""
        self._stream.close()
        filename = self._digest.hexdigest()[:32] + suffix
        self._system.move(self._hidden, f"{self._folder}/{filename}")
        return filename


class MemberReader:
    """Reads individual gzip members from a folder, caching the most recent file and member."""

    def __init__(self, folder: str):
        self._system, self._folder = fs.FileSystem.from_uri(folder)
        self._name = self._file = self._offset = self._content = None

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Return a member's decompressed content. Corrupt members fail checksum validation."""
        if filename != self._name:
            self._file = self._system.open_input_file(f"{self._folder}/{filename}")
            self._name, self._offset = filename, None
        if offset != self._offset:
            self._content = zlib.decompress(
                self._file.read_at(length, offset), _GZIP_WBITS
            )
            self._offset = offset
        return self._content
