"""Read and write Zstandard-compressed WARC archives: a dictionary frame, then a frame per record."""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard

# Magic numbers for data frames, the skippable dictionary frame, and all skippable frames.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGICS = tuple(
    bytes([low_byte]) + b"\x2a\x4d\x18" for low_byte in range(0x50, 0x60)
)
EMPTY_SKIPPABLE_FRAME = SKIPPABLE_MAGICS[0] + bytes(4)
# Archives are split on this delimiter when read. It starts each frame and recurs within long ones.
PIECE_SEPARATOR = FRAME_MAGIC[:2]

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("WARC-Record-ID", "WARC-Type", "WARC-Date", "Content-Length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 2**16
# The dictionary is trained on prefixes of at most this many evenly spaced records.
DICTIONARY_SAMPLES = 512
MAX_RECORD_BYTES = 2**30


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed or exceeds the size limit."""


class ArchiveWriter:
    """Build an archive in chunks, training a dictionary on the first if it has enough data."""

    def __init__(self, date: str, max_record_bytes: int):
        self._date = date
        self._max_record_bytes = max_record_bytes
        self._compressor = None

    def chunk(self, pages: list[dict[str, Any]]) -> bytes:
        """Return one compressed frame per page, preceded by the archive header on the first call."""
        records = [_page_record(page, self._date) for page in pages]
        dictionary_frame = b""
        for page, record in zip(pages, records, strict=True):
            if len(record) > self._max_record_bytes:
                limit = f"more than {self._max_record_bytes} bytes"
                raise ArchiveError(f"The record of page {page['page_id']} has {limit}")
        if self._compressor is None:
            records.insert(0, _warcinfo_record(records, self._date))
            dictionary = _train_dictionary(records)
            self._compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=True
            )
            if dictionary is not None:
                plain_compressor = zstandard.ZstdCompressor(write_checksum=True)
                dict_bytes = plain_compressor.compress(dictionary.as_bytes())
                dictionary_frame = (
                    DICTIONARY_MAGIC + struct.pack("<I", len(dict_bytes)) + dict_bytes
                )
        return b"".join([dictionary_frame, *map(self._compressor.compress, records)])


class _StreamBuffer:
    """A lookahead buffer that reads chunks on demand and retains only unconsumed bytes."""

    def __init__(self, chunks: Iterable[bytes]):
        self.offset = 0
        self._chunks = iter(chunks)
        self._held = bytearray()

    def peek(self, start: int, end: int) -> bytes:
        """Return bytes ``[start:end]`` relative to the offset, or fewer at the end of the stream."""
        while len(self._held) < end and (chunk := next(self._chunks, None)) is not None:
            self._held += chunk
        return bytes(self._held[start:end])

    def drop(self, n_bytes: int) -> None:
        """Discard up to ``n_bytes`` buffered bytes and advance the offset."""
        self.offset += min(n_bytes, len(self._held))
        del self._held[:n_bytes]

    def drop_until(self, marker: bytes) -> None:
        """Advance at least one byte, stopping at the next ``marker`` or the end of the stream."""
        self.drop(1)
        while (position := self._held.find(marker)) < 0:
            self.drop(max(len(self._held) - len(marker), 0))
            if not self.peek(len(self._held), len(self._held) + 1):
                position = len(self._held)
                break
        self.drop(position)


def read_archive(
    chunks: Iterable[bytes], max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict[str, Any]]:
    """Yield each record's ``offset`` and ``frame_bytes`` with its parsed fields or an ``error``.

    Frames are buffered one at a time. After a corrupt one, reading resumes at the next magic number.
    """
    buffer = _StreamBuffer(chunks)
    decompressor = zstandard.ZstdDecompressor()
    while magic := buffer.peek(0, 4):
        offset, record = buffer.offset, None
        try:
            frame = _next_frame(buffer, max_record_bytes)
            if offset == 0 and magic == DICTIONARY_MAGIC:
                decompressor = _decompressor_for(frame[8:])
            elif magic not in SKIPPABLE_MAGICS:
                record = _parse_record(
                    _decompress_frame(decompressor, frame, max_record_bytes)
                )
            buffer.drop(len(frame))
        except (ArchiveError, zstandard.ZstdError) as error:
            buffer.drop_until(FRAME_MAGIC)
            record = {"error": str(error)}
        if record:
            yield {"offset": offset, "frame_bytes": buffer.offset - offset} | record


def streamed_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Group ``file, file_bytes, piece`` rows into a byte stream per file, restoring separators."""

    def iter_chunks(rows: Iterator[dict]) -> Iterator[bytes]:
        offset = 0
        for row in rows:
            yield (row["piece"] + PIECE_SEPARATOR)[: row["file_bytes"] - offset]
            offset += len(row["piece"]) + len(PIECE_SEPARATOR)

    slices = (
        batch[start : start + 64]
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
    return (
        (file, iter_chunks(group))
        for file, group in groupby(rows, lambda row: row["file"])
    )


def _warcinfo_record(records: list[bytes], date: str) -> bytes:
    block = b"software: casemill\r\nformat: WARC File Format 1.1\r\n"
    records_hash = hashlib.sha256(
        b"".join(record[:128] for record in records)
    ).hexdigest()
    fields = {"Content-Type": "application/warc-fields"}
    return _build_record("warcinfo", _record_id(records_hash), date, fields, block)


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    """Return a deterministic ID so a revisit record can reference its original without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _page_record(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d" % len(payload) + BLANK_LINE
    fields = {
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    record_id = _record_id(page["page_id"], page["payload_key"])
    if page["original_id"] in (None, page["page_id"]):
        return _build_record("response", record_id, date, fields, block + payload)
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(page["original_id"], page["payload_key"])
    return _build_record("revisit", record_id, date, fields, block)


def _build_record(
    record_type: str,
    record_id: str,
    date: str,
    extra_fields: dict[str, object],
    block: bytes,
) -> bytes:
    fields = (
        dict(zip(REQUIRED_FIELDS, (record_id, record_type, date, len(block))))
        | extra_fields
    )
    lines = [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    sampled_records = records[:: len(records) // DICTIONARY_SAMPLES + 1]
    samples = [record[:DICTIONARY_BYTES] for record in sampled_records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def _next_frame(buffer: _StreamBuffer, max_record_bytes: int) -> bytes:
    """Return the frame at the buffer's offset, sizing it from block headers without decompressing."""
    # Allow for incompressible content, which grows by a few bytes per block.
    head = buffer.peek(0, 18)
    max_frame_bytes = max_record_bytes * 1.01 + 2**20
    if head.startswith(SKIPPABLE_MAGICS):
        end = 8 + int.from_bytes(head[4:8], "little")
    elif head.startswith(FRAME_MAGIC):
        end = zstandard.frame_header_size(head)
        is_last = False
        while not is_last and end <= max_frame_bytes:
            block_header = int.from_bytes(
                buffer.peek(end, end + 3) or b"\x01", "little"
            )
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(head).has_checksum
    else:
        raise ArchiveError("not a Zstandard frame")
    if end > max_frame_bytes:
        raise ArchiveError(f"the frame has more than {max_record_bytes} bytes")
    if len(frame := buffer.peek(0, end)) < end:
        raise ArchiveError("the frame is cut off")
    return frame


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ArchiveError(f"the frame expands to more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _decompressor_for(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary stored either uncompressed or as its own frame."""
    if dict_bytes.startswith(FRAME_MAGIC):
        dict_bytes = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_bytes, MAX_RECORD_BYTES
        )
    dictionary = zstandard.ZstdCompressionDict(dict_bytes, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, body = record.partition(BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    pairs = [line.partition(":") for line in lines]
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    record_type = fields.get("warc-type")
    payload = body.removesuffix(BLANK_LINE)
    block_bytes = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    algorithm, _, header_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    header_digest = (
        header_digest if algorithm == "SHA1" and len(header_digest) == 32 else None
    )
    digest = header_digest if record_type == "revisit" else _digest(payload)

    missing = [name for name in REQUIRED_FIELDS if not fields.get(name.lower())]
    error = None
    if version not in VERSIONS:
        error = "not a WARC record"
    elif not all(colon for _, colon, _ in pairs):
        error = "a header line has no colon"
    elif missing:
        error = f"{missing[0]} is missing"
    elif not body.endswith(BLANK_LINE):
        error = "the record does not end with a blank line"
    elif fields["content-length"].lstrip("0") != str(block_bytes).lstrip("0"):
        error = f"Content-Length differs from the block's {block_bytes} bytes"
    elif header_digest not in (None, digest):
        error = "the payload differs from its digest"
    return {
        "record_type": record_type,
        "headers": fields,
        "payload": None if error or record_type == "revisit" else payload,
        "payload_digest": None if error else digest,
        "error": error,
    }
