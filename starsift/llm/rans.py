"""Static range asymmetric numeral system (rANS) coding of token ids (Duda 2013; interleaving follows Giesen 2014).

All numbers are little-endian. Stream layout:

    u64 ids, u32 symbols, u32 precision
    u32[symbols] id, u32[symbols] frequency     frequency table shared by all blocks; sums to 2^precision
    u32[blocks] size, u32[blocks] CRC-32        one entry per block
    u32 CRC-32 of all the above
    the blocks

Each block encodes 65,536 ids independently of the others. Block layout:

    u64[4][32] states, u32[4] word offset       a checkpoint every 16,384 ids
    u32[] words                                 output of 32 interleaved coders, in read order

Decoding can start at any checkpoint, so the segments between checkpoints are decoded in parallel, and
reading a range of ids only decodes the segments it overlaps.
"""

import struct
import zlib

import numpy as np

N_LANES = 32
STEPS_PER_CHECKPOINT = 512
CHECKPOINTS_PER_BLOCK = 4
IDS_PER_CHECKPOINT = N_LANES * STEPS_PER_CHECKPOINT
IDS_PER_BLOCK = IDS_PER_CHECKPOINT * CHECKPOINTS_PER_BLOCK

# Each coder's state stays in [2^31, 2^63); renormalization writes or reads 32 bits at a time.
_STATE_LOWER_BOUND = 1 << 31
_HEADER_FORMAT = "<QII"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_CHECKPOINTS_DTYPE = np.dtype(
    [
        ("states", "<u8", (CHECKPOINTS_PER_BLOCK, N_LANES)),
        ("offsets", "<u4", CHECKPOINTS_PER_BLOCK),
    ]
)


class CorruptDataError(ValueError):
    """Raised when stored token ids are corrupt or truncated."""


def _quantize_frequencies(counts: np.ndarray, precision: int) -> np.ndarray:
    """Scale `counts` to approximately proportional positive integers that sum to 2^precision."""
    frequencies = 1 + counts * ((1 << precision) - len(counts)) // counts.sum()
    frequencies[counts.argmax()] += (1 << precision) - frequencies.sum()
    return frequencies


def _encode_blocks(
    symbols: np.ndarray, frequencies: np.ndarray, precision: int
) -> list[bytes]:
    """Encode all blocks in one vectorized pass, from the last step to the first."""
    n_blocks = -(-len(symbols) // IDS_PER_BLOCK)
    # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
    grid = np.pad(
        symbols,
        (0, n_blocks * IDS_PER_BLOCK - len(symbols)),
        constant_values=len(frequencies),
    )
    grid = grid.reshape(n_blocks, -1, N_LANES).swapaxes(0, 1)[
        : -(-len(symbols) // N_LANES)
    ]
    freq_table = np.append(frequencies, 1 << precision).astype(np.uint64)
    cumulative_freqs = np.append(np.cumsum(frequencies) - frequencies, 0).astype(
        np.uint64
    )

    states = np.full((n_blocks, N_LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(grid.shape, "<u4")
    is_written = np.empty(grid.shape, bool)
    checkpoints = np.zeros(n_blocks, _CHECKPOINTS_DTYPE)
    for step in reversed(range(len(grid))):
        step_symbols = grid[step].astype(np.intp)
        step_freqs = freq_table.take(step_symbols)
        words[step], is_written[step] = states, states >> (63 - precision) >= step_freqs
        quotient, remainder = np.divmod(
            states >> (is_written[step] * np.uint8(32)), step_freqs
        )
        states = (
            (quotient << precision) + remainder + cumulative_freqs.take(step_symbols)
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            checkpoints["states"][:, step // STEPS_PER_CHECKPOINT] = states

    blocks = []
    for n in range(n_blocks):
        written_indices = np.flatnonzero(is_written[:, n])
        checkpoints["offsets"][n] = np.searchsorted(
            written_indices, range(0, IDS_PER_BLOCK, IDS_PER_CHECKPOINT)
        )
        blocks.append(
            checkpoints[n].tobytes() + words[:, n].take(written_indices).tobytes()
        )
    return blocks


def compress(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids into one stream, using a frequency table built from all of them."""
    counts = np.bincount(ids)
    alphabet = np.flatnonzero(counts)
    precision = len(alphabet).bit_length() + 5
    frequencies = _quantize_frequencies(counts[alphabet], precision)
    blocks = _encode_blocks(
        (np.cumsum(counts > 0, dtype=np.int32) - 1)[ids], frequencies, precision
    )

    tables = np.concatenate(
        [alphabet, frequencies, list(map(len, blocks)), list(map(zlib.crc32, blocks))]
    )
    header = (
        struct.pack(_HEADER_FORMAT, len(ids), len(alphabet), precision)
        + tables.astype("<u4").tobytes()
    )
    return b"".join([append_checksum(header), *blocks])


def append_checksum(data: bytes) -> bytes:
    """Return `data` with its CRC-32 appended."""
    return data + zlib.crc32(data).to_bytes(4, "little")


def verify_checksum(
    data: memoryview, size: int, description: str
) -> tuple[memoryview, memoryview]:
    """Verify the first `size` bytes against the CRC-32 that follows; return them and the data after the checksum."""
    if data[size : size + 4] != zlib.crc32(data[:size]).to_bytes(4, "little"):
        raise CorruptDataError(f"the checksum of {description} does not match")
    return data[:size], data[size + 4 :]


def _decode_segments(
    blocks: list[memoryview],
    segments: slice,
    n_steps: int,
    frequencies: np.ndarray,
    precision: int,
) -> np.ndarray:
    """Decode symbols starting from each checkpoint in `blocks` selected by `segments`."""
    checkpoints = np.concatenate(
        [np.frombuffer(block, _CHECKPOINTS_DTYPE, 1) for block in blocks]
    )
    streams = [
        np.frombuffer(block, "<u4", offset=_CHECKPOINTS_DTYPE.itemsize)
        for block in blocks
    ]
    # Decoders keep reading past the last id; the caller discards the extra symbols.
    words = np.concatenate([*streams, np.zeros(1, "<u4")])
    stream_starts = np.cumsum([0, *map(len, streams[:-1])])
    positions = (stream_starts[:, None] + checkpoints["offsets"]).ravel()[segments]
    states = (
        checkpoints["states"].reshape(-1, N_LANES)[segments].ravel().astype(np.int64)
    )

    slot_to_symbol = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
    cumulative_freqs = np.cumsum(frequencies) - frequencies
    symbols = np.empty((len(positions), n_steps, N_LANES), np.int32)
    for step in range(n_steps):
        slots = states & ((1 << precision) - 1)
        decoded = slot_to_symbol.take(slots).astype(np.intp)
        symbols[:, step] = decoded.reshape(-1, N_LANES)
        states = (
            frequencies.take(decoded) * (states >> precision)
            + slots
            - cumulative_freqs.take(decoded)
        )

        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        n_read = np.bincount(renorm_lanes // N_LANES, minlength=len(positions))
        positions += n_read
        read_offsets = np.repeat(positions - np.cumsum(n_read), n_read) + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << 32 | words.take(
            read_offsets, mode="clip"
        )
    return symbols.ravel()


def decompress(
    stream: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids at positions [`start`, `stop`). Raise `CorruptDataError` if any data they require is corrupt."""
    stream = memoryview(stream)
    if len(stream) < _HEADER_SIZE:
        raise CorruptDataError("the stream is cut short")
    n_ids, n_symbols, precision = struct.unpack_from(_HEADER_FORMAT, stream)
    n_blocks = -(-n_ids // IDS_PER_BLOCK)
    header, body = verify_checksum(
        stream, _HEADER_SIZE + 8 * (n_symbols + n_blocks), "the frequency table"
    )
    tables = np.frombuffer(header, "<u4", offset=_HEADER_SIZE)
    alphabet, frequencies, sizes, checksums = np.split(
        tables, np.cumsum([n_symbols, n_symbols, n_blocks])
    )

    stop = n_ids if stop is None else min(stop, n_ids)
    if start >= stop:
        return alphabet[:0]
    blocks, ends = [], np.cumsum(sizes)
    for n in range(start // IDS_PER_BLOCK, -(-stop // IDS_PER_BLOCK)):
        blocks.append(body[ends[n] - sizes[n] : ends[n]])
        if zlib.crc32(blocks[-1]) != checksums[n]:
            raise CorruptDataError(f"the checksum of block {n} does not match")

    first, n_skipped = divmod(start % IDS_PER_BLOCK, IDS_PER_CHECKPOINT)
    n_needed = n_skipped + stop - start
    segments = slice(first, first - (-n_needed // IDS_PER_CHECKPOINT))
    n_steps = min(STEPS_PER_CHECKPOINT, -(-n_needed // N_LANES))
    return alphabet[
        _decode_segments(
            blocks, segments, n_steps, frequencies.astype(np.int64), precision
        )[n_skipped:n_needed]
    ]
