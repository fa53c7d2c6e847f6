"""Split batches of texts into pieces so that expensive work runs once per distinct piece."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Memory budget for cached pieces and their results.
REMEMBERED_BYTES = 48 << 20


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each one."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Return zero-copy byte slices of ``data`` between consecutive boundaries."""
    buffers = [
        None,
        pa.py_buffer(boundaries.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)


def cut(data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray) -> pa.ListArray:
    """Split each text into pieces, starting a new piece at each text offset and wherever ``start_mask`` is true."""
    is_boundary = np.append(start_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32),
        slice_bytes(data, boundaries),
    )


def split_at_word_boundaries(texts: pa.Array) -> pa.ListArray:
    """Split texts only at positions where word-level split patterns always start a new match.

    Splits occur before a space adjacent to a visible ASCII character, before a line feed that follows
    a visible ASCII character, and before a full stop or comma that follows an ASCII letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    after_visible = np.roll(is_visible, 1)
    after_letter = np.roll(is_letter, 1)
    is_visible_continuation = np.append(is_visible, False)
    is_visible_continuation[offsets] = False
    start_mask = (data == ord(" ")) & (after_visible | is_visible_continuation[1:])
    start_mask |= (data == ord("\n")) & after_visible
    start_mask |= ((data == ord(".")) | (data == ord(","))) & after_letter
    return cut(data, offsets, start_mask)


def encode_row_pieces(
    pieces: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each row's pieces, encoding each distinct piece only once."""
    dict_encoded = pieces.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


def remembering(
    compute: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Memoize ``compute`` per piece across calls. Each input array must contain distinct pieces.

    A full cache evicts its newer half, since frequent pieces tend to be seen first.
    """
    cached_pieces = pa.array([], pa.large_binary())
    results = compute(cached_pieces)

    def get_or_compute(pieces: pa.Array) -> pa.Array:
        nonlocal cached_pieces, results
        while cached_pieces.nbytes + results.nbytes > REMEMBERED_BYTES:
            cached_pieces, results = (
                cached_pieces[: len(cached_pieces) // 2],
                results[: len(cached_pieces) // 2],
            )
        input_indices, slots = pc.index_in(cached_pieces, pieces), np.full(
            len(pieces), -1
        )
        slots[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(cached_pieces) + np.arange(len(miss_indices))
        new_pieces = pieces.take(miss_indices)
        cached_pieces, results = pa.concat_arrays(
            [cached_pieces, new_pieces]
        ), pa.concat_arrays([results, compute(new_pieces)])
        return results.take(slots)

    return get_or_compute


def to_object_array(pieces: pa.Array) -> np.ndarray:
    """Convert to a NumPy object array of ``bytes`` (for pieces) or ``str`` (for texts)."""
    return pieces.to_numpy(zero_copy_only=False)


def hash_pieces(pieces: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each piece."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(pieces)), np.uint64, len(pieces)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values so that every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
