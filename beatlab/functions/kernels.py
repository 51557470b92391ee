"""NumPy kernels applied to whole Arrow batches inside ``mapInArrow``: short-time spectra,
spectrogram images. Each works on a 2-D block of rows at once; none loops over rows in Python.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

# Blackman window coefficients (periodic form).
BLACKMAN_A = (0.42, 0.5, 0.08)

# Colour ramp anchors for spectrogram images, low to high: five points of the viridis scale.
DEFAULT_RAMP = ("#440154", "#3b528b", "#21918c", "#5ec962", "#fde725")


def periodic_blackman(m: int) -> np.ndarray:
    n = np.arange(m)
    a0, a1, a2 = BLACKMAN_A
    return a0 - a1 * np.cos(2 * np.pi * n / m) + a2 * np.cos(4 * np.pi * n / m)


def n_frames(length: int, nperseg: int, noverlap: int) -> int:
    hop = nperseg - noverlap
    return max(0, (length - noverlap) // hop) if length >= nperseg else 0


def stft_power(signals: np.ndarray, fs: float, nperseg: int, noverlap: int) -> np.ndarray:
    """One-sided power spectral density per frame, shape (rows, n_freq, n_frames).

    Frames start every ``nperseg - noverlap`` samples and are not padded; each frame has its mean
    removed and is multiplied by the periodic Blackman window; the density is scaled by
    ``1 / (fs * sum(w^2))`` and doubled for all bins but DC and (for even windows) Nyquist.
    """
    rows, length = signals.shape
    hop = nperseg - noverlap
    t = n_frames(length, nperseg, noverlap)
    n_freq = nperseg // 2 + 1
    if t == 0:
        return np.zeros((rows, n_freq, 0))
    idx = np.arange(t)[:, None] * hop + np.arange(nperseg)[None, :]
    frames = signals[:, idx].astype(np.float64)
    frames -= frames.mean(axis=2, keepdims=True)
    w = periodic_blackman(nperseg)
    spec = np.fft.rfft(frames * w, axis=2)
    power = (spec.real**2 + spec.imag**2) / (fs * np.sum(w * w))
    if nperseg % 2 == 0:
        power[..., 1:-1] *= 2
    else:
        power[..., 1:] *= 2
    return power.transpose(0, 2, 1)


def decibels(power: np.ndarray) -> np.ndarray:
    return 10.0 * np.log10(power + 1e-10)


def minmax(values: np.ndarray) -> np.ndarray:
    """Scales each row (over its last two axes) to [0, 1]; a flat row becomes zeros."""
    lo = values.min(axis=(1, 2), keepdims=True)
    hi = values.max(axis=(1, 2), keepdims=True)
    span = hi - lo
    return np.where(span > 0, (values - lo) / np.where(span > 0, span, 1.0), 0.0)


def linear_resize_matrix(n_out: int, n_in: int) -> np.ndarray:
    """Corner-aligned linear interpolation from ``n_in`` points to ``n_out`` points."""
    m = np.zeros((n_out, n_in))
    if n_in == 1:
        m[:, 0] = 1.0
        return m
    pos = np.arange(n_out) * (n_in - 1) / max(1, n_out - 1)
    lo = np.minimum(np.floor(pos).astype(int), n_in - 2)
    frac = pos - lo
    m[np.arange(n_out), lo] = 1.0 - frac
    m[np.arange(n_out), lo + 1] += frac
    return m


def ramp_table(ramp=DEFAULT_RAMP) -> np.ndarray:
    """Anchor colours as a (k, 3) array of floats in [0, 1]."""
    return np.array([[int(h[i : i + 2], 16) / 255.0 for i in (1, 3, 5)] for h in ramp])


def colour_map(values: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Maps values in [0, 1] through a piecewise-linear colour ramp; returns (..., 3) in [0, 1]."""
    k = len(anchors)
    pos = np.clip(values, 0.0, 1.0) * (k - 1)
    lo = np.minimum(np.floor(pos).astype(int), k - 2)
    frac = (pos - lo)[..., None]
    return anchors[lo] * (1.0 - frac) + anchors[lo + 1] * frac


# Levels of the colour lookup table; finer than the 256 output levels per channel.
LUT_LEVELS = 4096

# Compression of PNG files: higher levels take three times as long for a tenth less.
PNG_LEVEL = 4


def colour_lut(anchors: np.ndarray, levels: int = LUT_LEVELS) -> np.ndarray:
    """(3, levels) uint8 table of the ramp sampled at evenly spaced values in [0, 1]."""
    rgb = colour_map(np.linspace(0.0, 1.0, levels), anchors)
    return np.ascontiguousarray(np.rint(rgb * 255.0).astype(np.uint8).T)


def render_images(scaled: np.ndarray, size: int, anchors: np.ndarray) -> np.ndarray:
    """(rows, n_freq, n_frames) scaled spectra → uint8 (rows, 3, size, size) images, channel first,
    low frequencies at the bottom row."""
    rows, n_freq, t = scaled.shape
    rf = np.ascontiguousarray(linear_resize_matrix(size, n_freq)[::-1])
    rt = np.ascontiguousarray(linear_resize_matrix(size, t).T)
    lut = colour_lut(anchors)
    # Interpolation stays within the range of its input.
    outside = ((scaled < 0) | (scaled > 1)).any()
    grid, idx = np.empty((size, size)), np.empty((size, size), np.intp)
    images = np.empty((rows, len(lut), size, size), np.uint8)
    # One image at a time stays in a core's cache.
    for image, spectrum in zip(images, scaled, strict=True):
        np.matmul(np.matmul(rf, spectrum), rt, out=grid)
        if outside:
            np.clip(grid, 0.0, 1.0, out=grid)
        grid *= lut.shape[1] - 1
        grid += 0.5
        # Two short casts take half the time of the one from double precision to a 64-bit index.
        idx[:] = grid.astype(np.int32)
        for channel, levels in enumerate(lut):
            levels.take(idx, out=image[channel], mode="clip")
    return images


def png(image: np.ndarray) -> bytes:
    """A uint8 image (3, height, width) as a PNG file. Each pixel is stored as its difference from its left
    neighbour, which suits smooth images."""
    _, height, width = image.shape
    pixels = image.transpose(1, 2, 0).reshape(height, 3 * width)
    lines = np.empty((height, 1 + 3 * width), np.uint8)
    lines[:, 0] = 1
    lines[:, 1:4] = pixels[:, :3]
    np.subtract(pixels[:, 3:], pixels[:, :-3], out=lines[:, 4:])
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunks = [(b"IHDR", header), (b"IDAT", zlib.compress(lines.tobytes(), PNG_LEVEL)), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data)) for name, data in chunks
    )


def png_pixels(data: bytes) -> np.ndarray:
    """The image (3, height, width) in a PNG file that :func:`png` wrote."""
    width, height = struct.unpack(">II", data[16:24])
    (length,) = struct.unpack(">I", data[33:37])
    lines = np.frombuffer(zlib.decompress(data[41 : 41 + length]), np.uint8).reshape(height, 1 + 3 * width)
    return np.cumsum(lines[:, 1:].reshape(height, width, 3), axis=1, dtype=np.uint8).transpose(2, 0, 1)


def list_block(column: pa.Array, width: int | None = None, dtype=np.float64) -> np.ndarray:
    """A column of equal-length lists, or of :func:`packed_array`, as a 2-D array. Null rows or ragged lengths raise."""
    if column.null_count:
        raise ValueError("null signal in a block of signals")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_binary(column.type):
        column = _unpacked(column)
    offsets = np.asarray(column.offsets)
    lengths = np.diff(offsets)
    n = len(column)
    if n == 0:
        return np.zeros((0, width or 0), dtype=dtype)
    if lengths.min() != lengths.max():
        raise ValueError(f"signals of unequal length in one block: {lengths.min()}..{lengths.max()}")
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    if values.null_count:
        raise ValueError("null element in a signal")
    block = np.asarray(values.to_numpy(zero_copy_only=False), dtype=dtype).reshape(n, lengths[0])
    if not np.isfinite(block).all():
        raise ValueError("non-finite element in a signal")
    return block


def ragged_blocks(column: pa.Array, dtype=np.float64):
    """Splits a list column into equal-length groups: yields (row indices, 2-D block) per length.
    Null rows and null or non-finite elements raise."""
    if column.null_count:
        raise ValueError("null signal in a block of signals")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = np.asarray(column.offsets)
    lengths = np.diff(offsets)
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0]) if len(column) else column.values
    if values.null_count:
        raise ValueError("null element in a signal")
    flat = np.asarray(values.to_numpy(zero_copy_only=False), dtype=dtype)
    if not np.isfinite(flat).all():
        raise ValueError("non-finite element in a signal")
    starts = offsets[:-1] - offsets[0]
    for length in np.unique(lengths):
        rows = np.nonzero(lengths == length)[0]
        idx = starts[rows][:, None] + np.arange(length)[None, :]
        yield rows, flat[idx] if length else np.zeros((len(rows), 0), dtype=dtype)


def packed_array(block: np.ndarray) -> pa.Array:
    """The rows of an array, flattened, as a binary column of single-precision numbers."""
    flat = np.ascontiguousarray(block.reshape(len(block), -1), np.float32)
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * (4 * flat.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def _unpacked(column: pa.BinaryArray) -> pa.ListArray:
    """A column of :func:`packed_array` as one of lists, over the same memory."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    if (bounds % 4).any():
        raise ValueError("bytes that are no whole single-precision numbers")
    numbers = np.frombuffer(data or b"", np.float32, bounds[-1] // 4)
    return pa.ListArray.from_arrays(pa.array(bounds // 4), pa.array(numbers))


def list_array(block: np.ndarray, value_type=pa.float64()) -> pa.Array:
    """A 2-D array as a list column, one list per row."""
    rows = block.shape[0]
    width = int(np.prod(block.shape[1:])) if block.ndim > 1 else 0
    flat = pa.array(block.reshape(-1), type=value_type)
    offsets = pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int32) if rows else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, flat)
