"""The view networks as graphs for ONNX Runtime, which runs their layers in a third to a half of NumPy's time.

Each function takes the parameters of :mod:`beatlab.functions.networks` and returns a function of a block of
records, to be made once a task. Where ONNX Runtime is not installed, it is the NumPy form of that module.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from functools import cache

import numpy as np

from beatlab.functions import networks as N

try:
    import onnxruntime
except ImportError:
    onnxruntime = None

OPSET, IR_VERSION = 17, 8
#: ONNX Runtime's own operations, beside the standard ones.
OWN = "com.microsoft"
FLOAT, UINT8 = 1, 2
#: Channels of a convolution up to which its pooling windows are computed side by side.
FEW_CHANNELS = 8
#: Images measured at a time: few enough that their activations stay in a core's cache.
MEASURED_AT_ONCE = 2


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | str | bytes) -> bytes:
    """One field of a protocol-buffer message, the format of ONNX models."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(data)) + data


class Graph:
    """An ONNX graph under construction. Values are known by name; the input is ``x``."""

    def __init__(self, element: int, rank: int):
        self.body, self.count = self._value(11, "x", element, rank), 0

    @staticmethod
    def _value(number: int, name: str, element: int, rank: int) -> bytes:
        shape = b"".join(_field(1, _field(2, f"{name}{i}")) for i in range(rank))
        return _field(number, _field(1, name) + _field(2, _field(1, _field(1, element) + _field(2, shape))))

    def _name(self) -> str:
        self.count += 1
        return f"v{self.count}"

    def constant(self, values: np.ndarray) -> str:
        name = self._name()
        values = np.asarray(values, np.int64 if values.dtype.kind == "i" else np.float32)
        element = 7 if values.dtype == np.int64 else FLOAT
        shape = b"".join(_field(1, side) for side in values.shape)
        self.body += _field(5, shape + _field(2, element) + _field(8, name) + _field(9, values.tobytes()))
        return name

    def add(self, op: str, *inputs: str | np.ndarray, outputs: int = 1, domain: str = "", **attributes):
        """Adds an operation and returns the name of its output, or a list of names; arrays become constants."""
        names = [self.constant(x) if isinstance(x, np.ndarray) else x for x in inputs]
        made = [self._name() for _ in range(outputs)]
        node = b"".join(_field(1, x) for x in names) + b"".join(_field(2, x) for x in made) + _field(4, op) + _field(7, domain)
        for key, value in attributes.items():
            if isinstance(value, float):
                stored = _field(2, value) + _field(20, 1)
            elif isinstance(value, int):
                stored = _field(3, value) + _field(20, 2)
            else:
                stored = b"".join(_field(8, x) for x in value) + _field(20, 7)
            node += _field(5, _field(1, key) + stored)
        self.body += _field(1, node)
        return made[0] if outputs == 1 else made

    def linear(self, x: str, w: np.ndarray, b: np.ndarray) -> str:
        return self.add("Add", self.add("MatMul", x, w.T), b)

    def layer_norm(self, x: str, gamma: np.ndarray, beta: np.ndarray) -> str:
        return self.add("LayerNormalization", x, gamma, beta, axis=-1, epsilon=N.EPS)

    def compiled(self, **outputs: int) -> Callable[[np.ndarray], list[np.ndarray]]:
        """A function of the input that returns the named outputs, each given with its rank. It runs on one
        thread, as Spark gives each core its own task."""
        graph = self.body + _field(2, "network") + b"".join(self._value(12, name, FLOAT, rank) for name, rank in outputs.items())
        model = _field(1, IR_VERSION) + _field(8, _field(1, "") + _field(2, OPSET)) + _field(8, _field(1, OWN) + _field(2, 1)) + _field(7, graph)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        return lambda x: session.run(list(outputs), {"x": x})


def conv_tokens(p: dict) -> Callable[[np.ndarray], np.ndarray]:
    """:func:`networks.conv_tokens` of these parameters."""
    if onnxruntime is None:
        return lambda x: N.conv_tokens(x, p)
    g = Graph(FLOAT, 4)
    h = "x"
    for name in ("stem1", "stem2", *(f"block{i}" for i in range(N.RAW_CONFIG["blocks"]))):
        pad = int(name == "stem2")
        h = g.add("Conv", h, p[f"{name}.w"][:, :, None], p[f"{name}.b"], kernel_shape=[1, 3], pads=[0, pad, 0, pad])
        h = g.add("LeakyRelu", h, alpha=N.LEAK)
        if name.startswith("block"):
            h = g.add("MaxPool", h, kernel_shape=[1, 2], strides=[1, 2])
    run = g.compiled(**{h: 4})

    def tokens(x: np.ndarray) -> np.ndarray:
        found = run(np.asarray(x, np.float32)[:, None, None])[0][:, :, 0].transpose(0, 2, 1)
        return np.pad(found, ((0, 0), (1, 0), (0, 0)))

    return tokens


def raw_forward(p: dict) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """:func:`networks.raw_forward` of these parameters."""
    if onnxruntime is None:
        return lambda x: N.raw_forward(x, p)
    tokens = conv_tokens(p)
    g = Graph(FLOAT, 3)
    h, heads = "x", N.RAW_CONFIG["heads"]
    for layer in range(N.RAW_CONFIG["layers"]):
        own = {name.removeprefix(f"layer{layer}."): values for name, values in p.items() if name.startswith(f"layer{layer}.")}
        w, b = (np.concatenate([own[f"{name}.{part}"] for name in "qkv"]) for part in "wb")
        attention = g.linear(g.add("Attention", h, w.T, b, domain=OWN, num_heads=heads), own["o.w"], own["o.b"])
        h = g.layer_norm(g.add("Add", h, attention), own["ln1.g"], own["ln1.b"])
        ff = g.linear(g.add("Relu", g.linear(h, own["ff1.w"], own["ff1.b"])), own["ff2.w"], own["ff2.b"])
        h = g.layer_norm(g.add("Add", h, ff), own["ln2.g"], own["ln2.b"])
    c = g.layer_norm(g.add("Gather", h, np.array(0), axis=1), p["head.ln1.g"], p["head.ln1.b"])
    c = g.layer_norm(g.linear(c, p["head.fc1.w"], p["head.fc1.b"]), p["head.ln2.g"], p["head.ln2.b"])
    run = g.compiled(**{g.linear(c, p["head.fc2.w"], p["head.fc2.b"]): 2, h: 3})

    def forward(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = tokens(x)
        return tuple(run(first + N.positions(*first.shape[1:]).astype(np.float32)))

    return forward


def _image_blocks(g: Graph, p: dict, blocks: int) -> str:
    h = g.add("Cast", "x", to=FLOAT)
    for i in range(blocks):
        # The activation keeps order, and so does a normalisation that turns no sign. They may then follow the
        # pooling, which leaves them a quarter of the work.
        if (p[f"bn{i}.g"] >= 0).all():
            h = _normalised(g, p, i, _activated(g, _largest_of_windows(g, p, i, h)))
        else:
            h = _pooled(g, _normalised(g, p, i, _activated(g, _convolved(g, p, i, h))))
    return h


def _pooled(g: Graph, h: str) -> str:
    return g.add("MaxPool", h, kernel_shape=[2, 2], strides=[2, 2])


def _normalised(g: Graph, p: dict, i: int, h: str) -> str:
    return g.add("BatchNormalization", h, *(p[f"bn{i}.{part}"] for part in ("g", "b", "mean", "var")), epsilon=N.EPS)


def _convolved(g: Graph, p: dict, i: int, h: str) -> str:
    return g.add("Conv", h, p[f"conv{i}.w"], p[f"conv{i}.b"], kernel_shape=[3, 3])


def _activated(g: Graph, h: str) -> str:
    return g.add("LeakyRelu", h, alpha=N.LEAK)


def _convolved_windows(g: Graph, p: dict, i: int, h: str, height: int, width: int) -> str:
    """The convolution of block i with the places of each window as channels, place by place. Few channels leave
    most of a vector register empty; this is one wider convolution that moves on by whole windows."""
    w = p[f"conv{i}.w"]
    places = np.zeros((height * width, *w.shape[:2], height + 2, width + 2), np.float32)
    for place, (down, right) in enumerate(np.ndindex(height, width)):
        places[place, :, :, down : down + 3, right : right + 3] = w
    sides = [height + 2, width + 2]
    return g.add("Conv", h, places.reshape(-1, *places.shape[2:]), np.tile(p[f"conv{i}.b"], len(places)), kernel_shape=sides, strides=[height, width])


def _largest_of_windows(g: Graph, p: dict, i: int, h: str) -> str:
    """The convolution of block i, pooled; that of few channels by the four places of a pooling window."""
    channels = len(p[f"conv{i}.w"])
    if channels > FEW_CHANNELS:
        return _pooled(g, _convolved(g, p, i, h))
    found = _convolved_windows(g, p, i, h, 2, 2)
    largest = g.add("ReduceMax", g.add("Reshape", found, np.array([0, 4, -1, 0])), axes=[1], keepdims=1)
    return g.add("Reshape", largest, np.array([0, channels, -1, 0]))


def image_forward(p: dict) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """:func:`networks.image_forward` of these parameters, for uint8 images."""
    if onnxruntime is None:
        return lambda images: N.image_forward(images, p)
    g = Graph(UINT8, 4)
    flat = g.add("Flatten", _image_blocks(g, p, 4))
    run = g.compiled(**{g.linear(flat, p["fc.w"], p["fc.b"]): 2, flat: 2})
    return lambda images: N.in_pieces(run, images, N.IMAGES_AT_ONCE)


def image_moments(p: dict, i: int) -> Callable[[np.ndarray], tuple[int, np.ndarray, np.ndarray]]:
    """Count, sums and sums of squares per channel of block i's activations before normalisation, from uint8 images."""
    if onnxruntime is None:

        def moments(images: np.ndarray):
            h = images.astype(np.float32)
            for block in range(i):
                h = N.image_block(h, p, block)
            return N.image_moments(h, p, i)

        return moments
    channels = len(p[f"conv{i}.b"])

    @cache
    def network(by_pairs: bool) -> Callable[[np.ndarray], list[np.ndarray]]:
        g = Graph(UINT8, 4)
        h = _image_blocks(g, p, i)
        a = _activated(g, _convolved_windows(g, p, i, h, 2, 1) if by_pairs else _convolved(g, p, i, h))
        return g.compiled(**{a: 4})

    def reduced(images: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        count, s, ss = 0, 0.0, 0.0
        # Pairs of lines cover the first block of an image of even height whole.
        run = network(i == 0 and channels <= FEW_CHANNELS and images.shape[2] % 2 == 0)
        for start in range(0, len(images), MEASURED_AT_ONCE):
            (found,) = run(images[start : start + MEASURED_AT_ONCE])
            # Single precision adds up one line of an image; a variance is a small difference of large sums.
            lines = found.reshape(-1, found.shape[-1])
            sums = lines @ np.ones(lines.shape[1], np.float32), np.einsum("ij,ij->i", lines, lines)
            line_s, line_ss = (x.reshape(-1, channels, found.shape[2]).sum(axis=(0, 2), dtype=np.float64) for x in sums)
            count, s, ss = count + found.size // channels, s + line_s, ss + line_ss
        return count, s, ss

    return reduced
