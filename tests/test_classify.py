"""Classification through both stored view networks, against a forward pass written out layer by layer."""

from __future__ import annotations

import os

import numpy as np
import pytest

from beatlab.functions import kernels as K


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def leaky(x):
    return np.where(x > 0, x, 0.01 * x)


def norm(x, t, name):
    x = (x - x.mean(-1, keepdims=True)) / np.sqrt(x.var(-1, keepdims=True) + 1e-5)
    return x * t[f"{name}.weight"] + t[f"{name}.bias"]


def linear(x, t, name):
    return x @ t[f"{name}.weight"].T + t[f"{name}.bias"]


def raw_features(signal, t):
    """Ten tokens of 128 values after the eight layers, one signal at a time in double precision."""
    x = np.asarray(signal, float)[None]
    for i in range(1, 7):
        x = np.pad(x, ((0, 0), (1, 1))) if i == 2 else x
        windows = np.lib.stride_tricks.sliding_window_view(x, 3, axis=1)
        x = leaky(np.einsum("clk,ock->ol", windows, t[f"conv{i}.weight"]) + t[f"conv{i}.bias"][:, None])
        if i > 2:
            x = x[:, : x.shape[1] // 2 * 2].reshape(len(x), -1, 2).max(2)
    x = np.vstack([np.zeros(128), x.T])
    for p in range(len(x)):
        for i in range(64):
            x[p, 2 * i] += np.sin(p * 10000 ** (-2 * i / 128))
            x[p, 2 * i + 1] += np.cos(p * 10000 ** (-2 * i / 128))
    for layer in (f"layer{i}" for i in range(1, 9)):
        q, k, v = np.split(linear(x, t, f"{layer}.attn_in"), 3, axis=1)
        heads = []
        for h in range(0, 128, 16):
            scores = np.exp(q[:, h : h + 16] @ k[:, h : h + 16].T / 4)
            heads.append(scores / scores.sum(1, keepdims=True) @ v[:, h : h + 16])
        x = norm(x + linear(np.hstack(heads), t, f"{layer}.attn_out"), t, f"{layer}.norm1")
        x = norm(x + linear(np.maximum(linear(x, t, f"{layer}.linear1"), 0), t, f"{layer}.linear2"), t, f"{layer}.norm2")
    return x.ravel()


def test_packed_arrays_are_read_like_lists():
    rows = np.arange(12, dtype=np.float32).reshape(4, 3)
    packed = K.packed_array(rows)
    assert K.list_block(packed).tolist() == rows.tolist()
    assert K.list_block(packed.slice(1, 2)).tolist() == rows[1:3].tolist()
    assert K.list_block(packed.slice(0, 0)).shape == (0, 0)
    rows[2, 1] = np.nan
    with pytest.raises(ValueError, match="non-finite"):
        K.list_block(K.packed_array(rows))
