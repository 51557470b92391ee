"""Spectral kernels against golden values and a direct DFT; spectral jobs against SQL."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from beatlab.functions import kernels as K


def test_window_sums():
    w = K.periodic_blackman(32)
    assert w.sum() == pytest.approx(13.44)
    assert (w * w).sum() == pytest.approx(9.7472)


def test_tone_golden():
    i = np.arange(187)
    db = K.decibels(K.stft_power(np.sin(2 * np.pi * 4 * i / 32)[None, :], 125.0, 32, 4))[0]
    assert db.shape == (17, 6)
    want = [-31.723999, -15.806399, -11.300213, -15.806399, -31.723999]
    assert np.allclose(db[2:7, 0], want, atol=1e-5)
    assert np.allclose(np.delete(db[:, 0], range(2, 7)), -100.0, atol=1e-6)
    power = K.stft_power(np.sin(2 * np.pi * 4 * i / 32)[None, :], 125.0, 32, 4)[0]
    assert power[:, 0].sum() * 3.90625 == pytest.approx(0.5)


def test_ramp_golden():
    i = np.arange(187)
    db = K.decibels(K.stft_power((i / 186)[None, :], 125.0, 32, 4))[0]
    assert np.allclose(db[0:4, 0], [-59.700367, -40.385740, -47.903237, -93.773940], atol=1e-5)


def test_against_direct_dft_and_offset_invariance():
    rng = np.random.default_rng(0)
    x = rng.random((3, 64))
    got = K.stft_power(x, 125.0, 32, 4)
    assert got.shape == (3, 17, 2)
    w = K.periodic_blackman(32)
    for r in range(3):
        for t in range(2):
            frame = x[r, 28 * t : 28 * t + 32]
            frame = (frame - frame.mean()) * w
            for k in range(17):
                z = sum(frame[n] * complex(math.cos(2 * math.pi * k * n / 32), -math.sin(2 * math.pi * k * n / 32)) for n in range(32))
                c = 1 if k in (0, 16) else 2
                assert got[r, k, t] == pytest.approx(c * abs(z) ** 2 / (125 * 9.7472), rel=1e-9, abs=1e-15)
    assert np.allclose(K.stft_power(x + 3.0, 125.0, 32, 4), got, atol=1e-12)


def test_short_and_constant_signals():
    assert K.stft_power(np.zeros((2, 20)), 125.0, 32, 4).shape == (2, 17, 0)
    flat = K.decibels(K.stft_power(np.full((1, 187), 0.4), 125.0, 32, 4))
    assert np.allclose(flat, -100.0)
    assert np.all(K.minmax(flat) == 0.0)


def test_values_beyond_the_scale_take_its_end_colours():
    grids = np.array([-0.5, 0.0, 1.0, 1.5])[:, None, None] * np.ones((17, 6)) + np.zeros((4, 17, 6))
    below, lowest, highest, above = K.render_images(grids, 128, K.ramp_table())
    assert np.array_equal(below, lowest) and np.array_equal(highest, above) and not np.array_equal(lowest, highest)
