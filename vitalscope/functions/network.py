"""NumPy kernels of the risk network, run inside Arrow-batched UDFs.

Network (input order Age, SystolicBP, DiastolicBP, BloodGlucose, BodyTemp,
HeartRate, standardised):

    dense 0 (6 -> 32), ReLU
    batch normalisation 1 (after the ReLU; epsilon 0.001)
    dense 2 (32 -> 16), ReLU
    dense 3 (16 -> 3), softmax

Parameters are stored as long rows ``(layer, tensor, i, j, value)``: kernels
use i = input, j = unit; vectors use i = 0, j = unit.
"""

from __future__ import annotations

import numpy as np

BN_EPSILON = 1e-3
KERNEL_LAYERS = (0, 2, 3)
# (layer, tensor) pairs of the stored network, vectors then kernels.
VECTOR_TENSORS = [(0, "bias"), (1, "gamma"), (1, "beta"), (1, "moving_mean"),
                  (1, "moving_variance"), (2, "bias"), (3, "bias")]


def params_from_rows(rows) -> dict:
    """Build arrays keyed ``"<layer>/<tensor>"`` from (layer, tensor, i, j, value) rows."""
    shapes: dict = {}
    for r in rows:
        key = f"{r['layer']}/{r['tensor']}"
        i, j = shapes.get(key, (0, 0))
        shapes[key] = (max(i, r["i"] + 1), max(j, r["j"] + 1))
    params = {}
    for key, (ni, nj) in shapes.items():
        params[key] = np.zeros((ni, nj)) if key.endswith("kernel") else np.zeros(nj)
    for r in rows:
        key = f"{r['layer']}/{r['tensor']}"
        if key.endswith("kernel"):
            params[key][r["i"], r["j"]] = r["value"]
        else:
            params[key][r["j"]] = r["value"]
    return params


def params_to_rows(params: dict) -> list[tuple]:
    out = []
    for key, arr in params.items():
        layer, tensor = key.split("/")
        if arr.ndim == 2:
            for i in range(arr.shape[0]):
                for j in range(arr.shape[1]):
                    out.append((int(layer), tensor, i, j, float(arr[i, j])))
        else:
            for j in range(arr.shape[0]):
                out.append((int(layer), tensor, 0, j, float(arr[j])))
    return out


def n_params(params: dict) -> int:
    return int(sum(a.size for a in params.values()))


def softmax(logits: np.ndarray) -> np.ndarray:
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def dense(x: np.ndarray, kernel: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """x @ kernel + bias, accumulated input by input in a fixed order, so a
    row's result does not depend on how many rows share its batch (a BLAS
    product may round differently for different batch shapes)."""
    out = np.broadcast_to(bias, (x.shape[0], kernel.shape[1])).copy()
    for i in range(kernel.shape[0]):
        out += x[:, i:i + 1] * kernel[i]
    return out


def forward(z: np.ndarray, p: dict, dense=dense) -> np.ndarray:
    """Inference pass (no dropout, stored batch statistics)."""
    h1 = np.maximum(dense(z, p["0/kernel"], p["0/bias"]), 0.0)
    n = p["1/gamma"] * (h1 - p["1/moving_mean"]) / np.sqrt(p["1/moving_variance"] + BN_EPSILON) \
        + p["1/beta"]
    h2 = np.maximum(dense(n, p["2/kernel"], p["2/bias"]), 0.0)
    return softmax(dense(h2, p["3/kernel"], p["3/bias"]))


def round_half_away(x: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.floor(np.abs(x) + 0.5)


def quantize_kernels(p: dict, levels: int = 127) -> dict:
    """8-bit symmetric quantisation of each kernel per output unit:
    s = max|w[:, j]| / 127, w -> round(w / s) * s (unchanged where s = 0)."""
    q = dict(p)
    for layer in KERNEL_LAYERS:
        w = p[f"{layer}/kernel"]
        s = np.abs(w).max(axis=0) / levels
        safe = np.where(s == 0, 1.0, s)
        qw = round_half_away(w / safe) * safe
        q[f"{layer}/kernel"] = np.where(s == 0, w, qw)
    return q
