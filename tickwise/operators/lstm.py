"""A stacked LSTM binary classifier in NumPy, used inside Spark tasks.

Layout: zero initial state, stacked LSTM layers (gates in the order input,
forget, cell, output, two bias vectors per layer), the last time step of the
top layer, a linear layer and a sigmoid. Dropout applies between LSTM layers
while training only. Loss is the mean squared error of the probability
against the 0/1 label; the optimiser is Adam.

Parameters travel as one flat float32 vector (see flatten / unflatten) so a
broadcast and a weighted average of models are plain vector operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Gradients fade through long windows into subnormal numbers, on which processors are tens of
# times slower. Smaller values than this count as zero; Adam's epsilon hides them anyway.
FADED = np.float32(1e-30)


@dataclass(frozen=True)
class Shape:
    input_size: int
    hidden_size: int
    num_layers: int


def param_shapes(shape: Shape) -> list[tuple[str, tuple[int, ...]]]:
    """Names and shapes of every parameter, in the flat-vector order."""
    H = shape.hidden_size
    out = []
    for layer in range(shape.num_layers):
        inp = shape.input_size if layer == 0 else H
        out += [(f"layer{layer}.w_ih", (4 * H, inp)), (f"layer{layer}.w_hh", (4 * H, H)),
                (f"layer{layer}.b_ih", (4 * H,)), (f"layer{layer}.b_hh", (4 * H,))]
    out += [("head.w", (1, H)), ("head.b", (1,))]
    return out


def init_params(shape: Shape, seed: int) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(fan), 1/sqrt(fan)) weights, fan being the hidden size (head: its input)."""
    rng = np.random.default_rng(seed)
    bound = 1.0 / np.sqrt(shape.hidden_size)
    return {name: rng.uniform(-bound, bound, size=s).astype(np.float32)
            for name, s in param_shapes(shape)}


def flatten(params: dict[str, np.ndarray], shape: Shape) -> np.ndarray:
    return np.concatenate([params[name].ravel() for name, _ in param_shapes(shape)]).astype(np.float32)


def unflatten(vector: np.ndarray, shape: Shape) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, s in param_shapes(shape):
        size = int(np.prod(s))
        out[name] = vector[pos:pos + size].reshape(s)
        pos += size
    return out


def _drop_faded(x: np.ndarray) -> np.ndarray:
    """x with its faded values set to zero, in place."""
    x[np.abs(x) < FADED] = 0.0
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


def _gate_scales(H: int, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Factor and shift that make a sigmoid of the halved input's tanh; the cell gate keeps its tanh."""
    factor, shift = np.full(4 * H, 0.5, dtype), np.ones(4 * H, dtype)
    factor[2 * H:3 * H], shift[2 * H:3 * H] = 1.0, 0.0
    return factor, shift


def forward(params: dict[str, np.ndarray], x: np.ndarray, shape: Shape, dropout: float = 0.0,
            rng: np.random.Generator | None = None, keep_cache: bool = False):
    """Probabilities for x of shape (batch, T, input_size); optionally the cache for backward.

    Inside, time comes first, so that every step works on one connected piece of memory.
    """
    B, T, _ = x.shape
    H = shape.hidden_size
    seq = np.ascontiguousarray(x.transpose(1, 0, 2))
    caches = []
    factor, shift = _gate_scales(H, x.dtype)
    for layer in range(shape.num_layers):
        # Halving is exact, so the weights are halved once instead of every gate's input.
        w_ih, w_hh = (params[f"layer{layer}.{w}"].T * factor for w in ("w_ih", "w_hh"))
        gates = seq.reshape(T * B, -1) @ w_ih  # the input part of every gate at once
        gates += (params[f"layer{layer}.b_ih"] + params[f"layer{layer}.b_hh"]) * factor
        gates = gates.reshape(T, B, 4 * H)
        hs = np.empty((T, B, H), dtype=x.dtype)
        c = np.zeros((B, H), dtype=x.dtype)
        recurrent = np.empty((B, 4 * H), dtype=x.dtype)
        if keep_cache:
            cs = np.zeros((T + 1, B, H), dtype=x.dtype)
            tcs = np.empty((T, B, H), dtype=x.dtype)
        for t in range(T):
            a = gates[t]
            if t:
                a += np.matmul(hs[t - 1], w_hh, out=recurrent)
            np.tanh(a, out=a)
            a += shift
            a *= factor
            c = a[:, H:2 * H] * c
            c += a[:, :H] * a[:, 2 * H:3 * H]
            tc = np.tanh(c)
            np.multiply(a[:, 3 * H:], tc, out=hs[t])
            if keep_cache:
                cs[t + 1], tcs[t] = c, tc
        mask = None
        out = hs
        if dropout > 0.0 and layer < shape.num_layers - 1 and rng is not None:
            kept = np.ascontiguousarray((rng.random((B, T, H)) >= dropout).transpose(1, 0, 2))
            mask = kept * x.dtype.type(1.0 / (1.0 - dropout))
            out = hs * mask
        if keep_cache:
            caches.append({"x": seq, "hs": hs, "cs": cs, "tcs": tcs, "gates": gates, "mask": mask})
        seq = out
    last = seq[-1]
    prob = _sigmoid(last @ params["head.w"].T + params["head.b"])[:, 0]
    if keep_cache:
        return prob, {"layers": caches, "last": last}
    return prob


def backward(params: dict[str, np.ndarray], cache: dict, prob: np.ndarray, y: np.ndarray,
             shape: Shape) -> tuple[float, dict[str, np.ndarray]]:
    """Mean squared error of prob against y and its gradient for every parameter."""
    B = prob.shape[0]
    H = shape.hidden_size
    err = prob - y
    loss = float(np.mean(err * err))
    dz = (2.0 / B) * err * prob * (1.0 - prob)
    grads = {"head.w": (dz[None, :] @ cache["last"]).astype(prob.dtype),
             "head.b": np.array([dz.sum()], dtype=prob.dtype)}
    layers = cache["layers"]
    T = layers[0]["hs"].shape[0]
    d_out = np.zeros_like(layers[-1]["hs"])
    d_out[-1] = dz[:, None] * params["head.w"][0][None, :]
    for layer in range(shape.num_layers - 1, -1, -1):
        lc = layers[layer]
        if lc["mask"] is not None:
            d_out *= lc["mask"]
        w_ih, w_hh = params[f"layer{layer}.w_ih"], params[f"layer{layer}.w_hh"]
        gates, cs, tcs, hs, xs = lc["gates"], lc["cs"], lc["tcs"], lc["hs"], lc["x"]
        d_pre = np.empty_like(gates)
        dh_next = np.zeros((B, H), dtype=prob.dtype)
        dc_next = np.zeros((B, H), dtype=prob.dtype)
        for t in range(T - 1, -1, -1):
            a, tc, da = gates[t], tcs[t], d_pre[t]
            i, f, g, o = a[:, :H], a[:, H:2 * H], a[:, 2 * H:3 * H], a[:, 3 * H:]
            dh = d_out[t] + dh_next
            dc = dh * o
            dc *= 1.0 - tc * tc
            dc += dc_next
            # The slope of each gate by its input, then what the gate was multiplied with.
            np.subtract(1.0, a, out=da)
            da *= a
            da[:, 2 * H:3 * H] = 1.0 - g * g
            da[:, :H] *= dc * g
            da[:, H:2 * H] *= dc * cs[t]
            da[:, 2 * H:3 * H] *= dc * i
            da[:, 3 * H:] *= dh * tc
            _drop_faded(da)
            dh_next = da @ w_hh
            dc_next = _drop_faded(dc * f)
        flat_da = d_pre.reshape(T * B, 4 * H)
        grads[f"layer{layer}.w_ih"] = flat_da.T @ xs.reshape(T * B, -1)
        grads[f"layer{layer}.w_hh"] = flat_da[B:].T @ hs[:-1].reshape(-1, H)  # the first step had no state before it
        grads[f"layer{layer}.b_ih"] = flat_da.sum(axis=0)
        grads[f"layer{layer}.b_hh"] = grads[f"layer{layer}.b_ih"].copy()
        if layer:
            d_out = _drop_faded((flat_da @ w_ih).reshape(T, B, H))
    return loss, grads


class Adam:
    """Adam with the usual defaults (beta1 0.9, beta2 0.999, eps 1e-8)."""

    def __init__(self, params: dict[str, np.ndarray], lr: float):
        self.lr = lr
        self.t = 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        b1, b2, eps = 0.9, 0.999, 1e-8
        c1 = 1.0 - b1 ** self.t
        c2 = 1.0 - b2 ** self.t
        for k, g in grads.items():
            self.m[k] = b1 * self.m[k] + (1 - b1) * g
            self.v[k] = b2 * self.v[k] + (1 - b2) * g * g
            params[k] -= (self.lr * (self.m[k] / c1) / (np.sqrt(self.v[k] / c2) + eps)).astype(params[k].dtype)
