"""A small causal self-attention model over subword ids, in numpy, and how it is mixed with counted runs of ids.

The model predicts the next id's class, by way of a group of classes: common ids have a class of their own, the others share theirs by frequency. Within
a class ids have fixed shares. Attention runs over patches of PATCH ids, which costs a fraction of attention over single ids; the last two ids
are added to what it finds. How often classes follow each other is counted, not trained. How often an id followed the one before, and the two before, is mixed in with weights that
depend on how often those were seen. Long texts pass in windows that overlap, so that every id is scored once and, but for
a text's first ones, with at least WINDOW - STRIDE ids before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64
STRIDE = 48
WIDTH = 32
CLASSES = 256
KIN = 16  # neighbouring classes form a group; the model predicts the group, then the class in it
BATCH = 32  # windows
ROWS = 24
OWN = 208  # classes that hold a single id
PATCH = 4  # ids that attention takes as one
PATCHES = WINDOW // PATCH
EACH = 16  # numbers that describe an id
PAST = np.tril(np.ones((PATCHES, PATCHES), np.float32))


@dataclass
class AttentionModel:
    class_of: np.ndarray  # of each id
    log_share: np.ndarray  # of each id within its class
    weights: dict[str, np.ndarray]


def flat(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def forward(p: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden states after each of (n, WINDOW) classes, and what training needs to go back."""
    e = p["embed"].take(x, axis=0)
    near = np.zeros((*x.shape, 2 * EACH), np.float32)  # the last two ids
    near[..., :EACH] = e
    near[:, 1:, EACH:] = e[:, :-1]
    e = e.reshape(-1, PATCH * EACH)
    h0 = (e @ p["patch"]).reshape(len(x), PATCHES, WIDTH)
    h0 += p["place"]
    heads = (flat(h0) @ p["heads"]).reshape(len(x), PATCHES, 3 * WIDTH)
    q, k, v = heads[..., :WIDTH] * np.float32(WIDTH**-0.5), heads[..., WIDTH : 2 * WIDTH], heads[..., 2 * WIDTH :]
    a = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(a, 60, out=a), out=a)
    a *= PAST
    a /= (a @ np.ones(PATCHES, np.float32))[..., None]
    c = flat(a @ v)
    h1 = flat(h0) + c @ p["join"]
    z = h1 @ p["up"]
    z += p["up_bias"]
    np.maximum(z, 0, out=z)
    far = (h1 + z @ p["down"]).reshape(h0.shape)
    h = (flat(near) @ p["near"]).reshape(*x.shape, WIDTH)
    h[:, PATCH - 1 : -1].reshape(len(x), PATCHES - 1, PATCH, WIDTH)[...] += far[:, :-1, None]  # a patch counts once it is full
    h[:, -1] += far[:, -1]
    return flat(np.maximum(h, 0, out=h)), near, e, h0, q, k, v, a, c, h1, z


def chances(p: dict[str, np.ndarray], h: np.ndarray, x: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logits of all groups and of the classes in ``group``, for hidden states sorted by it, and where each group begins."""
    cut = np.searchsorted(group, np.arange(CLASSES // KIN + 1))
    inner = p["follow"].take(group * CLASSES + x, axis=0)
    for i in np.flatnonzero(np.diff(cut)):
        inner[cut[i] : cut[i + 1]] += h[cut[i] : cut[i + 1]] @ p["out"][i]
    top = h @ p["top"]
    top += p["lead"].take(x, axis=0)
    return top, inner, cut


def sums_by(key: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sums of ``rows`` for each of ``size`` keys; ``key`` ascends."""
    out, first = np.zeros((size, rows.shape[1]), np.float32), np.flatnonzero(np.diff(key, prepend=-1))
    out[key[first]] = np.add.reduceat(rows, first)
    return out


def slopes(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of the mean log loss, by the logits."""
    s = np.exp(np.minimum(logits, 60, out=logits), out=logits)
    s /= (s @ np.full(KIN, len(s), np.float32))[:, None]
    s.reshape(-1)[np.arange(0, s.size, KIN) + right] -= np.float32(1 / len(s))
    return s


def gradients(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss of predicting classes ``y`` from ``x``, by all weights but those that were counted."""
    h, near, e, h0, q, k, v, a, c, h1, z = forward(p, x)
    after = y.ravel()
    order = np.argsort(after.astype(np.uint8), kind="stable")
    own, after = h.take(order, axis=0), after[order]
    group = after // KIN
    top, inner, cut = chances(p, own, x.ravel()[order], group)
    top, inner = slopes(top, group), slopes(inner, after % KIN)
    g = {"top": own.T @ top, "out": np.zeros_like(p["out"])}
    d = top @ p["top"].T
    for i in np.flatnonzero(np.diff(cut)):
        part = slice(cut[i], cut[i + 1])
        g["out"][i] = own[part].T @ inner[part]
        d[part] += inner[part] @ p["out"][i].T
    d *= own > 0
    dh = np.empty_like(d)
    dh[order] = d
    g["near"] = flat(near).T @ dh
    dn, dh = (dh @ p["near"].T).reshape(near.shape), dh.reshape(*x.shape, WIDTH)
    d2 = np.empty_like(h0)
    full = dh[:, PATCH - 1 : -1].reshape(len(x), PATCHES - 1, PATCH, WIDTH)
    np.add(full[:, :, 0], full[:, :, 1], out=d2[:, :-1])
    for i in range(2, PATCH):
        d2[:, :-1] += full[:, :, i]
    d2[:, -1] = dh[:, -1]
    d2 = flat(d2)
    dz = d2 @ p["down"].T
    dz *= z > 0
    g |= {"down": z.T @ d2, "up": h1.T @ dz, "up_bias": dz.sum(0)}
    d1 = d2 + dz @ p["up"].T
    dc = (d1 @ p["join"].T).reshape(h0.shape)
    g["join"] = c.T @ d1
    ds = dc @ v.transpose(0, 2, 1)
    ds -= (flat(dc) * c).sum(axis=1).reshape(len(x), PATCHES, 1)
    ds *= a
    heads = flat(np.concatenate([ds @ k * np.float32(WIDTH**-0.5), ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dc], axis=2))
    g["heads"] = flat(h0).T @ heads
    d0 = d1 + heads @ p["heads"].T
    g |= {"place": d0.reshape(h0.shape).sum(0), "patch": e.T @ d0}
    de = (d0 @ p["patch"].T).reshape(*x.shape, EACH)
    de += dn[..., :EACH]
    de[:, :-1] += dn[:, 1:, EACH:]
    order = np.argsort(x.ravel().astype(np.uint8), kind="stable")
    g["embed"] = sums_by(x.ravel()[order], flat(de).take(order, axis=0), CLASSES)
    return g


def classes_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each id and the log of its share there; the shared classes hold about equal parts of the rest."""
    order = np.argsort(-counts, kind="stable")
    smooth = counts + 0.02
    class_of = np.empty(len(counts), np.int64)
    class_of[order[:OWN]] = np.arange(min(OWN, len(counts)))
    rest = order[OWN:]
    share = np.cumsum(smooth[rest]) / max(smooth[rest].sum(), 1e-9)
    class_of[rest] = OWN + np.minimum((share * (CLASSES - OWN)).astype(np.int64), CLASSES - OWN - 1)
    return class_of, np.log(smooth / np.bincount(class_of, smooth, CLASSES)[class_of])


def new_model(counts: np.ndarray, class_of: np.ndarray, log_share: np.ndarray, follow: np.ndarray, seed: int = 11) -> AttentionModel:
    """An untrained model that predicts by the last class alone; ``follow`` counts pairs of classes, ``counts`` ids."""
    rng = np.random.default_rng(seed)
    prior = np.bincount(class_of, counts, CLASSES) + 0.5
    draw = lambda *shape: rng.normal(0, 0.08, shape)
    next_class = ((follow + 20 * prior / prior.sum()) / (follow.sum(1, keepdims=True) + 20)).reshape(CLASSES, -1, KIN)
    next_group = next_class.sum(axis=2)
    p = {
        "embed": draw(CLASSES, EACH) * 3, "patch": draw(PATCH * EACH, WIDTH), "near": draw(2 * EACH, WIDTH), "place": draw(PATCHES, WIDTH) * 0.2, "heads": draw(WIDTH, 3 * WIDTH), "join": draw(WIDTH, WIDTH),
        "up": draw(WIDTH, 2 * WIDTH), "up_bias": np.zeros(2 * WIDTH), "down": draw(2 * WIDTH, WIDTH),
        "top": draw(WIDTH, CLASSES // KIN) * 0.2, "lead": np.log(next_group),
        "out": draw(CLASSES // KIN, WIDTH, KIN) * 0.2, "follow": flat(np.log(next_class / next_group[..., None]).transpose(1, 0, 2)),
    }
    return AttentionModel(class_of, log_share, {k: v.astype(np.float32) for k, v in p.items()})


def improve(weights: dict[str, np.ndarray], windows: np.ndarray, steps: int, done: float = 0.0, until: float = 1.0) -> dict[str, np.ndarray]:
    """Weights after ``steps`` steps through rows of WINDOW + 1 classes, in turn and then again from the first.

    The rate falls as training goes from ``done`` to ``until``.
    """
    p = {k: v.copy() for k, v in weights.items()}
    first, second = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    for step in range(steps):
        rate = 0.006 * (1 - done - (until - done) * step / steps) + 0.0003
        x = windows[np.arange(step * BATCH, (step + 1) * BATCH) % len(windows)].astype(np.int64)
        for name, g in gradients(p, x[:, :-1], x[:, 1:]).items():
            first[name] += np.float32(0.1) * (g - first[name])
            second[name] += np.float32(0.02) * (g * g - second[name])
            size = np.sqrt(second[name])
            size += np.float32(1e-7)
            own = rate * (1 - 0.98 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
            p[name] -= np.float32(own) * first[name] / size
    return p


def log_chance(p: dict[str, np.ndarray], h: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logs of the chances of classes ``y`` after ``x``."""
    order = np.argsort(y.astype(np.uint8), kind="stable")
    after, out, log = y[order], np.empty(len(y)), 0.0
    group = after // KIN
    for logits, right in zip(chances(p, h.take(order, axis=0), x[order], group), (group, after % KIN)):
        np.minimum(logits, 60, out=logits)
        log = log + logits.reshape(-1)[np.arange(0, logits.size, KIN) + right] - np.log(np.exp(logits, out=logits) @ np.ones(KIN, np.float32))
    out[order] = log
    return out


def probabilities(m: AttentionModel, ids: np.ndarray, length: np.ndarray | None = None) -> np.ndarray:
    """Of each id that follows another in its text, by the ids before it; ``length`` parts ``ids`` into texts."""
    length = np.array([len(ids)]) if length is None else length
    x, ends = m.class_of[ids], np.cumsum(length)
    begin, more = ends - length, np.maximum(-(-(length - 1 - WINDOW) // STRIDE), 0)
    text, out = np.repeat(np.arange(len(length)), more), np.zeros(len(ids))
    later = begin[text] + STRIDE * (1 + np.arange(len(text)) - np.repeat(np.cumsum(more) - more, more))
    for starts, stop, since in ((begin, ends, 0), (later, ends[text], WINDOW - STRIDE)):
        for i in range(0, len(starts), BATCH):
            at = starts[i : i + BATCH, None] + np.arange(WINDOW)
            h = forward(m.weights, x.take(at, mode="clip"))[0]
            fresh = np.flatnonzero((at < stop[i : i + BATCH, None] - 1) & (np.arange(WINDOW) >= since))
            at = at.ravel()[fresh]
            out[at + 1] = log_chance(m.weights, h.take(fresh, axis=0), x[at], x[at + 1])
    return np.delete(np.exp(out + m.log_share[ids]), begin)


def context_row(seen: np.ndarray) -> np.ndarray:
    """The row of mixing weights for contexts seen so many times: one for each power of two."""
    return np.minimum(np.log2(seen + 1).astype(np.int64), ROWS - 1)


def mixed(mix: np.ndarray, attention: np.ndarray, pair: np.ndarray, triple: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Probabilities from all three sources; ``one`` and ``two`` are the rows of what came before."""
    low = (1 - mix[0][one]) * attention + mix[0][one] * pair
    return (1 - mix[1][two]) * low + mix[1][two] * triple


def fit_mix(pair: np.ndarray, triple: np.ndarray, one: np.ndarray, two: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixing weights by expectation maximisation; shares are given as multiples of attention's, each seen ``times`` times."""
    mix = np.full((2, ROWS), 0.3)
    for _ in range(12):
        low = mix[0][one] * pair + 1 - mix[0][one]
        from_two = mix[1][two] * triple / (mix[1][two] * triple + (1 - mix[1][two]) * low)
        from_one = (1 - from_two) * mix[0][one] * pair / low
        mix = np.stack([np.bincount(one, times * from_one, ROWS) / (np.bincount(one, times * (1 - from_two), ROWS) + 1), np.bincount(two, times * from_two, ROWS) / (np.bincount(two, times, ROWS) + 1)])
    return mix
