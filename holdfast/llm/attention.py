"""A small causal self-attention model over token ids, in numpy.

Every id has a query, a key, a value and a direct vector.  A position attends to
itself and the positions before it in its window; tanh of its direct vector
plus the attended values predicts the next id, first its class and then its
place in the class.
"""

import numpy as np

WIDTH = 16
CONTEXT = 32
STEP = 16  # tokens that each further window adds
CLASSES = 32
PLACES = 32
IDS = CLASSES * PLACES  # ids with a prediction of their own; the rest share the last class

Model = dict[str, np.ndarray]

LARGEST = 80.0  # exponent

_TABLES = ("query", "key", "value", "direct")
_LAG = np.arange(CONTEXT)[:, None] - np.arange(CONTEXT)
_BACK = np.maximum(_LAG, 0)
_EARLIER = (_LAG >= 0).astype(np.float32)


def new_model(counts: np.ndarray | None = None, seed: int = 5) -> Model:
    """An untrained model, which predicts ids by their counts (IDS + 1 numbers)."""
    draw = np.random.default_rng(seed)
    shapes = {n: (IDS + 1, WIDTH) for n in ("query", "key", "value", "direct")}
    shapes |= {"classes": (WIDTH, CLASSES + 1), "places": (CLASSES, WIDTH, PLACES)}
    model = {n: draw.normal(0, 0.1, s).astype(np.float32) for n, s in shapes.items()}
    share = np.ones(IDS + 1) if counts is None else counts + 0.5
    places = share[:IDS].reshape(CLASSES, PLACES)
    biases = {"class_bias": np.log(np.append(places.sum(axis=1), share[IDS]) / share.sum()), "place_bias": np.log(places)}
    return model | {"lag": np.zeros(CONTEXT, np.float32)} | {n: v.astype(np.float32) for n, v in biases.items()}


def _exp(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp(x), in x's place, and its sums over the last axis, by a product, which is
    faster than sum().  Values beyond +-LARGEST, which a float's sum can't hold, count
    as that."""
    np.exp(np.clip(x, -LARGEST, LARGEST, out=x), out=x)
    return x, x @ np.ones(x.shape[-1], x.dtype)


def _softmax(x: np.ndarray, share: float) -> np.ndarray:
    """The softmax of the last axis, times share, in x's place."""
    x, total = _exp(x)
    x *= (share / total)[..., None]
    return x


def _attend(model: Model, query: np.ndarray, key: np.ndarray, value: np.ndarray, direct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention weights and hidden vectors of windows' last places, for which there
    are query and direct vectors."""
    last = slice(CONTEXT - query.shape[1], None)
    weights = query @ key.transpose(0, 2, 1)
    weights *= np.float32(WIDTH**-0.5)
    weights += model["lag"][_BACK[last]]
    np.exp(np.clip(weights, -LARGEST, LARGEST, out=weights), out=weights)
    weights *= _EARLIER[last]
    weights *= (1 / (weights @ np.ones(CONTEXT, weights.dtype)))[..., None]
    return weights, np.tanh(direct + weights @ value)


def _by_class(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions whose class is below CLASSES, sorted by it, and the edges of the
    classes among them."""
    edges = np.append(0, np.cumsum(np.bincount(kind, minlength=CLASSES + 1)[:CLASSES]))
    return np.argsort(kind.astype(np.int8), kind="stable")[: edges[-1]], edges


def _place_logits(model: Model, hidden: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Logits of the places in each position's class; hidden is sorted by class."""
    out = np.empty((len(hidden), PLACES), hidden.dtype)
    for places, start, end in zip(model["places"], edges[:-1], edges[1:]):
        np.matmul(hidden[start:end], places, out=out[start:end])
    out += np.repeat(model["place_bias"], np.diff(edges), axis=0)
    return out


def log_probabilities(model: Model, ids: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Natural log probabilities of the scored targets of windows.  If no window
    scores its first places, their hidden vectors are left out."""
    first = 0 if scored[:, : CONTEXT - STEP].any() else CONTEXT - STEP
    query, direct = (model[n].take(ids[:, first:], axis=0) for n in ("query", "direct"))
    key, value = (model[n].take(ids, axis=0) for n in ("key", "value"))
    hidden = _attend(model, query, key, value, direct)[1][scored[:, first:]]
    targets = targets[scored]
    logits = hidden @ model["classes"] + model["class_bias"]
    kind = targets // PLACES
    out = logits[np.arange(len(targets)), kind] - np.log(_exp(logits)[1])
    rows, edges = _by_class(kind)
    logits = _place_logits(model, hidden[rows], edges)
    out[rows] += logits[np.arange(len(rows)), targets[rows] % PLACES]
    out[rows] -= np.log(_exp(logits)[1])
    return out


def _gradients(model: Model, ids: np.ndarray, targets: np.ndarray) -> Model:
    """Gradients of the mean loss.  Negative ids fill up a window's end and count
    for nothing."""
    ids, padding = np.maximum(ids, 0), targets.ravel() < 0
    share = np.float32(1 / max(1, ids.size - padding.sum()))
    query, key, value, direct = (model[n].take(ids, axis=0) for n in _TABLES)
    weights, hidden = _attend(model, query, key, value, direct)
    # A column of ones gives the biases' gradients.
    h = np.ones((ids.size, WIDTH + 1), hidden.dtype)
    h[:, :WIDTH] = hidden.reshape(-1, WIDTH)
    t = targets.ravel()
    kind = np.where(padding, CLASSES, t // PLACES)
    g = {}
    error = _softmax(h[:, :WIDTH] @ model["classes"] + model["class_bias"], share)
    error[np.arange(len(kind)), kind] -= share
    error[padding] = 0
    found = h.T @ error
    g["classes"], g["class_bias"] = found[:WIDTH], found[WIDTH]
    dh = error @ model["classes"].T

    rows, edges = _by_class(kind)
    own = h[rows]
    error = _softmax(_place_logits(model, own[:, :WIDTH], edges), share)
    error[np.arange(len(rows)), t[rows] % PLACES] -= share
    found, back = np.empty((CLASSES, WIDTH + 1, PLACES), hidden.dtype), np.empty((len(rows), WIDTH), hidden.dtype)
    for k, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        np.matmul(own[start:end].T, error[start:end], out=found[k])
        np.matmul(error[start:end], model["places"][k].T, out=back[start:end])
    dh[rows] += back
    g["places"], g["place_bias"] = found[:, :WIDTH], found[:, WIDTH]

    du = dh.reshape(hidden.shape) * (1 - hidden**2)
    dw = du @ value.transpose(0, 2, 1)
    dw -= ((weights * dw) @ np.ones(CONTEXT, dw.dtype))[..., None]
    dw *= weights
    g["lag"] = np.bincount(_BACK.ravel(), dw.sum(axis=0).ravel(), CONTEXT).astype(du.dtype)  # later places have no weight
    dw *= np.float32(WIDTH**-0.5)
    parts = np.concatenate([dw @ key, dw.transpose(0, 2, 1) @ query, weights.transpose(0, 2, 1) @ du, du], axis=2)
    summed = np.zeros((IDS + 1) * 4 * WIDTH, parts.dtype)
    np.add.at(summed, (ids[..., None] * (4 * WIDTH) + np.arange(4 * WIDTH)).ravel(), parts.ravel())
    summed = summed.reshape(IDS + 1, 4 * WIDTH)
    return g | {n: summed[:, k * WIDTH : (k + 1) * WIDTH] for k, n in enumerate(_TABLES)}


def train(model: Model, windows: np.ndarray, passes: int, rate: float, batch: int = 16, seed: int = 0) -> Model:
    """Improves a copy of the model on windows of CONTEXT + 1 ids (Adam steps)."""
    flat = np.frombuffer(pack(model), np.float32).copy()
    model = unpack(flat)  # views of the flat numbers
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    draw, step = np.random.default_rng(seed), 0
    for _ in range(passes):
        order = draw.permutation(len(windows))
        for s in range(0, len(order), batch):
            rows = windows[order[s : s + batch]]
            step += 1
            found = _gradients(model, rows[:, :-1], rows[:, 1:])
            g = np.concatenate([found[n].ravel() for n in sorted(found)])
            mean += np.float32(0.1) * (g - mean)
            g *= g
            g -= square
            g *= np.float32(0.01)
            square += g
            np.multiply(square, np.float32(1 / (1 - 0.99**step)), out=g)
            np.sqrt(g, out=g)
            g += np.float32(1e-8)
            np.divide(mean, g, out=g)
            g *= np.float32(rate / (1 - 0.9**step))
            flat -= g
    return model


def pack(model: Model) -> bytes:
    return b"".join(model[n].astype(np.float32).tobytes() for n in sorted(model))


def unpack(data: bytes | np.ndarray) -> Model:
    out, at = {}, 0
    for n, like in sorted(new_model().items()):
        out[n] = np.frombuffer(data, np.float32, like.size, at).reshape(like.shape)
        at += like.size * 4
    return out


def windows_of(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over sequences starts[i]:ends[i] of one array: the
    positions in each window, and which of them it scores.  Every position is
    scored once, by the first window that holds it."""
    length = ends - starts
    count = 1 + np.maximum(0, -(-(length - CONTEXT) // STEP))
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first = np.repeat(starts, count) + number * STEP
    at = first[:, None] + np.arange(CONTEXT)
    end = np.repeat(ends, count)[:, None]
    fresh = np.where(number == 0, 0, CONTEXT - STEP)[:, None]
    return np.minimum(at, end - 1), (at < end) & (np.arange(CONTEXT) >= fresh)
