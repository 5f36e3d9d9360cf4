"""Brute-force reference implementations that share no code with the library."""

import random
from collections import Counter, defaultdict

import numpy as np

from tests.compare import read_table_rows

ENTITY_PARAMS = ("entity", "entity_transfer")
PARAMS = {
    "translation": ("entity", "relation"),
    "hyperplane": ("entity", "relation", "normal"),
    "matrix": ("entity", "relation", "matrix"),
    "transfer": ("entity", "entity_transfer", "relation", "relation_transfer"),
    "weighted": ("entity", "relation", "weight"),
}


def read_dictionary_ids(data_dir):
    """Return the entity IDs and the relation IDs, each in ascending order."""
    tables = [
        read_table_rows(data_dir, f"{kind}_names", f"{kind}_id")
        for kind in ("entity", "relation")
    ]
    return [sorted(key for (key,) in rows) for rows in tables]


def read_valid_rows(data_dir, table="train_triples"):
    """Return the ``h, r, t`` rows whose IDs are all in the dictionaries."""
    entities, relations = map(set, read_dictionary_ids(data_dir))
    rows = read_table_rows(data_dir, table, "h", "r", "t")
    return [(h, r, t) for h, r, t in rows if {h, t} <= entities and r in relations]


def read_saved_arrays(data_dir, model):
    """Return a model's saved arrays keyed by ``(param, id)``, skipping wrong-sized or non-finite ones."""
    arrays = {}
    for param in PARAMS[model]:
        kind = "entity" if param in ENTITY_PARAMS else "relation"
        column = {
            "entity": "vec",
            "relation": "vec",
            "normal": "normal",
            "matrix": "matrix",
        }.get(param, "transfer")
        for key, vals in read_table_rows(
            data_dir, f"{kind}_params", f"{kind}_id", column
        ):
            array = np.array(vals or [], float)
            if (
                len(array) == (10_000 if param == "matrix" else 100)
                and np.isfinite(array).all()
            ):
                arrays[param, key] = array
    return arrays


def score(model, norm, arrays, h, r, t):
    """Return a triple's score and its analytic gradient, given as a list of ``((param, id), array)``."""
    head = arrays["entity", h]
    relation = arrays["relation", r]
    tail = arrays["entity", t]

    def compute_norm_and_grad(residual):
        return (
            (np.abs(residual).sum(), np.sign(residual))
            if norm == "l1"
            else (residual @ residual, 2 * residual)
        )

    if model == "translation":
        distance, grad = compute_norm_and_grad(head + relation - tail)
        head_grad = grad
        rel_grad = grad
        tail_grad = -grad
        extra_grads = []
    elif model == "hyperplane":
        length = np.sqrt(max(arrays["normal", r] @ arrays["normal", r], 1e-12))
        u = arrays["normal", r] / length
        distance, grad = compute_norm_and_grad(
            (head - (head @ u) * u) + relation - (tail - (tail @ u) * u)
        )
        u_grad = -(u @ (head - tail)) * grad - (grad @ u) * (head - tail)
        head_grad = grad - (u @ grad) * u
        rel_grad = grad
        tail_grad = (u @ grad) * u - grad
        extra_grads = [(("normal", r), (u_grad - (u @ u_grad) * u) / length)]
    elif model == "matrix":
        matrix = arrays["matrix", r].reshape(len(head), -1)
        v = head + relation - tail
        distance, grad = compute_norm_and_grad(matrix @ v)
        head_grad = grad @ matrix
        rel_grad = grad @ matrix
        tail_grad = -grad @ matrix
        extra_grads = [(("matrix", r), np.outer(grad, v).ravel())]
    elif model == "transfer":
        a = arrays["entity_transfer", h]
        b = arrays["relation_transfer", r]
        c = arrays["entity_transfer", t]
        distance, grad = compute_norm_and_grad(
            (head + (head @ a) * b) + relation - (tail + (tail @ c) * b)
        )
        head_grad = grad + (grad @ b) * a
        rel_grad = grad
        tail_grad = -grad - (grad @ b) * c
        extra_grads = [
            (("entity_transfer", h), (grad @ b) * head),
            (("entity_transfer", t), -(grad @ b) * tail),
        ]
        extra_grads.append((("relation_transfer", r), (head @ a - tail @ c) * grad))
    else:
        w = arrays["weight", r]
        distance, grad = compute_norm_and_grad(w * (head - tail) + relation)
        head_grad = grad * w
        rel_grad = grad
        tail_grad = -grad * w
        extra_grads = [(("weight", r), grad * (head - tail))]
    return distance, [
        (("entity", h), head_grad),
        (("relation", r), rel_grad),
        (("entity", t), tail_grad),
        *extra_grads,
    ]


def read_logged_batches(data_dir, model, arrays, single_batch=False):
    """Return the logged ``h, r, t, nh, nt`` pairs whose parameters are all in ``arrays``, as one list per batch."""
    batches = defaultdict(list)
    for batch_no, h, r, t, nh, nt in read_table_rows(
        data_dir, "example_pairs", "batch_no", "h", "r", "t", "nh", "nt"
    ):
        required = [
            (name, key)
            for name in PARAMS[model]
            for key in ((h, t, nh, nt) if name in ENTITY_PARAMS else (r,))
        ]
        if all(key in arrays for key in required):
            batches[0 if single_batch else batch_no].append((h, r, t, nh, nt))
    return [batches[batch_no] for batch_no in sorted(batches)]


def descend(model, norm, arrays, batches, adam=False, margin=1.0):
    """Run one SGD or Adam step per batch at learning rate 0.001. Return the updated arrays and per-batch losses."""
    arrays = dict(arrays)
    m = defaultdict(float)
    v = defaultdict(float)
    losses = []
    for step, pairs in enumerate(batches, 1):
        gradient, loss = defaultdict(float), 0.0
        for h, r, t, nh, nt in pairs:
            pos_score, pos_grads = score(model, norm, arrays, h, r, t)
            neg_score, neg_grads = score(model, norm, arrays, nh, r, nt)
            if pos_score - neg_score + margin >= -1e-9:
                loss += pos_score - neg_score + margin
                for sign, grads in ((1, pos_grads), (-1, neg_grads)):
                    for key, grad in grads:
                        gradient[key] = gradient[key] + sign * grad
        losses.append(loss)
        for key, array in arrays.items():
            update = gradient[key]
            if adam:
                m[key], v[key] = (
                    0.9 * m[key] + 0.1 * update,
                    0.999 * v[key] + 0.001 * update**2,
                )
                update = (
                    np.sqrt(1 - 0.999**step)
                    / (1 - 0.9**step)
                    * m[key]
                    / (np.sqrt(v[key]) + 1e-8)
                )
            arrays[key] = array - 0.001 * update
    return arrays, losses


def compute_tail_probabilities(triples):
    """Return the per-relation probability that negative sampling corrupts the tail."""
    head_counts = Counter(r for _, r in {(h, r) for h, r, _ in triples})
    tail_counts = Counter(r for r, _ in {(r, t) for _, r, t in triples})
    return {r: head_counts[r] / (head_counts[r] + tail_counts[r]) for r in head_counts}


def sample_pairs(triples, entities):
    """Pair each triple with a random negative sample, skipping triples for which none is found."""
    rng = random.Random(1)
    known_triples = set(triples)
    tail_probs = compute_tail_probabilities(triples)
    pairs = []
    for h, r, t in triples:
        corrupt_tail = rng.random() < tail_probs[r]
        for candidates in (rng.choices(entities, k=5), entities):
            corrupted = [(h, e) if corrupt_tail else (e, t) for e in candidates]
            negatives = [
                (nh, nt) for nh, nt in corrupted if (nh, r, nt) not in known_triples
            ]
            if negatives:
                pairs.append((h, r, t, *rng.choice(negatives)))
                break
    return pairs


def mean_loss(model, arrays, pairs):
    """Return the mean margin ranking loss of ``pairs`` under the L1 norm."""
    pos_scores = np.array(
        [score(model, "l1", arrays, h, r, t)[0] for h, r, t, _, _ in pairs]
    )
    neg_scores = np.array(
        [score(model, "l1", arrays, nh, r, nt)[0] for _, r, _, nh, nt in pairs]
    )
    return np.maximum(pos_scores - neg_scores + 1, 0).mean()


def pagerank(edges):
    """Solve the linear system for the exact PageRank of each vertex in ``edges``, normalized to a mean of 1."""
    vertex_index = {
        vertex: i
        for i, vertex in enumerate({endpoint for edge in edges for endpoint in edge})
    }
    out_degree = Counter(source for source, _ in edges)
    coefficients = np.eye(len(vertex_index))
    for source, target in edges:
        coefficients[vertex_index[target], vertex_index[source]] -= (
            0.85 / out_degree[source]
        )
    ranks = np.linalg.solve(coefficients, np.full(len(vertex_index), 0.15))
    return dict(zip(vertex_index, ranks / ranks.mean()))


def is_plausible_count(count, expected):
    """Return whether a random count is within about five standard deviations of its expected value."""
    return abs(count - expected) <= 5 * np.sqrt(expected) + 5
