"""NumPy routines for a class-factored log-bilinear trigram model (Mnih and Teh, 2012; Botha and Blunsom, 2014).

A token's context vector is the sum of its feature embeddings. The two tokens before a position predict the
vector `prev1 @ mixers[0] + prev2 @ mixers[1]`. A two-level softmax then selects a *group* of symbols and a symbol
within that group. At both levels, a logit is a log prior, plus a bias, plus the dot product with a target vector.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

NOISE_SAMPLES = 8
LEARNING_RATE = 0.1
# Positions per block. A block shares its group and noise samples, so it is scored with one matrix product.
SHARING = 32
MAX_BATCH = 4096

_MIN_TRAINING_STEPS = 64
_POSITIONS_PER_CHUNK = 1024


@dataclass(frozen=True)
class ModelShape:
    """The number of target and context embeddings, and the embedding dimension."""

    n_targets: int
    n_contexts: int
    dimensions: int


@dataclass(frozen=True)
class Prior:
    """Each symbol's smoothed count and group. In the target embeddings, group rows follow symbol rows."""

    masses: np.ndarray
    groups: np.ndarray

    @cached_property
    def members(self) -> list[np.ndarray]:
        """The symbols in each group."""
        return _group_indices(self.groups, self.groups.max() + 1)

    @cached_property
    def group_masses(self) -> np.ndarray:
        """The total mass of each group."""
        return np.bincount(self.groups, self.masses)


class Weights:
    """Model parameters as views into a single matrix, which tasks exchange and average.

    Each row is one vector. The last two columns hold the target bias and AdaGrad's sum of squared gradients.
    """

    def __init__(self, shape: ModelShape, matrix: np.ndarray):
        self.shape, self.matrix = shape, matrix
        self.targets, self.contexts, self.mixers = np.split(
            matrix, np.cumsum([shape.n_targets, shape.n_contexts])
        )

    @classmethod
    def initial(cls, shape: ModelShape, seed: int) -> "Weights":
        """Initialize with small random embeddings, so that the model starts close to its prior."""
        dim = shape.dimensions
        weights = cls(
            shape,
            np.zeros(
                (shape.n_targets + shape.n_contexts + 2 * dim, dim + 2), np.float32
            ),
        )
        weights.matrix[:, :dim] = np.random.default_rng(seed).normal(
            0, 0.05, (len(weights.matrix), dim)
        )
        weights.mixers[:, :dim] = np.tile(np.eye(dim), (2, 1))
        weights.matrix[:, -1] = 1
        return weights

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context vectors and the predicted vector for each position.

        `contexts` has shape (features, positions, 2), nearest token first. The predicted vector has a trailing 1
        for the bias term.
        """
        dim = self.shape.dimensions
        history = (
            self.contexts.take(contexts, axis=0)
            .sum(axis=0)[..., :dim]
            .reshape(-1, 2 * dim)
        )
        return history, np.column_stack(
            [history @ self.mixers[:, :dim], np.ones(len(history), np.float32)]
        )


def _group_indices(groups: np.ndarray, n_groups: int) -> list[np.ndarray]:
    order = groups.astype(np.int16).argsort(kind="stable")
    return np.split(order, np.bincount(groups, minlength=n_groups).cumsum()[:-1])


def _adagrad_step(
    table: np.ndarray,
    rows: np.ndarray,
    gradients: np.ndarray,
    lr: float = LEARNING_RATE,
) -> None:
    """Apply one AdaGrad step to the leading columns of `table`.

    Gradient i applies to every index in `rows[:, i]`. Gradients for duplicate indices are summed.
    """
    unique_rows = np.flatnonzero(np.bincount(rows.ravel()) > 0)
    row_to_slot = np.empty(len(table), np.intp)
    row_to_slot[unique_rows] = np.arange(len(unique_rows))
    slots = row_to_slot[rows.ravel()]
    width = gradients.shape[1]
    tiled_grads = np.tile(gradients.T.astype(float, order="C"), len(rows))
    summed_grads = np.array(
        [np.bincount(slots, component) for component in tiled_grads], np.float32
    )
    updated = table.take(unique_rows, axis=0)
    updated[:, -1] += np.square(summed_grads).mean(axis=0)
    updated[:, :width] += (summed_grads * (lr / np.sqrt(updated[:, -1]))).T
    table[unique_rows] = updated


def _nce_step(
    weights: Weights,
    contexts: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
    mask: np.ndarray,
) -> None:
    """Run one noise-contrastive estimation step on both softmax levels, with negatives sampled from the prior.

    `targets` and `noise` have one row per level. `mask` is False for positions that only pad their block.
    """
    dim = weights.shape.dimensions
    history, predicted = weights.predict(contexts)
    blocks = predicted.reshape(-1, SHARING, dim + 1)
    pos_emb = weights.targets.take(targets, axis=0)[..., :-1]
    neg_emb = weights.targets.take(noise, axis=0)[..., :-1]

    def nce_posterior(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(np.minimum(logits, 30))
        return odds / (odds + NOISE_SAMPLES)

    pos_grad = (
        1 - nce_posterior(np.einsum("ij,kij->ki", predicted, pos_emb))
    ) * mask.ravel()
    neg_grad = -nce_posterior(blocks @ neg_emb.swapaxes(2, 3)) * mask[..., None]
    pred_grad = np.einsum("ki,kij->ij", pos_grad, pos_emb) + (neg_grad @ neg_emb).sum(
        axis=0
    ).reshape(predicted.shape)
    # All positions in a block have the same target group, so their gradients for it are summed up front.
    target_grads = (
        pos_grad[0, :, None] * predicted,
        pos_grad[1].reshape(-1, 1, SHARING) @ blocks,
        neg_grad.swapaxes(2, 3) @ blocks,
    )
    target_rows = np.concatenate([targets[0], targets[1, ::SHARING], noise.ravel()])
    context_grad = pred_grad[:, :dim] @ weights.mixers[:, :dim].T
    mixer_grad = history.T @ pred_grad[:, :dim]

    _adagrad_step(
        weights.targets,
        target_rows[None],
        np.vstack([grad.reshape(-1, dim + 1) for grad in target_grads]),
    )
    _adagrad_step(
        weights.contexts,
        contexts.reshape(len(contexts), -1),
        context_grad.reshape(-1, dim),
    )
    _adagrad_step(
        weights.mixers, np.arange(2 * dim)[None], mixer_grad, LEARNING_RATE / dim
    )


def train(
    weights: Weights,
    prior: Prior,
    contexts: np.ndarray,
    symbols: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update `weights` in place with one pass over all positions, in shuffled blocks of one group each."""
    shuffled = rng.permutation(len(symbols))
    blocks = []
    symbol_noise = []
    for indices, members in zip(
        _group_indices(prior.groups[symbols[shuffled]], len(prior.members)),
        prior.members,
    ):
        blocks.append(
            np.append(shuffled[indices], np.full(-len(indices) % SHARING, -1)).reshape(
                -1, SHARING
            )
        )
        masses = prior.masses[members]
        symbol_noise.append(
            rng.choice(
                members, (len(blocks[-1]), NOISE_SAMPLES), p=masses / masses.sum()
            )
        )
    blocks = np.vstack(blocks)
    symbol_noise = np.vstack(symbol_noise)
    group_offset = len(prior.masses)
    group_noise = rng.choice(
        len(prior.members),
        symbol_noise.shape,
        p=prior.group_masses / prior.masses.sum(),
    )
    noise = np.stack([symbol_noise, group_offset + group_noise])

    n_steps = min(len(blocks), max(_MIN_TRAINING_STEPS, blocks.size // MAX_BATCH))
    for block_ids in np.array_split(rng.permutation(len(blocks)), n_steps):
        batch = blocks[block_ids].ravel()
        targets = np.stack(
            [symbols[batch], group_offset + prior.groups[symbols[batch]]]
        )
        _nce_step(
            weights,
            contexts.take(batch, axis=1),
            targets,
            noise[:, block_ids],
            blocks[block_ids] >= 0,
        )


def _log_softmax(
    predicted: np.ndarray, targets: np.ndarray, masses: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the log probability of each prediction's label under a softmax over `targets`."""
    vectors = targets[:, :-1].copy()
    log_probs = np.empty(len(labels))
    vectors[:, -1] += np.log(masses / masses.sum())
    for start in range(0, len(labels), _POSITIONS_PER_CHUNK):
        chunk = slice(start, start + _POSITIONS_PER_CHUNK)
        logits = vectors @ predicted[chunk].T
        logits -= logits.max(axis=0)
        log_probs[chunk] = logits[labels[chunk], np.arange(logits.shape[1])]
        log_probs[chunk] -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs


def log_probabilities(
    weights: Weights, prior: Prior, contexts: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the natural log of each symbol's exactly normalized probability given its context."""
    chunks = np.array_split(contexts, 1 + len(symbols) // _POSITIONS_PER_CHUNK, axis=1)
    predicted = np.vstack([weights.predict(chunk)[1] for chunk in chunks])
    groups = prior.groups[symbols]
    log_probs = _log_softmax(
        predicted, weights.targets[len(prior.masses) :], prior.group_masses, groups
    )
    for indices, members in zip(
        _group_indices(groups, len(prior.members)), prior.members
    ):
        labels = members.searchsorted(symbols[indices])
        log_probs[indices] += _log_softmax(
            predicted.take(indices, axis=0),
            weights.targets[members],
            prior.masses[members],
            labels,
        )
    return log_probs
