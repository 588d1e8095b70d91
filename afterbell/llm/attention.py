"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only bags have labels. Each instance is encoded, attention weights are normalised within each bag,
and the bag is scored from the weighted mean of its encodings.
"""

from dataclasses import dataclass

import numpy as np

from afterbell.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from afterbell.llm.training import sigmoid

HIDDEN, ATTENTION = 24, 12
BAGS_PER_BATCH = 128
LEARNING_RATE, WEIGHT_DECAY = 0.02, 1e-4


def _forward(weights: dict, instances: np.ndarray, offsets: np.ndarray) -> dict:
    bag_ids = segment_ids(offsets)
    bag_starts = offsets[:-1]
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["energy"]
    attention = np.exp(energy - np.maximum.reduceat(energy, bag_starts)[bag_ids])
    attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return {
        "encoded": encoded,
        "content": content,
        "gate": gate,
        "attention": attention,
        "pooled": pooled,
        "score": score,
    }


def compute_gradients(
    weights: dict, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> dict:
    """Compute the gradients of the mean bag-level cross-entropy loss with respect to the weights."""
    encoded, content, gate, attention, pooled, score = _forward(
        weights, instances, offsets
    ).values()
    bag_ids = segment_ids(offsets)
    grad_logit = (score - labels) / len(labels)
    weighted_grad = grad_logit[bag_ids] * attention
    grad_energy = weighted_grad * (
        encoded @ weights["output"] - (pooled @ weights["output"])[bag_ids]
    )
    grad_product = np.outer(grad_energy, weights["energy"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_grad, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": instances.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "energy": (content * gate).T @ grad_energy,
        "output": pooled.T @ grad_logit,
        "output_bias": grad_logit.sum(keepdims=True),
    }


def init_weights(num_features: int, rng: np.random.Generator) -> dict:
    shapes = {
        "encoder": (num_features, HIDDEN),
        "content": (HIDDEN, ATTENTION),
        "gate": (HIDDEN, ATTENTION),
        "energy": (ATTENTION,),
        "output": (HIDDEN,),
    }
    weights = {
        name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    return {**weights, "encoder_bias": np.zeros(HIDDEN), "output_bias": np.zeros(1)}


@dataclass(frozen=True)
class AttentionPool:
    centre: np.ndarray
    spread: np.ndarray
    weights: dict

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        num_steps: int = 600,
        seed: int = 0,
    ):
        """Train with Adam on random mini-batches of whole bags. Every bag must be non-empty."""
        mean = instances.mean(axis=0)
        scale = instances.std(axis=0) + 0.02
        instances = (instances - mean) / scale
        bag_sizes = np.diff(offsets)
        rng = np.random.default_rng(seed)
        weights = init_weights(instances.shape[1], rng)
        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, num_steps + 1):
            batch = rng.integers(len(labels), size=BAGS_PER_BATCH)
            gradients = compute_gradients(
                weights,
                instances[concat_ranges(offsets[batch], bag_sizes[batch])],
                lengths_to_offsets(bag_sizes[batch]),
                labels[batch],
            )
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / num_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in gradients.items():
                grad = grad + WEIGHT_DECAY * weights[name]
                first_moment[name], second_moment[name] = (
                    0.9 * first_moment[name] + 0.1 * grad,
                    0.99 * second_moment[name] + 0.01 * grad**2,
                )
                weights[name] = weights[name] - step_size * first_moment[name] / (
                    np.sqrt(second_moment[name]) + 1e-8
                )
        return cls(mean, scale, weights)

    def apply(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score of each bag and the attention weight of each instance."""
        activations = _forward(
            self.weights, (instances - self.centre) / self.spread, offsets
        )
        return activations["score"], activations["attention"]
