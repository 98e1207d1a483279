"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (time, features, windows), so every time step operates on long contiguous rows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_weights(input_dim: int, hidden_dim: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights, with an output bias that favours the negative class."""
    shapes = {"attention": (2 * hidden_dim,), "output": (2 * hidden_dim,)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * hidden_dim, input_dim),
            f"{direction}_state": (3 * hidden_dim, hidden_dim),
        }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        f"{direction}_bias": np.zeros((3 * hidden_dim, 1)) for direction in _DIRECTIONS
    }
    weights["output_bias"] = np.full(1, -3.0)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class ForwardPass:
    """A forward pass that computes ``logits`` for a batch of windows. ``mask`` is false at padded positions.

    Set ``taped`` to record the activations that :meth:`gradients` needs.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        taped: bool = False,
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._tapes: dict[str, list[tuple[np.ndarray, ...]]] = {
            direction: [] for direction in _DIRECTIONS
        }
        self._states = np.empty(
            (len(inputs), len(weights["output"]), inputs.shape[2]), inputs.dtype
        )
        for direction, states in zip(
            _DIRECTIONS, np.split(self._states, 2, axis=1), strict=True
        ):
            self._run(direction, states, taped)

        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so applying it before pooling is equivalent and cheaper.
        self._outputs = weights["output"] @ self._states
        self._pooled = (self._attention * self._outputs).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def _run(self, direction: str, states: np.ndarray, taped: bool) -> None:
        w_input, w_state, bias = (
            self._weights[f"{direction}_{part}"] for part in ("input", "state", "bias")
        )
        hidden_dim = states.shape[1]
        state = np.zeros_like(states[0])
        for step in range(len(states))[_DIRECTIONS[direction]]:
            input_proj = w_input @ self._inputs[step]
            state_proj = w_state @ state
            input_proj += bias
            gates = sigmoid(input_proj[hidden_dim:] + state_proj[hidden_dim:])
            reset = gates[:hidden_dim]
            update = gates[hidden_dim:]
            candidate = np.tanh(
                input_proj[:hidden_dim] + reset * state_proj[:hidden_dim]
            )
            if taped:
                self._tapes[direction].append(
                    (state, state_proj[:hidden_dim], reset, update, candidate)
                )
            state = np.add(candidate, update * (state - candidate), out=states[step])

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the logit gradients and return the loss gradients with respect to the weights and inputs."""
        d_outputs = self._attention * d_logits
        d_scores = d_outputs * (self._outputs - self._pooled)
        d_weights = {
            "output": np.einsum("tw,tfw->f", d_outputs, self._states),
            "attention": np.einsum("tw,tfw->f", d_scores, self._states),
            "output_bias": d_logits.sum(keepdims=True),
        }
        w_heads = np.stack(
            [self._weights["output"], self._weights["attention"]], axis=1
        )
        d_states = w_heads @ np.stack([d_outputs, d_scores], axis=1)
        d_inputs = np.zeros_like(self._inputs)
        for direction, d_direction_states in zip(
            _DIRECTIONS, np.split(d_states, 2, axis=1), strict=True
        ):
            d_weights |= self._unroll(direction, d_direction_states, d_inputs)
        return d_weights, d_inputs

    def _unroll(
        self, direction: str, d_states: np.ndarray, d_inputs: np.ndarray
    ) -> Weights:
        """Backpropagate through time in one direction, accumulating input gradients into ``d_inputs`` in place."""
        names = [f"{direction}_{part}" for part in ("input", "state", "bias")]
        w_input, w_state, _ = (self._weights[name] for name in names)
        d_w_input, d_w_state, d_bias = (
            np.zeros_like(self._weights[name]) for name in names
        )
        hidden_dim = d_states.shape[1]
        d_state = np.zeros_like(d_states[0])
        steps = list(
            zip(
                range(len(d_states))[_DIRECTIONS[direction]],
                self._tapes[direction],
                strict=True,
            )
        )
        for step, (prev_state, state_proj, reset, update, candidate) in reversed(steps):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update)
            d_pre_tanh = d_candidate * (1 - candidate * candidate)
            d_state_proj = d_pre_tanh * reset
            d_gates = np.concatenate(
                [
                    d_pre_tanh,
                    d_state_proj * state_proj * (1 - reset),
                    d_candidate * (prev_state - candidate) * update,
                ]
            )
            d_w_input += d_gates @ self._inputs[step].T
            d_bias += d_gates.sum(axis=1, keepdims=True)
            d_inputs[step] += w_input.T @ d_gates
            d_gates[:hidden_dim] = d_state_proj
            d_w_state += d_gates @ prev_state.T
            d_state = d_state * update + w_state.T @ d_gates
        return dict(zip(names, (d_w_input, d_w_state, d_bias), strict=True))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step to the weights."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
