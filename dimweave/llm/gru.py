"""A bidirectional GRU with attention pooling, including its backward pass.

Inputs have shape (feature, step, window). The two directions are stacked on a leading axis, so a
single loop over the time steps advances both.
"""

from dataclasses import dataclass

import numpy as np

from dimweave.llm.training import sigmoid


@dataclass(frozen=True)
class AttentiveGru:
    """GRU with attention pooling. Gate weights are ordered: reset, update, candidate state."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    # Row 0 projects a step's hidden states to its attention score, and row 1 to its logit.
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "AttentiveGru":
        parameters = (
            rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
            rng.normal(0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)),
            np.zeros((2, 3 * hidden_size, 1)),
            rng.normal(0, 0.1, (2, 2 * hidden_size)),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in parameters))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.input_weights,
            self.state_weights,
            self.gate_biases,
            self.heads,
            self.bias,
        ]

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return one logit per window, attending only to the steps where ``mask`` is true."""
        return (
            self._pool(_concat_bidirectional_states(self._states(inputs)), mask)[2]
            + self.bias
        )

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, d_logits: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Backpropagate ``d_logits @ logits`` through time to get parameter and input gradients."""
        gate_history: list[tuple[np.ndarray, ...]] = []
        states = self._states(inputs, gate_history)
        outputs = _concat_bidirectional_states(states)
        attention, step_logits, pooled = self._pool(outputs, mask)
        d_head_outputs = (
            np.stack([attention * (step_logits - pooled), attention], axis=1) * d_logits
        )
        d_forward, d_backward = np.split(self.heads.T @ d_head_outputs, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

        input_gate_grads, state_gate_grads = [], []
        d_hidden = np.zeros_like(states[0])
        for step in reversed(range(len(gate_history))):
            reset, update, candidate, recurrent_term = gate_history[step]
            d_hidden = d_hidden + d_states[step]
            d_candidate = d_hidden * (1 - update) * (1 - candidate * candidate)
            d_update = d_hidden * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            input_gate_grads.append(np.hstack([d_reset, d_update, d_candidate]))
            state_gate_grads.append(np.hstack([d_reset, d_update, d_candidate * reset]))
            d_hidden = d_hidden * update + self.state_weights.mT @ state_gate_grads[-1]

        d_input_proj = np.stack(input_gate_grads[::-1])
        d_state_proj = np.stack(state_gate_grads[::-1])
        d_inputs = self.input_weights.mT @ d_input_proj
        d_parameters = [
            (d_input_proj @ _stack_bidirectional_inputs(inputs).mT).sum(axis=0),
            (d_state_proj @ states[:-1].mT).sum(axis=0),
            d_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            (d_head_outputs @ outputs.mT).sum(axis=0),
            d_logits.sum(keepdims=True),
        ]
        return d_parameters, (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)

    def _states(
        self, inputs: np.ndarray, gate_history: list | None = None
    ) -> np.ndarray:
        """Return hidden states as (step, direction, unit, window), starting with the zero state."""
        hidden_size = self.state_weights.shape[-1]
        states = np.zeros(
            (inputs.shape[1] + 1, 2, hidden_size, inputs.shape[2]), inputs.dtype
        )
        for step, step_input in enumerate(_stack_bidirectional_inputs(inputs)):
            input_proj = self.input_weights @ step_input + self.gate_biases
            state_proj = self.state_weights @ states[step]
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
            states[step + 1] = candidate + update * (states[step] - candidate)
            if gate_history is not None:
                gate_history.append((reset, update, candidate, recurrent_term))
        return states

    def _pool(self, outputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return per-step attention weights and logits, and the pooled logit of each window."""
        scores, step_logits = (self.heads @ outputs).transpose(1, 0, 2)
        scores = np.where(mask, scores, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return attention, step_logits, (attention * step_logits).sum(axis=0)


def _stack_bidirectional_inputs(inputs: np.ndarray) -> np.ndarray:
    time_major = inputs.transpose(1, 0, 2)
    return np.stack([time_major, time_major[::-1]], axis=1)


def _concat_bidirectional_states(states: np.ndarray) -> np.ndarray:
    """Concatenate the forward and backward output states of each word."""
    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
