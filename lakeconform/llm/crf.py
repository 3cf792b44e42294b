"""A batched linear-chain conditional random field (CRF).

Emission scores have shape ``(time, tag, sequence)`` and tags have shape ``(time, sequence)``. ``transitions[a, b]`` is
the score of a transition from tag a to tag b.
"""

from __future__ import annotations

import numpy as np

from lakeconform.llm.recurrent import softmax


def compute_nll_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the score and transition gradients of the negative log-likelihood of ``tags`` using forward-backward."""
    seq_len, num_tags, batch_size = scores.shape
    emissions = softmax(scores.astype(np.float64), axis=1)
    exp_transitions = np.exp(transitions.astype(np.float64))
    alpha = np.empty_like(emissions)
    beta = np.ones_like(emissions)
    scale = np.ones((seq_len, 1, batch_size))
    alpha[0] = emissions[0]
    for step in range(1, seq_len):
        unscaled_alpha = (exp_transitions.T @ alpha[step - 1]) * emissions[step]
        scale[step] = unscaled_alpha.sum(0)
        alpha[step] = unscaled_alpha / scale[step]
    emissions /= scale
    for step in range(seq_len - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (beta[step] * emissions[step])

    d_scores = alpha * beta
    d_scores[np.arange(seq_len)[:, None], tags, np.arange(batch_size)] -= 1
    expected = exp_transitions * (alpha[:-1] @ (beta * emissions)[1:].mT).sum(0)
    observed = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags * num_tags
    ).reshape(num_tags, num_tags)
    return d_scores.astype(scores.dtype), expected - observed


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence.

    If tag 0 leads at every position by more than transitions can offset, the path is all zeros and Viterbi is skipped.
    """
    gain = np.maximum(transitions - transitions[0, 0], 0)
    # A run of non-zero tags gains from at most one transition into each tag and one transition back to tag 0.
    max_gain = gain.max(0) + gain[:, 0]
    needs_viterbi = ((scores[:, 1:] + max_gain[1:, None]).max(1) >= scores[:, 0]).any(0)
    tags = np.zeros((len(scores), len(needs_viterbi)), np.uint8)
    if needs_viterbi.any():
        tags[:, needs_viterbi] = _viterbi(
            np.ascontiguousarray(scores[:, :, needs_viterbi]), transitions
        )
    return tags


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(0)
    tags = np.empty((len(scores), scores.shape[2]), np.intp)
    tags[-1] = scores[-1].argmax(0)
    for step in range(len(scores) - 1, 0, -1):
        tags[step - 1] = (scores[step - 1] + transitions[:, tags[step]]).argmax(0)
    return tags
