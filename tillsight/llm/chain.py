"""A linear-chain conditional random field with two tags: clean (0) and toxic (1).

Only odds of toxic against clean are kept.  One step of the forward pass maps
the odds r to ``e * (t01 + r * t11) / (t00 + r * t10)``, with the emission odds
e of the token and the transition weights t; such maps compose as 2x2 matrices.
"""

from __future__ import annotations

import numpy as np

# Weights of the transitions clean-clean, clean-toxic, toxic-clean, toxic-toxic, and of the two start tags.
CLEAN_CLEAN, CLEAN_TOXIC, TOXIC_CLEAN, TOXIC_TOXIC, START_CLEAN, START_TOXIC = range(6)


def chain_marginals(emission: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for every token of many sequences laid end to end.

    ``first`` marks the first token of each sequence.  Its transition has equal
    rows, which makes it forget what came before; so all sequences form one
    chain.  The chain is folded into columns that advance together: first each
    column's maps are composed, then the odds at the column borders follow,
    and last every column runs again from its right start.
    """
    n = len(emission)
    if not n:
        return np.zeros(0)
    rows = max(1, int(np.sqrt(n)))
    columns = -(-n // rows)
    pad = rows * columns - n
    e = np.pad(np.exp(np.clip(emission, -30, 30)), (0, pad), constant_values=1.0).reshape(columns, rows).T
    start = np.pad(first, (0, pad), constant_values=True).reshape(columns, rows).T
    t = np.exp(weights)
    t00, t10 = np.where(start, t[START_CLEAN], t[CLEAN_CLEAN]), np.where(start, t[START_CLEAN], t[TOXIC_CLEAN])
    t01, t11 = np.where(start, t[START_TOXIC], t[CLEAN_TOXIC]) * e, np.where(start, t[START_TOXIC], t[TOXIC_TOXIC]) * e

    whole = np.tile(np.eye(2)[:, :, None], columns)
    for i in range(rows):
        (a, b), (c, d) = whole
        whole = np.array([[a * t00[i] + b * t10[i], a * t01[i] + b * t11[i]], [c * t00[i] + d * t10[i], c * t01[i] + d * t11[i]]])
        whole /= whole.max((0, 1))
    entry, leave = np.ones(columns), np.ones(columns)
    for j in range(1, columns):
        m = whole[:, :, j - 1]
        entry[j] = (m[0, 1] + entry[j - 1] * m[1, 1]) / (m[0, 0] + entry[j - 1] * m[1, 0])
        m = whole[:, :, columns - j]
        leave[columns - j - 1] = (m[1, 0] + leave[columns - j] * m[1, 1]) / (m[0, 0] + leave[columns - j] * m[0, 1])

    forward, backward = np.empty_like(e), np.empty_like(e)
    for i in range(rows):
        entry = (t01[i] + entry * t11[i]) / (t00[i] + entry * t10[i])
        forward[i] = entry
    for i in range(rows - 1, -1, -1):
        backward[i] = leave
        leave = (t10[i] + leave * t11[i]) / (t00[i] + leave * t01[i])
    odds = (forward * backward).T.ravel()[:n]
    return odds / (1 + odds)


def fit_chain(features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, bins: int, steps: int = 60,
              rate: float = 0.3, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Fit emission and transition weights to tagged sequences by adaptive gradient ascent.

    ``features`` has some weight numbers below ``bins`` per token; the tokens of
    all sequences lie end to end.  The gradient of the log-likelihood is the
    difference between observed and expected counts; expected pairs of tags
    follow from the marginals of neighbours under the current weights.
    """
    first = np.zeros(len(tags), bool)
    first[np.concatenate(([0], np.cumsum(lengths)[:-1]))[lengths > 0]] = True
    follows = np.flatnonzero(~first)
    emission, chain = np.zeros(bins), np.array([0.0, -2.0, 0.0, -2.0, 0.0, -2.0])
    seen_e, seen_c = np.full(bins, 1e-8), np.full(6, 1e-8)
    observed = np.bincount(2 * tags[follows - 1] + tags[follows], minlength=4)
    observed = np.concatenate((observed, np.bincount(tags[first], minlength=2))).astype(float)
    for _ in range(steps):
        score = emission[features].sum(1)
        p = chain_marginals(score, first, chain)
        # P(tag, previous tag) = P(previous) * transition * (what the token's own marginal adds).
        q, own = p[follows - 1], p[follows]
        up, stay = np.exp(chain[CLEAN_TOXIC] - chain[CLEAN_CLEAN]), np.exp(chain[TOXIC_TOXIC] - chain[TOXIC_CLEAN])
        odds = _pair_odds(q, own, stay / up)
        both = np.minimum(odds, np.minimum(q, own))
        expected = np.array([(1 - q - own + both).sum(), (own - both).sum(), (q - both).sum(), both.sum(), (1 - p[first]).sum(), p[first].sum()])
        slope_c = (observed - expected) / len(tags)
        slope_e = np.bincount(features.ravel(), np.repeat(tags - p, features.shape[1]), bins) / len(tags) - penalty * emission / len(tags)
        seen_e += slope_e ** 2
        seen_c += slope_c ** 2
        emission += rate * slope_e / np.sqrt(seen_e)
        chain += rate * slope_c / np.sqrt(seen_c)
    return emission, chain


def _pair_odds(q: np.ndarray, p: np.ndarray, ratio: float) -> np.ndarray:
    """P(both toxic) of neighbours with marginals ``q`` and ``p`` and the odds ratio ``ratio``.

    In a chain the odds ratio of two neighbours' tags is that of their
    transition weights, which with both marginals fixes the joint table.
    """
    if abs(ratio - 1) < 1e-9:
        return q * p
    s = 1 + (q + p) * (ratio - 1)
    return (s - np.sqrt(np.maximum(s * s - 4 * ratio * (ratio - 1) * q * p, 0))) / (2 * (ratio - 1))
