"""Exact Shapley values as the solution of a constrained least-squares problem.

Shapley values are the best additive approximation of a game under the Shapley kernel, subject to
summing to the value of the grand coalition (Charnes et al., 1988; Lundberg and Lee, 2017).
Coalitions are encoded as bitmasks of players, and the empty coalition has value 0.
"""

from fractions import Fraction
from math import comb


def _kernel_weight(num_players: int, size: int) -> Fraction:
    """Return a coalition's kernel weight. Empty and grand coalitions are constraints instead."""
    if size in (0, num_players):
        return Fraction(0)
    return Fraction(
        num_players - 1, comb(num_players, size) * size * (num_players - size)
    )


def shapley_weights(num_players: int) -> list[list[Fraction]]:
    """Return, for each player, the coefficient of each coalition's value in its Shapley value.

    The normal equations, augmented with the efficiency constraint, depend only on the number of
    players. They are solved once, with one right-hand side per coalition, and apply to any game.
    """
    coalitions = range(2**num_players)
    weights = [
        _kernel_weight(num_players, coalition.bit_count()) for coalition in coalitions
    ]
    equations = []
    for player in range(num_players):
        rhs = [
            weight * (coalition >> player & 1)
            for coalition, weight in enumerate(weights)
        ]
        lhs = [
            sum(rhs[c] for c in coalitions if c >> other & 1)
            for other in range(num_players)
        ]
        equations.append([*lhs, 1, *rhs])
    efficiency = [
        *[1] * num_players,
        0,
        *(int(c == coalitions[-1]) for c in coalitions),
    ]
    return _solve([*equations, efficiency])[:num_players]


def _solve(augmented: list[list]) -> list[list[Fraction]]:
    """Solve AX = B by exact Gauss-Jordan elimination on the augmented matrix [A | B]."""
    rows = [[Fraction(x) for x in row] for row in augmented]
    for col in range(len(rows)):
        pivot_idx = next(i for i in range(col, len(rows)) if rows[i][col])
        rows[col], rows[pivot_idx] = rows[pivot_idx], rows[col]
        pivot_row = [x / rows[col][col] for x in rows[col]]
        rows = [[x - row[col] * y for x, y in zip(row, pivot_row)] for row in rows]
        rows[col] = pivot_row
    return [row[len(rows) :] for row in rows]
