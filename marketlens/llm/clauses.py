"""Weighted transducers over the words of a clause, and their composition.

A transducer reads one symbol per word, may write another in its place, and weighs
it by the state it is in. Each of those below knows one thing about clauses.
Composed they form a single table, so judging a clause is one look-up per word.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

# What words are read as, and what insults and threats become when they are aimed at somebody.
WORD, INSULT, THREAT, TARGET, NEGATION, REPORT, AIMED_INSULT, AIMED_THREAT = range(8)
_SYMBOLS = range(8)


@dataclass(frozen=True)
class Transducer:
    """For each state and symbol read: the next state, the symbol written and its weight."""

    moves: tuple[tuple[tuple[int, int, float], ...], ...]

    @classmethod
    def of(cls, states: int, rules: dict[tuple[int, int], tuple[int, int, float]]) -> Transducer:
        """Without a rule, a symbol is passed on as it is and the state stays."""
        return cls(tuple(tuple(rules.get((s, x), (s, x, 1.0)) for x in _SYMBOLS) for s in range(states)))

    def then(self, other: Transducer) -> Transducer:
        """One transducer that does what this and then ``other`` do."""
        size = len(other.moves)

        def move(state: int, symbol: int) -> tuple[int, int, float]:
            mine, written, weight = self.moves[state // size][symbol]
            theirs, out, more = other.moves[state % size][written]
            return mine * size + theirs, out, weight * more

        return Transducer(tuple(tuple(move(s, x) for x in _SYMBOLS) for s in range(len(self.moves) * size)))


#: An insult counts for more once somebody was addressed or named.
INSULTS = Transducer.of(2, {(0, TARGET): (1, TARGET, 1.0), (1, INSULT): (1, AIMED_INSULT, 1.0)})
#: A threat counts once it has a target, which may stand before or after it.
THREATS = Transducer.of(
    3,
    {
        (0, TARGET): (1, TARGET, 1.0),
        (1, THREAT): (1, AIMED_THREAT, 1.0),
        (0, THREAT): (2, THREAT, 1.0),
        (2, TARGET): (1, AIMED_THREAT, 1.0),
    },
)


def _weakened(by: int, factor: float) -> Transducer:
    """Weigh insults and threats by ``factor`` after the symbol ``by``."""
    return Transducer.of(2, {(0, by): (1, by, 1.0)} | {(1, x): (1, x, factor) for x in (INSULT, AIMED_INSULT, AIMED_THREAT)})


NEGATIONS = _weakened(NEGATION, 0.5)
REPORTS = _weakened(REPORT, 0.67)
CLAUSE = reduce(Transducer.then, (INSULTS, THREATS, NEGATIONS, REPORTS))


def clause_weight(words: Iterable[tuple[int, float]], grammar: Transducer = CLAUSE, threat: float = 0.7) -> float:
    """The weight of a clause's strongest insult or threat, given (symbol, weight as an insult) of its words."""
    state, best = 0, 0.0
    for symbol, weight in words:
        state, found, factor = grammar.moves[state][symbol]
        if found == INSULT:
            best = max(best, weight * factor)
        elif found == AIMED_INSULT:
            best = max(best, (1 - 0.8 * (1 - weight)) * factor)
        elif found == AIMED_THREAT:
            best = max(best, threat * factor)
    return best
