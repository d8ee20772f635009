"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers handle reported speech, negation, insults, threats and targets. Their
composition reads a clause as a sequence of word classes and emits ATTACK for each abusive word.
Weights multiply, so "you are an idiot" scores higher than "what an idiot", which scores higher than
"you are not an idiot". The word lists are English; insults in any language can be learned from
labels.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(10)
(
    OTHER,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    INTENSIFIER,
    PAUSE,
    ATTACK,
) = SYMBOLS

# English vocabulary for each word class.
WORD_CLASSES = {
    INSULT: """asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot
        idiots imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash ugly
        useless vile worthless""",
    VIOLENCE: "beat burn choke destroy hurt kill murder punch shoot stab strangle torture",
    INTENT: "going gonna ll shall should wanna want will",
    TARGET: "he her him she them they u ya you your yourself yourselves",
    NEGATION: "cannot hardly neither never no nobody nor not",
    REPORT: "alleged called claimed claims quoted reported said says shouted told tweeted wrote",
    INTENSIFIER: "absolute complete damn fucking really so such total totally utter very",
    PAUSE: "although because but however",
}
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
}

# Number of following words that a negation or intent word applies to.
SCOPE_WORDS = 4
REPORTED = 0.25
NEGATED = 0.05
INTENSIFIED = 1.5
THREATENED = 2.0
MERE_VIOLENCE = 0.25
TARGETED, UNTARGETED = 1.0, 0.3

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer with start state 0. `arcs[state][symbol]` is an `Arc`."""

    arcs: list[list[Arc]]
    final_weights: list[float]

    @classmethod
    def of(
        cls,
        start: Hashable,
        transition: Callable[..., Arc],
        final_weight: Callable[..., float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from `transition(state, symbol)` over states reachable from `start`."""
        states, arcs = [start], []
        for state in states:
            outgoing = [transition(state, symbol) for symbol in SYMBOLS]
            states += [
                dst
                for dst in dict.fromkeys(arc[0] for arc in outgoing)
                if dst not in states
            ]
            arcs.append(
                [
                    (states.index(dst), output, weight)
                    for dst, output, weight in outgoing
                ]
            )
        return cls(arcs, [final_weight(state) for state in states])

    def then(self, second: "Transducer") -> "Transducer":
        """Return the composition that applies `second` to this transducer's output."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = second.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        def final_weight(state: tuple[int, int]) -> float:
            return self.final_weights[state[0]] * second.final_weights[state[1]]

        return Transducer.of((0, 0), transition, final_weight)

    def weigh(self, symbols: Iterable[int], word_weights: Iterable[float]) -> float:
        """Score a clause as the sum of its attack weights times the final state's weight."""
        state, total = 0, 0.0
        for symbol, word_weight in zip(symbols, word_weights):
            state, output, weight = self.arcs[state][symbol]
            if output == ATTACK:
                total += word_weight * weight
        return total * self.final_weights[state]


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into a single grammar."""
    transducers = [
        Transducer.of(False, _reported_speech_transition),
        Transducer.of(0, _negation_transition),
        Transducer.of(False, _insult_transition),
        Transducer.of(0, _threat_transition),
        Transducer.of(
            False, _target_transition, lambda seen: TARGETED if seen else UNTARGETED
        ),
    ]
    return reduce(Transducer.then, transducers)


def _reported_speech_transition(reporting: bool, symbol: int) -> Arc:
    """Down-weight insults and violence after a reporting verb, for the rest of the clause."""
    is_reported = reporting and symbol in (INSULT, VIOLENCE)
    return reporting or symbol == REPORT, symbol, REPORTED if is_reported else 1.0


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Down-weight abuse within a negation's scope. A pause or second negation ends the scope."""
    if symbol == PAUSE:
        return 0, symbol, 1.0
    if symbol == NEGATION:
        return 0 if reach else SCOPE_WORDS, symbol, 1.0
    return (
        max(reach - 1, 0),
        symbol,
        NEGATED if reach and symbol in (INSULT, VIOLENCE) else 1.0,
    )


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    """Emit ATTACK for an insult, with a higher weight directly after an intensifier."""
    if symbol == INSULT:
        return False, ATTACK, INTENSIFIED if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Emit ATTACK for violence, weighted high within an intent word's scope and low otherwise."""
    if symbol == VIOLENCE:
        return 0, ATTACK, THREATENED if reach else MERE_VIOLENCE
    return SCOPE_WORDS if symbol == INTENT else max(reach - 1, 0), symbol, 1.0


def _target_transition(seen: bool, symbol: int) -> Arc:
    """Track whether the clause mentions a target, either before or after its attacks."""
    return seen or symbol == TARGET, symbol, 1.0
