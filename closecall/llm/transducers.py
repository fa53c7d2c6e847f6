"""Construction and composition of deterministic weighted transducers that emit one symbol per input symbol."""

from collections.abc import Callable, Iterable

# Transition table: [state][input symbol] -> (next state, output symbol, weight). The start state is 0.
Transducer = list[dict[str, tuple[int, str, float]]]


def build_transducer[S](
    start: S, step: Callable[[S, str], tuple[S, str, float]], alphabet: Iterable[str]
) -> Transducer:
    """Build the transition table for all states reachable from ``start`` via ``step``."""
    alphabet = tuple(alphabet)
    states = [start]
    state_ids = {start: 0}
    table = []
    for state in states:
        arcs = {}
        for symbol in alphabet:
            next_state, output_symbol, weight = step(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[symbol] = (state_ids[next_state], output_symbol, weight)
        table.append(arcs)
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that applies ``second`` to the output of ``first``, multiplying their weights."""

    def step(
        states: tuple[int, int], symbol: str
    ) -> tuple[tuple[int, int], str, float]:
        first_state, intermediate_symbol, first_weight = first[states[0]][symbol]
        second_state, output_symbol, second_weight = second[states[1]][
            intermediate_symbol
        ]
        return (first_state, second_state), output_symbol, first_weight * second_weight

    return build_transducer((0, 0), step, first[0])
