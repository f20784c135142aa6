"""Probabilistic automata learned from strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples form a prefix tree with counts. Starting
at the root, each candidate (blue) state is merged into an accepted (red) state unless a Hoeffding
test distinguishes their suffix distributions. A fixed prefix remains a chain of states, while a
random segment collapses into a loop.
"""

import math
from collections import Counter
from collections.abc import Iterable

_END = ""
# Approximate alphabet size, used to estimate the probability of a symbol unseen in a state.
_ALPHABET_SIZE = 64


class _State:
    def __init__(self) -> None:
        self.visits = 0
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


class Automaton:
    """A probability distribution over strings, independent of the order of the training examples."""

    def __init__(self, examples: Iterable[str], significance: float = 0.05):
        """Fit on one or more examples. A lower ``significance`` merges more states."""
        states = _merge_states(
            _build_prefix_tree(examples), math.sqrt(math.log(2 / significance) / 2)
        )
        state_ids = {state: index for index, state in enumerate(states)}
        self._moves: list[dict[str, tuple[float, int]]] = []
        self._surprise: list[float] = []
        for state in states:
            # Witten-Bell smoothing: more distinct observed symbols make an unseen one more likely.
            total = state.visits + len(state.counts)
            self._surprise.append(math.log2(len(state.counts) / total / _ALPHABET_SIZE))
            self._moves.append(
                {
                    symbol: (
                        math.log2(count / total),
                        state_ids[state.next.get(symbol, state)],
                    )
                    for symbol, count in state.counts.items()
                }
            )

    def __len__(self) -> int:
        """Return the number of states."""
        return len(self._moves)

    def log2_probability(self, text: str) -> float:
        total, state = 0.0, 0
        for symbol in (*text, _END):
            log_prob, state = self._moves[state].get(symbol) or (
                self._surprise[state],
                state,
            )
            total += log_prob
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, _END):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != _END:
                state = state.next.get(symbol) or state.next.setdefault(
                    symbol, _State()
                )
    return root


def _merge_states(root: _State, tolerance: float) -> list[_State]:
    """Merge the most visited frontier state or promote it to red, until the frontier is empty."""
    red_states = {root: None}
    while frontier := [
        (parent, symbol)
        for parent in red_states
        for symbol, child in parent.next.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].next[edge[1]].visits)
        blue_state = parent.next[symbol]
        # A low-count state is compatible with any state, so try the likeliest first: its parent.
        targets = [parent, *sorted(red_states, key=lambda state: -state.visits)]
        if target := next(
            (
                state
                for state in targets
                if _are_compatible(state, blue_state, tolerance)
            ),
            None,
        ):
            parent.next[symbol] = target
            _fold_subtree(target, blue_state)
        else:
            red_states[blue_state] = None
    return list(red_states)


def _are_compatible(red_state: _State, blue_state: _State, tolerance: float) -> bool:
    pairs = [(red_state, blue_state)]
    while pairs:
        left, right = pairs.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        # Individual random symbols are too rare to differ much, so also compare character classes.
        frequency_diffs: Counter[str | tuple] = Counter()
        for state, sign in ((left, 1), (right, -1)):
            for symbol, count in state.counts.items():
                for event in (
                    symbol,
                    (symbol.isdigit(), symbol.islower(), symbol.isupper()),
                ):
                    frequency_diffs[event] += sign * count / state.visits
        if any(abs(diff) > bound for diff in frequency_diffs.values()):
            return False
        pairs += [
            (left.next[s], child) for s, child in right.next.items() if s in left.next
        ]
    return True


def _fold_subtree(target: _State, subtree: _State) -> None:
    pairs = [(target, subtree)]
    while pairs:
        target, subtree = pairs.pop()
        target.visits += subtree.visits
        target.counts.update(subtree.counts)
        for symbol, child in subtree.next.items():
            if (target_child := target.next.setdefault(symbol, child)) is not child:
                pairs.append((target_child, child))
