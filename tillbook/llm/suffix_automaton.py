"""Byte-level suffix automata and batched greedy parsing of texts against an automaton."""

from typing import NamedTuple

import numpy as np

PADDING = 0


class Transitions(NamedTuple):
    """The transitions of an automaton whose paths from state 0 represent a text's substrings."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def build_automaton(text: bytes) -> Transitions:
    """Build the suffix automaton of ``text`` (Blumer et al., 1985): under 2n states and 3n edges."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths = [-1], [0]

    def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    last = 0
    for symbol in text:
        state, last = last, add_state(lengths[last] + 1, 0, {})
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                lengths[state] + 1, suffix_links[target], dict(transitions[target])
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return Transitions(*np.array(edges, np.int32).reshape(-1, 3).T)


def count_phrases(edges: Transitions, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each column, read top to bottom.

    A byte missing from the automaton's text counts as its own phrase. ``PADDING`` fills short
    columns and must not occur in any text. All columns advance together, with one table lookup per
    byte.
    """
    alphabet = np.unique(edges.symbols)
    unknown_column = len(alphabet)
    padding_column = len(alphabet) + 1
    width = len(alphabet) + 2
    byte_to_column = np.full(256, unknown_column, np.int32)
    byte_to_column[alphabet] = np.arange(len(alphabet))
    byte_to_column[PADDING] = padding_column

    # Each cell stores twice the flat offset of the next state's row, plus 1 if a new phrase begins.
    columns = byte_to_column[edges.symbols]
    cells = 2 * width * edges.targets
    restart_row = np.ones(width, np.int32)
    restart_row[columns[edges.sources == 0]] += cells[edges.sources == 0]
    restart_row[padding_column] = 0
    transition_table = np.tile(restart_row, (edges.targets.max(initial=0) + 1, 1))
    transition_table[edges.sources, columns] = cells
    transition_table[0] = restart_row

    current_cells = np.zeros(byte_matrix.shape[1], np.int32)
    phrase_counts = np.zeros_like(current_cells)
    for symbols in byte_matrix:
        current_cells = transition_table.take(
            (current_cells >> 1) + byte_to_column.take(symbols)
        )
        phrase_counts += current_cells & 1
    return phrase_counts
