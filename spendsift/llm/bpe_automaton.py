"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state with a self-loop
for every byte, then applies each merge ``(left, right)`` in order:

- for every path ``left, right``, add an arc labelled with the merged token;
- redirect ``left`` to a copy of its target state without the arc ``right``, since that pair is now always merged.

Every word then corresponds to exactly one path, whose labels are its tokens.

A dense transition table would be quadratic in the vocabulary size. Two properties keep it compact: all arcs with
the same label share a target state, and labels can be numbered so that each merge removes one contiguous range
(``right`` and all tokens that later merges extend it to). A state is stored as the sorted bounds of its excluded
ranges.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

_BYTES = [bytes([byte]) for byte in range(256)]
_NO_LABEL = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables for the BPE automaton. The lists are indexed by label."""

    targets: list[array]
    token_ids: list[int]
    lengths: list[int]
    shorter: list[int]
    longest: dict[bytes, int]

    @classmethod
    def compile(
        cls, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> TokenAutomaton:
        """Build the automaton by applying ``merges`` in order.

        Each merge must combine single bytes or earlier merge results, and must produce a unique token.
        """
        labels, removed_ranges = _assign_labels(merges)
        states = dict.fromkeys(_BYTES, array("H" if len(labels) < 2**16 else "I"))
        for (left, right), removed_range in zip(merges, removed_ranges):
            if (
                left in states
                and right in states
                and _has_arc(states[left], labels[right])
            ):
                states[left + right] = states[right]
                states[left] = _remove_label_range(states[left], *removed_range)

        # Map every token prefix to the label of the longest token it starts with.
        longest_match: dict[bytes, int] = {}
        for prefix in sorted(
            {token[:end] for token in states for end in range(1, len(token) + 1)},
            key=len,
        ):
            longest_match[prefix] = (
                labels[prefix] if prefix in states else longest_match[prefix[:-1]]
            )
        tokens = sorted(labels, key=labels.get)
        return cls(
            targets=[states.get(token) for token in tokens],
            token_ids=[vocabulary[token] for token in tokens],
            lengths=[len(token) for token in tokens],
            shorter=[longest_match.get(token[:-1], _NO_LABEL) for token in tokens],
            longest=longest_match,
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Uses greedy longest match, backtracking to the next shorter token at a dead end. Only one path leads to
        each position, so no position is reached twice and the search runs in linear time.
        """
        targets = self.targets
        lengths = self.lengths
        shorter_match = self.shorter
        longest_match = self.longest
        path, position, word_length = [], 0, len(word)
        while position < word_length:
            end = position + 1
            while end < word_length and word[position : end + 1] in longest_match:
                end += 1
            label = longest_match[word[position:end]]
            while label == _NO_LABEL or (
                path and not _has_arc(targets[path[-1]], label)
            ):
                if label == _NO_LABEL:
                    label = path.pop()
                    position -= lengths[label]
                label = shorter_match[label]
            path.append(label)
            position += lengths[label]
        return [self.token_ids[label] for label in path]


def _has_arc(state: array, label: int) -> bool:
    return bisect_right(state, label) % 2 == 0


def _remove_label_range(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` that also excludes the labels in ``[start, end)``."""
    start_idx = bisect_left(state, start)
    end_idx = bisect_right(state, end)
    new_bounds = [
        label for label, idx in ((start, start_idx), (end, end_idx)) if idx % 2 == 0
    ]
    return state[:start_idx] + array(state.typecode, new_bounds) + state[end_idx:]


def _assign_labels(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[dict[bytes, int], list[tuple[int, int]]]:
    """Return the label of each token and the label range that each merge removes.

    Labels are assigned in preorder. A token's children are the tokens that use it as their left part, latest
    merge first.
    """
    subtree_sizes = dict.fromkeys(_BYTES, 1)
    for left, right in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or left + right in subtree_sizes
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before its parts or repeats a token."
            )
        subtree_sizes[left + right] = 1

    offsets, widths = [], []
    for left, right in reversed(merges):
        offsets.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[left + right]
        widths.append(subtree_sizes[right])

    labels, next_label = {}, 0
    for byte in _BYTES:
        labels[byte], next_label = next_label, next_label + subtree_sizes[byte]
    for (left, right), offset in zip(merges, reversed(offsets)):
        labels[left + right] = labels[left] + offset
    return labels, [
        (labels[right], labels[right] + width)
        for (_, right), width in zip(merges, reversed(widths))
    ]
