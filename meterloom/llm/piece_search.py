"""Optimal subword segmentation using a single Viterbi pass over an Aho-Corasick automaton."""

import math
from array import array
from collections import deque
from itertools import pairwise
from operator import invert

# SentencePiece subtracts this from the minimum score for out-of-vocabulary characters.
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_PAIRS = 300_000

# Field indices of a lattice node (one plain tuple per character), and the initial node.
_STATE, _TOTAL, _LAST_BEST, _LAST_MERGED = range(4)
_START_NODE = (0, 0.0, "", "")


class AhoCorasickAutomaton:
    """A trie of pieces with failure and output links. State 0 is the root.

    ``pieces[state]`` is the piece that ends in a state, if any. ``outputs[state]`` is the state of
    the next shorter piece that ends at the same character.
    """

    def __init__(self, vocabulary: list[str]):
        self.moves: list[dict[str, int]] = [{}]
        self.pieces = [""]
        for piece in vocabulary:
            state = 0
            for char in piece:
                if char not in self.moves[state]:
                    self.moves[state][char] = len(self.moves)
                    self.moves.append({})
                    self.pieces.append("")
                state = self.moves[state][char]
            self.pieces[state] = piece

        self.failures = [0] * len(self.moves)
        self.outputs = [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.moves[parent].items():
                failure = self.failures[state] = self.step(self.failures[parent], char)
                self.outputs[state] = (
                    failure if self.pieces[failure] else self.outputs[failure]
                )
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.moves[state]:
            state = self.failures[state]
        return self.moves[state].get(char, 0)


class ViterbiSegmenter:
    """Finds the highest-scoring segmentation, breaking ties in favour of the longer last piece.

    BPE scores are merge priorities, so maximising their sum does not reproduce BPE output. With
    ``follows_merges``, the same pass also tracks the model's path, where two pieces can be adjacent
    only if BPE merging preserves the boundary between them. Exactly one path to each character
    satisfies this constraint. Without ``follows_merges``, the model's path is the best path.
    """

    def __init__(
        self,
        ids: dict[str, int],
        scores: list[float],
        byte_ids: dict[int, int],
        unknown_id: int,
        follows_merges: bool,
    ):
        self._ids = ids
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._scores = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        self.unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._follows_merges = follows_merges
        self._stay_apart: dict[tuple[str, str], bool] = {}
        automaton = self._automaton = AhoCorasickAutomaton(list(ids))
        # Precompute (piece, length, score, output link) for each state.
        self._matches = [
            (piece, len(piece), self._scores.get(piece), output_link)
            for piece, output_link in zip(automaton.pieces, automaton.outputs)
        ]

    def encode_each(self, words: list[str]) -> list[bytes]:
        """Encode each word as int32 bytes: the model's ids, then the bitwise-inverted best-path ids.

        Words are processed in sorted order to reuse the lattice for common prefixes.
        """
        encoded = {}
        prev_word = ""
        lattice = [_START_NODE]
        for word in sorted(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            model_path, best_path = self._extend(lattice, word[prefix_length:])
            ids = self._ids_of(model_path)
            best_ids = ids if model_path == best_path else self._ids_of(best_path)
            encoded[word], prev_word = (
                array("i", [*ids, *map(invert, best_ids)]).tobytes(),
                word,
            )
        return list(map(encoded.get, words))

    def divide(self, word: str) -> tuple[list[str], list[str]]:
        """Return the model's path and the best path. Each unknown character is a separate piece."""
        return self._extend([_START_NODE], word)

    def _extend(self, lattice: list[tuple], suffix: str) -> tuple[list[str], list[str]]:
        """Extend the lattice with ``suffix``, then backtrack the model's path and the best path."""
        transitions = self._automaton.moves
        step = self._automaton.step
        matches = self._matches
        ignore_merges = not self._follows_merges
        get_cached_boundary = self._stay_apart.get
        state = lattice[-1][_STATE]
        for char in suffix:
            state = match = transitions[state].get(char) or step(state, char)
            best_score = -math.inf
            best_piece = ""
            merged_piece = ""
            length = 0
            while match:
                piece, length, score, match = matches[match]
                if not length:
                    continue
                prev_node = lattice[-length]
                if (total := prev_node[_TOTAL] + score) > best_score:
                    best_score, best_piece = total, piece
                if not (merged_piece or ignore_merges):
                    is_boundary = get_cached_boundary(
                        pair := (prev_node[_LAST_MERGED], piece)
                    )
                    if is_boundary or is_boundary is None and self._may_follow(pair):
                        merged_piece = piece
            if (
                length != 1
                and (total := lattice[-1][_TOTAL] + self.unknown_score) > best_score
            ):
                best_score, best_piece = total, char
            lattice.append((state, best_score, best_piece, merged_piece or char))
        best_path = _backtrack(lattice, _LAST_BEST)
        return (
            best_path if ignore_merges else _backtrack(lattice, _LAST_MERGED)
        ), best_path

    def _ids_of(self, path: list[str]) -> list[int]:
        if None not in (ids := list(map(self._ids.get, path))):
            return ids
        ids = []
        for piece in path:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif not ids or ids[-1] != self._unknown_id:
                ids.append(self._unknown_id)
        return ids

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merging preserves the boundary between two pieces, and cache the result."""
        if len(self._stay_apart) > _MAX_CACHED_PAIRS:
            self._stay_apart.clear()
        is_boundary = self._stay_apart[pair] = (
            self._last_merged("".join(pair)) == pair[1]
        )
        return is_boundary

    def _last_merged(self, text: str) -> str:
        """Apply BPE merges to text spanning at most two pieces, and return the last piece."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols[-1]


def _backtrack(lattice: list[tuple], field: int) -> list[str]:
    """Reconstruct a path, using the piece stored in each node's ``field`` as a backpointer."""
    path, end = [], len(lattice) - 1
    while end:
        path.append(piece := lattice[end][field])
        end -= len(piece)
    return path[::-1]
