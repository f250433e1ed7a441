"""Streaming subword tokenization using Viterbi search over a sliding window.

Each character boundary stores a backpointer to the last piece of the best path ending there. Only
boundaries less than the maximum piece length back can still be extended. Once all of these survivor
paths converge on one boundary, later input cannot change the pieces before it, so they are emitted
and dropped from the window.

The search supports both unigram and byte-pair encoding (BPE) models. A unigram model sums the log
probabilities of its pieces. BPE has no such scores, but its encoding is the unique path on which
every adjacent pair of pieces is unchanged when re-encoded in isolation (Berglund and van der Merwe
2023). Scoring those transitions 0 and all others -inf gives exactly the same ids as BPE merging.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

from foldwise.llm.batches import BoundedCache

UNKNOWN_PENALTY = 10.0


class StreamingViterbi:
    """A streaming tokenizer for unigram and BPE vocabularies.

    ``scores`` are log probabilities or, if ``by_merges`` is set, merge priorities (highest first).
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._unfinished = {""} | {
            piece[:n] for piece in scores for n in range(len(piece))
        }
        self._edges = BoundedCache(self._edges_at_end)
        self._gains = BoundedCache(
            self._merge_gain if by_merges else self._unigram_gain
        )

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the best path's pieces as they are finalized. An unknown character is its own piece.

        Convergence is checked whenever the window exceeds the longest piece. If the paths have not
        converged, as in a long run of one letter, the window doubles to keep the runtime linear.
        """
        edges = self._edges
        transition_scores = self._gains
        backpointers = [""]
        path_scores = [0.0]
        suffix = ""
        window_limit = self.longest
        for character in characters:
            suffix, incoming_edges, survivor_offsets = edges[suffix + character]
            best_score = -math.inf
            for piece, start in incoming_edges:
                score = (
                    path_scores[start] + transition_scores[backpointers[start], piece]
                )
                if score > best_score:
                    best_score, best_piece = score, piece
                    if (
                        score == 0
                    ):  # Transition scores are never positive, so 0 is optimal.
                        break
            backpointers.append(best_piece)
            path_scores.append(best_score)
            if len(backpointers) > window_limit:
                boundary = _find_convergence_point(backpointers, survivor_offsets)
                yield from _backtrack(backpointers, boundary)
                del backpointers[:boundary], path_scores[: -self.longest]
                window_limit = max(self.longest, 2 * len(backpointers))
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _edges_at_end(self, text: str) -> tuple[str, list[tuple[str, int]], list[int]]:
        """Return the longest suffix that a later piece may include, the pieces ending here (longest
        first, with their start offsets), and each survivor's distance from the end of ``text``.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        incoming_edges = [
            (s, -len(s)) for s in suffixes if s in self.scores or len(s) == 1
        ]
        partial_matches = [s for s in suffixes if s in self._unfinished]
        return partial_matches[0], incoming_edges, [len(s) for s in partial_matches]

    def _unigram_gain(self, transition: tuple[str, str]) -> float:
        return self.scores.get(transition[1], self._unknown)

    def _merge_gain(self, transition: tuple[str, str]) -> float:
        """Return 0 if BPE merging (by priority, leftmost first) reproduces both pieces, else -inf."""
        symbols = list("".join(transition))
        while len(symbols) > 1:
            priorities = [
                self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            i = priorities.index(max_priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return 0.0 if symbols == [piece for piece in transition if piece] else -math.inf


def _find_convergence_point(
    backpointers: list[str], survivor_offsets: list[int]
) -> int:
    """Return the last boundary in the window that is shared by all survivor paths."""
    positions = {len(backpointers) - 1 - offset for offset in survivor_offsets}
    while len(positions) > 1:
        rightmost = max(positions)
        positions.remove(rightmost)
        positions.add(rightmost - len(backpointers[rightmost]))
    return positions.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]
