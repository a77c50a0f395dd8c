"""Vectorised byte-pair encoding (BPE): tokenise greedily, validate, and re-encode failed words."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from minutebook.llm.batches import lengths_to_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max
_LONG_WORD_THRESHOLD = 64


class MergeTable:
    """Ranked BPE merge rules ``(left, right, merged)`` over the token ids below ``size``.

    Words are represented as two parallel flat arrays: the tokens and each token's word index.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._size = size
        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        ranks = np.arange(len(merges))
        self._born = np.full(size, -1)
        self._born[self._merged] = ranks
        max_input_rank = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._merged] != ranks).any() or (max_input_rank >= ranks).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._pairs = pd.Index(self._left * size + self._right)
        self._build_trie(self._hold_apart(self._left, self._right, ranks))

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of the given lengths, returning the tokens and each word's start offset.

        A token sequence is the correct BPE encoding if and only if every adjacent pair in it is.
        """
        symbol_word_ids = np.repeat(np.arange(len(lengths)), lengths)
        tokens, word_ids = self.propose(symbols, lengths)
        failed = np.zeros(len(lengths), bool)
        failed[self.failing_words(tokens, word_ids)] = True

        valid = ~failed[word_ids]
        retry_short = (failed & (lengths <= _LONG_WORD_THRESHOLD))[symbol_word_ids]
        parts = [
            (tokens[valid], word_ids[valid]),
            *self._merge_short(symbols[retry_short], symbol_word_ids[retry_short]),
        ]
        offsets = lengths_to_offsets(lengths)
        for word_id in np.flatnonzero(failed & (lengths > _LONG_WORD_THRESHOLD)):
            merged = self._merge_long(symbols[offsets[word_id] : offsets[word_id + 1]])
            parts.append((merged, np.full(len(merged), word_id)))
        tokens, word_ids = map(np.concatenate, zip(*parts))
        token_counts = np.bincount(word_ids, minlength=len(lengths))
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            token_counts
        )

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise each word from left to right by greedy longest match."""
        offsets = lengths_to_offsets(lengths)
        word_ends = np.repeat(offsets[1:], lengths)
        longest_matches = symbols.copy()
        match_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            in_bounds = np.flatnonzero(starts + depth < word_ends[starts])
            starts = starts[in_bounds]
            edges = self._edges.get_indexer(
                nodes[in_bounds] * self._size + symbols[starts + depth]
            )
            active = np.flatnonzero(edges >= 0)
            starts = starts[active]
            edges = edges[active]
            depth = depth + 1
            nodes = edges + self._size
            tokens = self._edge_tokens[edges]
            terminal = np.flatnonzero(tokens >= 0)
            matched = starts[terminal]
            longest_matches[matched], match_ends[matched] = (
                tokens[terminal],
                matched + depth,
            )

        selected = np.zeros(len(symbols), bool)
        positions = offsets[:-1]
        while len(positions):
            selected[positions] = True
            positions = match_ends[positions][
                match_ends[positions] < word_ends[positions]
            ]
        return (
            longest_matches[selected],
            np.repeat(np.arange(len(lengths)), lengths)[selected],
        )

    def failing_words(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the word index of each adjacent token pair that exact BPE would not produce."""
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        valid = self._hold_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NO_MERGE_RANK)
        )
        return word_ids[pairs[~valid]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * self._size + right) & _NO_MERGE_RANK

    def _hold_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses the boundary.

        The merges that built the two tokens are undone in reverse rank order. At each step, the
        sub-tokens on either side of the boundary must not have a merge that precedes the one just
        undone.
        """
        valid, pending = np.ones(len(left), bool), np.arange(len(left))
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            valid[pending[crosses_boundary]] = False
            last_rank = np.maximum(self._born[left], self._born[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            pending, left, right, last_rank = (
                arr[active] for arr in (pending, left, right, last_rank)
            )
            undo_right = self._born[right] == last_rank
            left = np.where(undo_right, left, self._right[last_rank])
            right = np.where(undo_right, self._left[last_rank], right)
            # Rank ties go to the leftmost pair, so a boundary merge precedes the right token's.
            rank_limit = last_rank + undo_right
        return valid

    def _build_trie(self, valid_merges: np.ndarray) -> None:
        """Build a trie of the tokens reachable by merging. A base symbol's id is its node id."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._born < 0).tolist()
        }
        edges: dict[int, int] = {}
        token_by_edge: dict[int, int] = {}
        merges = zip(
            *(
                arr[valid_merges].tolist()
                for arr in (self._left, self._right, self._merged)
            )
        )
        for left, right, merged in merges:
            if left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[merged] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = self._size + edges.setdefault(
                        node * self._size + symbol, len(edges)
                    )
                token_by_edge[node - self._size] = merged
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._edge_tokens = np.full(len(edges), -1)
        self._edge_tokens[list(token_by_edge)] = list(token_by_edge.values())

    def _merge_short(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run exact BPE on all words at once, applying each word's lowest-rank merge per pass."""
        results = []
        ranks = np.full(len(tokens), _NO_MERGE_RANK)
        stale = np.arange(len(tokens))
        while len(tokens):
            ranks[stale] = _NO_MERGE_RANK
            stale = stale[(stale >= 0) & (stale < len(tokens) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            ranks[stale] = self._ranks(tokens[stale], tokens[stale + 1])

            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            best = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(tokens)), starts)
                & 0xFFFFFFFF
            )
            is_finished = ranks[best] == _NO_MERGE_RANK
            drop_mask = np.repeat(is_finished, np.diff(starts, append=len(tokens)))
            results.append((tokens[drop_mask], word_ids[drop_mask]))

            best = best[~is_finished]
            tokens[best], ranks[best], drop_mask[best + 1] = (
                self._merged[ranks[best]],
                -1,
                True,
            )
            remaining = np.flatnonzero(~drop_mask)
            tokens = tokens[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            merged_positions = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged_positions - 1, merged_positions])
        return results

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Run exact BPE on one word with a heap, since the vectorised passes would be quadratic."""
        tokens = [*symbols.tolist(), -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (right := tokens[next_pos[pos]]) >= 0:
                if (pair := tokens[pos] * self._size + right) in self._pairs:
                    heapq.heappush(
                        heap, (self._pairs.get_loc(pair), pos, tokens[pos], right)
                    )

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[next_pos[pos]] == right:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([token for token in tokens if token >= 0])
