"""Backtracking byte-pair encoding (BPE) that avoids replaying the merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own concatenation. The encoder finds the longest token at each position with an Aho-Corasick
automaton, checks that it is compatible with the previous token, and backtracks if it is not. It
never backtracks from the same position twice, so the running time is linear in the text length.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pandas as pd

from moodtape.errors import UnusableInputError

# Size of the token-pair compatibility cache. A prime distributes pairs evenly across the slots.
_PAIR_CACHE_SLOTS = 1_299_709
# Pieces are encoded in a vectorized batch, one array operation per step. This is only efficient
# while many are active, so the few longest are encoded individually unless they are also short.
_LONE_PIECES, _SHORT_SYMBOLS = 32, 64
_NO_TOKEN = -1


class BacktrackingEncoder:
    """BPE encoder for pieces of text, built from a token-to-ID mapping and ordered merges.

    Tokens are strings whose code points are the symbols. Every symbol must itself be a token.
    """

    def __init__(
        self, ids: Mapping[str, int], merges: Iterable[tuple[str, str]]
    ) -> None:
        self._n_ids = n_ids = max(ids.values()) + 1
        # The (rank, left ID, right ID) of the merge that produces each token.
        self._origins = [(_NO_TOKEN, _NO_TOKEN, _NO_TOKEN)] * n_ids
        self._merge_ranks: dict[int, int] = {}
        reachable = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        merge_inputs: set[str] = set()
        for rank, (left, right) in enumerate(merges):
            if left + right in merge_inputs:
                raise UnusableInputError(
                    "Every token must be made before it is merged further."
                )
            merge_inputs |= {left, right}
            pair_key = ids[left] * n_ids + ids[right]
            # A merge is unreachable if an earlier one always crosses the left/right boundary.
            if left in reachable and right in reachable and self._stay_apart(pair_key):
                reachable[left + right] = ids[left + right]
                self._origins[ids[left + right]] = rank, ids[left], ids[right]
                self._merge_ranks[pair_key] = rank

        self._compatible = TokenPairCache(self._stay_apart)
        self._matcher = LongestMatcher(reachable)
        self._sizes, self._next_shorter = np.zeros((2, n_ids), np.int64)
        token_ids = list(reachable.values())
        self._sizes[token_ids] = [len(token) for token in reachable]
        self._next_shorter[token_ids] = [
            _longest_prefix(token[:-1], reachable) for token in reachable
        ]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each piece ``symbols[offsets[i]:offsets[i + 1]]``.

        Return a flat array of token IDs and the offsets that delimit the pieces within it.
        """
        starts, ends = offsets[:-1], offsets[1:]
        token_by_end = np.full(len(symbols) + 1, _NO_TOKEN)
        max_batched_length = np.sort(ends - starts)[:-_LONE_PIECES].max(
            initial=_SHORT_SYMBOLS
        )
        is_long = ends - starts > max_batched_length
        is_short = ~is_long & (ends > starts)
        self._encode_together(symbols, starts[is_short], ends[is_short], token_by_end)
        for start, end in zip(starts[is_long], ends[is_long]):
            tokens = self._encode_alone(symbols[start:end].tolist())
            token_by_end[start + self._sizes[tokens].cumsum()] = tokens
        token_ends = np.flatnonzero(token_by_end != _NO_TOKEN)
        return token_by_end[token_ends], np.searchsorted(
            token_ends, offsets, side="right"
        )

    def _encode_alone(self, symbols: Sequence[int]) -> list[int]:
        longest_match = self._matcher.in_one(symbols)
        tokens = []
        dead_ends = set()
        pos, token = 0, longest_match[0]
        while True:
            token_end = pos + self._sizes.item(token)
            is_valid = not tokens or self._compatible.of_one(
                tokens[-1] * self._n_ids + token
            )
            if is_valid and token_end not in dead_ends:
                tokens.append(token)
                if token_end == len(symbols):
                    return tokens
                pos, token = token_end, longest_match[token_end]
            elif (token := self._next_shorter.item(token)) == _NO_TOKEN:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= self._sizes.item(token)

    def _encode_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        token_by_end: np.ndarray,
    ) -> None:
        """Run a vectorized ``_encode_alone``, storing the token stacks in ``token_by_end``."""
        longest_match = self._matcher.in_many(symbols, starts, ends)
        is_dead_end, is_boundary = np.zeros((2, len(token_by_end)), bool)
        is_boundary[starts] = is_boundary[ends] = True
        pos, token = starts, longest_match[starts]
        while len(pos):
            token_end = pos + self._sizes[token]
            is_valid = ~is_dead_end[token_end]
            interior = np.flatnonzero(is_valid & ~is_boundary[pos])
            pair_keys = token_by_end[pos[interior]] * self._n_ids + token[interior]
            is_valid[interior] = self._compatible.of_many(pair_keys)

            accepted = np.flatnonzero(is_valid)
            rejected = np.flatnonzero(~is_valid)
            token_by_end[token_end[accepted]] = token[accepted]
            next_pos = token_end[is_valid & ~is_boundary[token_end]]
            retry_pos = pos[rejected]
            retry_token = self._next_shorter[token[rejected]]
            exhausted = np.flatnonzero(retry_token == _NO_TOKEN)
            dead_ends = retry_pos[exhausted]
            retry_token[exhausted] = token_by_end[dead_ends]
            retry_pos[exhausted] -= self._sizes[retry_token[exhausted]]
            is_dead_end[dead_ends], token_by_end[dead_ends] = True, _NO_TOKEN
            pos = np.append(next_pos, retry_pos)
            token = np.append(longest_match[next_pos], retry_token)

    def _stay_apart(self, pair_key: int) -> bool:
        """Check that no merge crosses the boundary between two tokens while they are being built.

        Undo their merges in reverse rank order. At each step, the two subtokens at the boundary
        must not have a merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        (left, right), next_rank = divmod(pair_key, self._n_ids), self._n_ids
        while self._merge_ranks.get(left * self._n_ids + right, next_rank) >= next_rank:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, next_rank = left_suffix, left_rank
            elif right_rank != _NO_TOKEN:
                right, next_rank = right_prefix, right_rank + 1
            else:
                return True
        return False


class TokenPairCache:
    """Fixed-size, direct-mapped cache of predicate results for token pairs, populated lazily.

    Each slot stores ``2 * pair_key + result``. A collision evicts the existing entry, which is
    recomputed on its next lookup.
    """

    def __init__(
        self, predicate: Callable[[int], bool], n_slots: int = _PAIR_CACHE_SLOTS
    ) -> None:
        self._decide = predicate
        self._slots = np.full(n_slots, _NO_TOKEN, np.int64)

    def of_one(self, pair_key: int) -> bool:
        """Return the predicate result for one pair, computing it on a cache miss."""
        slot = pair_key % len(self._slots)
        if (entry := self._slots.item(slot)) >> 1 != pair_key:
            self._slots[slot] = entry = 2 * pair_key + self._decide(pair_key)
        return bool(entry & 1)

    def of_many(self, pair_keys: np.ndarray) -> np.ndarray:
        """Return the predicate result for each pair, computing any that are not cached."""
        slots = pair_keys % len(self._slots)
        entries = self._slots[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            results = np.fromiter(map(self._decide, unique_keys.tolist()), bool)
            self._slots[slots[misses]] = entries[misses] = (2 * unique_keys + results)[
                inverse
            ]
        return (entries & 1).astype(bool)


class LongestMatcher:
    """Aho-Corasick automaton that finds the longest token starting at each position.

    It scans right to left, so its states are token suffixes. State 0 is the empty suffix.
    """

    def __init__(self, ids: Mapping[str, int]) -> None:
        suffixes = sorted(
            {token[i:] for token in ids for i in range(len(token) + 1)}, key=len
        )
        states = {suffix: state_id for state_id, suffix in enumerate(suffixes)}
        self._n_states = len(states)
        transitions = [
            ord(suffix[0]) * len(states) + states[suffix[1:]] for suffix in suffixes[1:]
        ]
        # The position of a (symbol, state) transition in this hash index is its target state.
        self._steps = pd.Index([_NO_TOKEN, *transitions])
        self._fallback = np.array(
            [_longest_prefix(suffix[:-1], states) for suffix in suffixes]
        )
        self._token = np.array([_longest_prefix(suffix, ids) for suffix in suffixes])

    def in_one(self, symbols: Sequence[int]) -> list[int]:
        """Return the ID of the longest token starting at each position of a single piece."""
        state, states = 0, []
        for symbol in reversed(symbols):
            while (transition := symbol * self._n_states + state) not in self._steps:
                state = self._fallback.item(state)
            states.append(state := self._steps.get_loc(transition))
        return self._token[states[::-1]].tolist()

    def in_many(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized ``in_one`` on the non-empty pieces between ``starts`` and ``ends``."""
        states = np.zeros(len(symbols), np.int64)
        pos = ends - 1
        state = np.zeros(len(ends), np.int64)
        while len(pos):
            next_state = self._steps.get_indexer(symbols[pos] * self._n_states + state)
            states[pos] = next_state
            state = np.where(next_state == _NO_TOKEN, self._fallback[state], next_state)
            pos = pos - (next_state != _NO_TOKEN)
            active = np.flatnonzero(pos >= starts)
            pos = pos[active]
            state = state[active]
            starts = starts[active]
        return self._token[states]


def _longest_prefix(text: str, ids: Mapping[str, int]) -> int:
    while text and text not in ids:
        text = text[:-1]
    return ids.get(text, _NO_TOKEN)
