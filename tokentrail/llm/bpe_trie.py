"""Batch BPE encoding of words in a single depth-first traversal of their trie.

Dropping the last token of a word's encoding leaves the encoding of the remaining prefix. Storing
the last token of each prefix is therefore enough to recover all encodings, and words with a
common prefix share those entries. Of the tokens that a prefix ends with, its last token is the
only one that BPE would not merge with the preceding token (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

_MAX_CACHED_STEPS = 1_000_000
_NO_TOKEN = -1

# A token id, its length, and a cache of whether it can follow each preceding token seen so far.
_Ending = tuple[int, int, dict[int, bool]]

# The automaton state for a prefix: its longest suffix that starts some token, the transitions by
# next symbol, and the tokens that it ends with, longest first.
_State = tuple[str, dict, tuple[_Ending, ...]]

# A node maps a symbol to a child node, or directly to the word if the branch holds only one.
# The empty symbol marks the end of a word.
Trie = dict[str, "Trie | str"]


def build_trie(distinct_words: Iterable[str]) -> Trie:
    """Build a trie with nodes only for prefixes shared by multiple words."""
    root: Trie = {}
    for word in distinct_words:
        node, depth = root, 0
        while (
            child := node.setdefault(symbol := word[depth : depth + 1], word)
        ) is not word:
            depth += 1
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
    return root


class TrieEncoder:
    """A BPE encoder for a vocabulary where every token is a symbol or the result of one merge."""

    def __init__(self, ids: Mapping[str, int], merges: Sequence[Sequence[str]]) -> None:
        self._ids = ids
        self._prefixes = {token[:end] for token in ids for end in range(len(token) + 1)}
        self._merge_ranks = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._origins = {token: (-1, token, token) for token in ids.values()} | {
            ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(merges)
        }
        self._states: dict[str, _State] = {}
        self._endings: dict[str, _Ending] = {}
        self._remembered = 0

    def encode(self, distinct_words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Return a mapping from each word to its token ids."""
        if self._remembered > _MAX_CACHED_STEPS:
            self._states, self._endings, self._remembered = {}, {}, 0
        encodings = {}
        # The last token of each prefix on the current path.
        path: list[_Ending] = [(_NO_TOKEN, 0, {})]
        stack = [(0, self._state(""), iter(build_trie(distinct_words).items()))]
        while stack:
            node_depth, node_state, edges = stack[-1]
            for edge_label, child in edges:
                depth = node_depth
                state = node_state
                is_leaf = isinstance(child, str)
                del path[depth + 1 :]
                for symbol in child[depth:] if is_leaf else edge_label:
                    depth += 1
                    state = state[1].get(symbol) or self._advance(state, symbol)
                    for ending in state[2]:
                        token, length, can_follow = ending
                        prev_token = path[depth - length][0]
                        if prev_token not in can_follow:
                            can_follow[prev_token] = self._stay_apart(prev_token, token)
                            self._remembered += 1
                        if can_follow[prev_token]:
                            break
                    path.append(ending)
                if not is_leaf:
                    stack.append((depth, state, iter(child.items())))
                    break
                tokens = []
                while depth:
                    token, length, _ = path[depth]
                    tokens.append(token)
                    depth -= length
                encodings[child] = tuple(tokens[::-1])
            else:
                stack.pop()
        return encodings

    def _advance(self, state: _State, symbol: str) -> _State:
        suffix, transitions, _ = state
        suffix += symbol
        while suffix not in self._prefixes:
            suffix = suffix[1:]
        self._remembered += 1
        return transitions.setdefault(symbol, self._state(suffix))

    def _state(self, suffix: str) -> _State:
        if suffix not in self._states:
            endings = tuple(
                self._endings.setdefault(
                    token, (self._ids[token], len(token), {_NO_TOKEN: True})
                )
                for start in range(len(suffix))
                if (token := suffix[start:]) in self._ids
            )
            self._states[suffix] = (suffix, {}, endings)
        return self._states[suffix]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two tokens' concatenated text as exactly these tokens.

        Their merges are undone in reverse rank order. At no step may the two pieces at the
        boundary have a merge of their own that would have been applied earlier.
        """
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie here.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
