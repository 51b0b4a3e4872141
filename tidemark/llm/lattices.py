"""The n best ways to cut each of many short words into pieces, found for all words together.

Characters and the nodes between them are numbered by their place in the word first, then by
word.  A trie of the pieces gives all matches, from all characters at once.  The
forward Viterbi pass takes one place of all words at a time.  The backward A* search
takes the best open way of every word at a time; its estimates are the forward scores, so
each way that it takes is a word's next best segmentation.
"""

from __future__ import annotations

from itertools import islice, pairwise

import numpy as np

#: Longest word in characters; each place costs a step for all words.
LONGEST = 64
#: More than any character's code.
CODES = 0x110000


class Trie:
    """Pieces with their ids and scores; ``byte_ids`` spell characters that are no piece, each byte at ``byte_score``."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], byte_score: float):
        states = {"": 0}
        for piece in pieces:
            for k in range(1, len(piece) + 1):
                states.setdefault(piece[:k], len(states))
        steps = sorted((states[start[:-1]] * CODES + ord(start[-1]), state) for start, state in states.items() if start)
        self.steps, self.states = np.array([*steps, (1 << 62, 0)], dtype=np.int64).T.copy()
        # The step from the root, which every character of a text takes, is looked up.
        self.letters = np.zeros(CODES, dtype=np.int32)
        roots = self.steps < CODES
        self.letters[self.steps[roots]] = self.states[roots]
        self.ids, self.scores = np.full(len(states), -1), np.zeros(len(states))
        for piece, (i, score) in pieces.items():
            self.ids[states[piece]], self.scores[states[piece]] = i, score
        self.byte_ids, self.byte_score = np.array(byte_ids), byte_score

    def matches(self, codes: np.ndarray, begin: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """First node, last character, id and score of all matches, in order of their last character.

        For each character ``begin`` is the node before it, and ``after`` the next character
        of its word, or -1.  Characters that are no piece stand as -2 less their code.
        """
        found, state = [], self.letters[codes].astype(np.int64)
        at, start, known = np.arange(len(codes)), begin, state > 0
        while len(at):
            if found:
                key = state * CODES + codes[at]
                step = np.searchsorted(self.steps, key)
                known = self.steps[step] == key
                state = np.where(known, self.states[step], 0)
            ids, scores = self.ids[state], self.scores[state]
            if not found:
                strange = ids < 0
                ids = np.where(strange, -2 - codes, ids)
                scores = np.where(strange, self.byte_score * byte_count(codes), scores)
            whole = np.flatnonzero(ids != -1)
            found.append((start[whole], at[whole], ids[whole], scores[whole]))
            at = after[at]
            more = np.flatnonzero(known & (at >= 0))
            at, start, state = at[more], start[more], state[more]
        # Of pieces with the same end the longest comes first.
        start, end, ids, scores = (np.concatenate(column) for column in zip(*reversed(found), strict=True))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], ids[order], scores[order]


def byte_count(codes: np.ndarray) -> np.ndarray:
    """Bytes of characters in UTF-8."""
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def cut_words(trie: Trie, words: list[str], n: int) -> list[list[tuple[float, bytes]]]:
    """Scores and ids (as 32-bit numbers) of the ``n`` best segmentations of each word, best first."""
    counts, scores, begin, length, ids = cut_to_arrays(trie, words, n)
    ways = ((s, ids[a : a + many].astype("<i4").tobytes()) for s, a, many in zip(scores.tolist(), begin.tolist(), length.tolist(), strict=True))
    return [list(islice(ways, count)) for count in counts.tolist()]


def cut_to_arrays(trie: Trie, words: list[str], n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` best segmentations of each word, word by word and best first.

    Returns how many each word has, then for each segmentation its score, where its ids
    begin and how many they are, and last all ids.  Words have 1 to ``LONGEST`` characters.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    by_length = np.argsort(-length, kind="stable")
    text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    length, start = length[by_length], (np.cumsum(length) - length)[by_length]
    # Words of more than k characters come before the others, so place k has the first width[k] words.
    width = np.searchsorted(-length, -np.arange(length[0] + 1), "left")
    place = np.repeat(np.arange(length[0]), width[:-1])
    base = np.concatenate([[0], np.cumsum(width[:-1])])
    word = np.arange(base[-1]) - base[place]
    after = np.where(word < width[place + 1], base[place + 1] + word, -1)
    # Nodes: one before each word, then one after each character.
    before = np.where(place > 0, len(words) + base[place - 1] + word, word)
    begin, end, piece, score = trie.matches(text[start[word] + place], before, after)

    # Every character ends a match, so these give each node's matches.
    first = np.concatenate([np.zeros(len(words), np.int64), np.flatnonzero(np.diff(end, prepend=-1))])
    count = np.concatenate([np.zeros(len(words), np.int64), np.diff(first[len(words) :], append=len(end))])
    best, onward = np.zeros(len(first)), np.zeros(len(first), np.int64)
    for a, b in pairwise((base + len(words)).tolist()):
        low, high = first[a], first[b - 1] + count[b - 1]
        ways = best[begin[low:high]] + score[low:high]
        best[a:b] = np.maximum.reduceat(ways, first[a:b] - low)
        # Of equal ways the first is taken, which is written last.
        equal = low + np.flatnonzero(ways == np.repeat(best[a:b], count[a:b]))[::-1]
        onward[end[equal] + len(words)] = equal
    if n > 1:
        ways = best[begin] + score
        ways[onward[len(words) :]] = -np.inf
        equal = np.flatnonzero(ways == np.repeat(np.maximum.reduceat(ways, first[len(words) :]), count[len(words) :]))[::-1]
        second = np.zeros_like(onward)
        second[end[equal] + len(words)] = equal

    # A way is open at a node; the pieces behind it are a chain of links.
    links, linked = [], 0

    def link(match: np.ndarray, behind: np.ndarray) -> np.ndarray:
        nonlocal linked
        links.append((match, behind))
        linked += len(match)
        return np.arange(linked - len(match), linked)

    word = np.arange(len(words))
    at = len(words) + base[length - 1] + word
    behind, chain = np.zeros(len(words)), np.full(len(words), -1)
    taken, others = [], []
    for turn in range(n):
        total, live = best[at] + behind, np.flatnonzero(at >= len(words))
        while len(live):
            here = at[live]
            if turn < n - 1:
                if turn == n - 2:  # one more way is wanted, so a node's second choice is enough
                    of = live[count[here] > 1]
                    match = second[at[of]]
                else:
                    of = np.repeat(live, count[here])
                    match = np.arange(len(of)) + np.repeat(first[here] - np.cumsum(count[here]) + count[here], count[here])
                    aside = match != onward[at[of]]
                    of, match = of[aside], match[aside]
                beyond = behind[of] + score[match]
                others.append((word[of], best[begin[match]] + beyond, beyond, match, chain[of]))
            match = onward[here]
            chain[live] = link(match, chain[live])
            behind[live] += score[match]
            at[live] = begin[match]
            live = live[at[live] >= len(words)]
        taken.append((word, total, chain))
        if turn == n - 1:
            break
        others = [tuple(np.concatenate(column) for column in zip(*others, strict=True))]
        whose, estimate, beyond, match, rest = others[0]
        top = np.full(len(words), -np.inf)
        np.maximum.at(top, whose, estimate)
        equal = np.flatnonzero((estimate == top[whose]) & (estimate > -np.inf))
        word, pick = np.unique(whose[equal], return_index=True)
        pick = equal[pick]
        at, behind, chain = begin[match[pick]], beyond[pick], link(match[pick], rest[pick])
        estimate[pick] = -np.inf

    word, total, chain = (np.concatenate(column) for column in zip(*taken, strict=True))
    match, behind = (np.concatenate(column) for column in zip(*links, strict=True))
    ids, edges = _spell(trie, piece[match], behind, chain)
    word = by_length[word]
    order = np.argsort(word, kind="stable")
    return np.bincount(word, minlength=len(words)), total[order], edges[:-1][order], np.diff(edges)[order], ids


def _spell(trie: Trie, piece: np.ndarray, behind: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids along each chain, end to end, and where among these each chain begins (and the last ends)."""
    steps, live = [], np.arange(len(chain))
    while len(live):
        steps.append((live, piece[chain[live]]))
        chain = behind[chain] if len(live) == len(chain) else np.where(chain >= 0, behind[chain], -1)
        live = np.flatnonzero(chain >= 0)
    of, ids = (np.concatenate(column) for column in zip(*steps, strict=True))
    order = np.argsort(of, kind="stable")
    of, ids = of[order], ids[order]
    strange = ids < 0
    if strange.any():
        text = (-2 - ids[strange]).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        count = np.where(strange, byte_count(-2 - ids), 1)
        of, ids = np.repeat(of, count), np.repeat(ids, count)
        ids[ids < 0] = trie.byte_ids[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    edges = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(chain)))])
    return ids, edges
