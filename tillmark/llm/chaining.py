"""Collinear chaining of seed matches between two texts, and alignment along a chain.

An anchor ``(i, j)`` marks a seed that starts at word ``i`` of a text and at word ``j`` of its source.
Texts are sliced frequently, so pass long ones as memoryviews to avoid copying.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

Anchor = tuple[int, int]

# The gap penalty is one per skipped word in either text, so one anchor offsets a 64-word gap in both.
ANCHOR_SCORE = 128

# Word-by-word extension stops after MAX_UNCOMPENSATED_EDITS edits that are not offset by matches. A longer run of
# edits is bridged as a gap, up to the next anchor or the next run of RESUME_MATCH_WORDS consecutive matching words.
MAX_UNCOMPENSATED_EDITS = 4
RESUME_MATCH_WORDS = 4

# Number of matching words assumed to follow a gap when sizing the search window. Longer matches have anchors.
EXPECTED_MATCH_WORDS = 50

# An alignment this long is unlikely to occur by chance. Edits cluster, so its ends are allowed twice the edit rate.
TRUSTED_MATCH_WORDS = 12

_BLOCK_WORDS = 4096
_STRIDE_EDITS = 32
_SLIDE_WORDS = 16
_EPSILON = 1e-9


class Alignment(NamedTuple):
    """A word range of a text aligned to a word range of its source, with an edit distance of at most ``edits``."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)

    @property
    def identity(self) -> float:
        return (self.length - self.edits) / self.length


class PrefixMaxTree:
    """A Fenwick tree of ``(score, anchor index)`` entries for querying the maximum below a given rank."""

    def __init__(self, size: int):
        self._entries = [(0, -1)] * (size + 1)

    def raise_to(self, rank: int, entry: tuple[int, int]) -> None:
        node = rank + 1
        while node < len(self._entries) and self._entries[node] < entry:
            self._entries[node] = entry
            node += node & -node

    def below(self, rank: int) -> tuple[int, int]:
        best = (0, -1)
        while rank:
            best = max(best, self._entries[rank])
            rank &= rank - 1
        return best


def find_collinear_chains(anchors: Iterable[Anchor]) -> list[list[Anchor]]:
    """Partition anchors into chains that increase in both texts. The first is optimal; others use the remainder."""
    sorted_anchors = sorted(set(anchors), key=lambda anchor: (anchor[0], -anchor[1]))
    if len(sorted_anchors) == 1:
        return [sorted_anchors]
    ranks = {j: rank for rank, j in enumerate(sorted({j for _, j in sorted_anchors}))}
    tree = PrefixMaxTree(len(ranks))
    scores = []
    parents = []
    for index, (i, j) in enumerate(sorted_anchors):
        # Entries store score + i + j, so subtracting the current anchor's i + j applies the gap penalty.
        offset_score, parent = tree.below(ranks[j])
        scores.append(ANCHOR_SCORE + max(offset_score - i - j, 0))
        parents.append(parent if offset_score > i + j else -1)
        tree.raise_to(ranks[j], (scores[-1] + i + j, index))

    chains, visited = [], {-1}
    for index in sorted(
        range(len(sorted_anchors)), key=scores.__getitem__, reverse=True
    ):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(sorted_anchors[index])
            index = parents[index]
        chains += [chain[::-1]] if chain else []
    return chains


def align_chain(
    text: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Anchor],
    min_identity: float,
) -> tuple[list[Alignment], list[Alignment]]:
    """Return the maximal exact matches through the anchors, and the fuzzy alignments that merge and extend them."""
    exact_matches = list(_find_exact_matches(text, source, chain))
    cores = (
        _merge_matches(text, source, exact_matches, min_identity)
        if len(exact_matches) > 1
        else exact_matches
    )
    return exact_matches, [
        alignment
        for core in cores
        for alignment in _extend_alignment(text, source, core, min_identity)
    ]


@lru_cache(maxsize=1024)
def look_ahead(length: int, min_identity: float) -> int:
    """Return how many source words beyond either end can affect an alignment of up to ``length`` words."""
    extension_words = (
        MAX_UNCOMPENSATED_EDITS + int(MAX_UNCOMPENSATED_EDITS / (1 - min_identity)) + 1
        if min_identity < 1
        else 0
    )
    return max(
        extension_words, _max_gap_edits(length, 0, min_identity) + RESUME_MATCH_WORDS
    )


def _find_exact_matches(
    text: Sequence[int], source: Sequence[int], chain: Iterable[Anchor]
) -> Iterator[Alignment]:
    end_by_diagonal: dict[int, int] = {}
    for i, j in chain:
        if (
            i >= end_by_diagonal.get(j - i, 0)
            and (end := _find_first_mismatch(text, source, i, j)) > i
        ):
            end_by_diagonal[j - i] = end
            left_length = _find_first_mismatch(text[:i][::-1], source[:j][::-1], 0, 0)
            yield Alignment(i - left_length, end, j - left_length, j + end - i)


def _merge_matches(
    text: Sequence[int],
    source: Sequence[int],
    matches: list[Alignment],
    min_identity: float,
) -> Iterator[Alignment]:
    """Merge each maximal run of matches that meets ``min_identity`` overall, even if not locally. Runs may overlap."""
    # In `path`, each match's `edits` is the cumulative edit distance of all preceding gaps.
    path = matches[:1]
    for match in matches[1:]:
        prev = path[-1]
        overlap = max(0, prev.end - match.start, prev.source_end - match.source_start)
        if overlap < match.end - match.start:
            gaps = (
                text[prev.end : match.start + overlap],
                source[prev.source_end : match.source_start + overlap],
            )
            path.append(Alignment(*match[:4], prev.edits + _edit_distance(*gaps)))

    # A run meets the threshold if its slack (allowed minus actual edits) is no lower at its end than at its start.
    max_edit_rate, prev_stop = 1 - min_identity, 0
    suffix_max = list(
        accumulate((max_edit_rate * m.end - m.edits for m in path[::-1]), max)
    )[::-1]
    source_suffix_max = list(
        accumulate((max_edit_rate * m.source_end - m.edits for m in path[::-1]), max)
    )[::-1]
    for index, first in enumerate(path):
        slack, source_slack = (
            max_edit_rate * pos - first.edits - _EPSILON
            for pos in (first.start, first.source_start)
        )
        stop = max(prev_stop, index + 1)
        while stop < len(path) and (
            suffix_max[stop] >= slack or source_suffix_max[stop] >= source_slack
        ):
            stop += 1
        if stop > prev_stop:
            prev_stop, last = stop, path[stop - 1]
            yield Alignment(
                first.start,
                last.end,
                first.source_start,
                last.source_end,
                last.edits - first.edits,
            )


def _edit_distance(text: Sequence[int], source: Sequence[int]) -> int:
    """Compute the Levenshtein distance with a bit-parallel algorithm, one source block at a time (Myers, 1999)."""
    h_deltas = [1] * len(text)
    for block_start in range(0, len(source), _BLOCK_WORDS):
        block = source[block_start : block_start + _BLOCK_WORDS]
        match_masks = {}
        for pos, word in enumerate(block):
            match_masks[word] = match_masks.get(word, 0) | 1 << pos
        last_bit = len(block) - 1
        block_mask = (1 << len(block)) - 1
        v_plus, v_minus = block_mask, 0
        for i, word in enumerate(text):
            h_delta = h_deltas[i]
            eq_mask = match_masks.get(word, 0) | (h_delta < 0)
            diag_zero = (((eq_mask & v_plus) + v_plus) ^ v_plus) | eq_mask | v_minus
            h_plus = v_minus | ~(diag_zero | v_plus)
            h_minus = v_plus & diag_zero
            h_deltas[i] = (h_plus >> last_bit & 1) - (h_minus >> last_bit & 1)
            h_plus = h_plus << 1 | (h_delta > 0)
            h_minus = h_minus << 1 | (h_delta < 0)
            v_plus = (h_minus | ~(diag_zero | h_plus)) & block_mask
            v_minus = h_plus & diag_zero & block_mask
    return len(source) + sum(h_deltas)


def _extend_alignment(
    text: Sequence[int], source: Sequence[int], core: Alignment, min_identity: float
) -> list[Alignment]:
    """Extend the core's ends at ``min_identity``, then at a relaxed threshold if the overall identity still holds.

    The result is followed by nearby matches that could not be merged and by extensions with too many edits.
    """
    if core.end - core.start >= TRUSTED_MATCH_WORDS and _is_complete(
        text, source, core, min_identity
    ):
        return [core]
    strict = _extended(text, source, core, min_identity)
    if strict.end - strict.start < TRUSTED_MATCH_WORDS:
        return [strict]
    strict, *rejected = [strict] if strict.identity >= min_identity else [core, strict]
    reverse = partial(_reverse_alignment, len(text), len(source))
    strict, *right_matches = _extend_across_gaps(text, source, strict, min_identity)
    strict, *left_matches = map(
        reverse,
        _extend_across_gaps(text[::-1], source[::-1], reverse(strict), min_identity),
    )
    relaxed = _extended(text, source, strict, max(2 * min_identity - 1, 1 / 2))
    return (
        ([relaxed] if relaxed.identity >= min_identity else [strict, relaxed])
        + left_matches
        + right_matches
        + rejected
    )


def _is_complete(
    text: Sequence[int], source: Sequence[int], core: Alignment, min_identity: float
) -> bool:
    """Return True if a quick check of both ends rules out extending the core, as with most repeated lines.

    Any extension, or any match beyond a gap, requires a shared bigram nearby or a shared trigram further out.
    """
    if not 1 / 2 <= min_identity <= core.identity:
        return False
    start, end, source_start, source_end, edits = core
    bigram_window = 2 * (MAX_UNCOMPENSATED_EDITS + 1)
    trigram_window = max(
        3 * (MAX_UNCOMPENSATED_EDITS + 1),
        _max_gap_edits(core.length, edits, min_identity) + RESUME_MATCH_WORDS,
    )
    for flank, source_flank in (text[end:], source[source_end:]), (
        text[:start][::-1],
        source[:source_start][::-1],
    ):
        if flank and source_flank:
            head = _materialize_words(flank[:trigram_window])
            source_head = _materialize_words(source_flank[:trigram_window])
            if not set(zip(head, head[1:bigram_window])).isdisjoint(
                zip(source_head, source_head[1:bigram_window])
            ):
                return False
            if not set(zip(head, head[1:], head[2:])).isdisjoint(
                zip(source_head, source_head[1:], source_head[2:])
            ):
                return False
    return True


def _materialize_words(words: Sequence[int]) -> Sequence[int]:
    """Convert a memoryview to a list to avoid unpacking its elements on every pass."""
    return words.tolist() if isinstance(words, memoryview) else words


def _reverse_alignment(size: int, source_size: int, alignment: Alignment) -> Alignment:
    start, end, source_start, source_end, edits = alignment
    return Alignment(
        size - end,
        size - start,
        source_size - source_end,
        source_size - source_start,
        edits,
    )


def _extend_across_gaps(
    text: Sequence[int], source: Sequence[int], core: Alignment, min_identity: float
) -> list[Alignment]:
    """Return the core extended forward across gaps while it meets ``min_identity``, followed by unmerged matches."""
    unmerged = []
    while True:
        for match in _find_matches_ahead(text, source, core, min_identity):
            gap = text[core.end : match.start]
            source_gap = source[core.source_end : match.source_start]
            # Limit the gap to twice the match length so an isolated phrase can't pull in a long run of original text.
            if len(gap) <= 2 * match.length:
                edits = core.edits + _edit_distance(gap, source_gap) + match.edits
                merged = core._replace(
                    end=match.end, source_end=match.source_end, edits=edits
                )
                if merged.identity >= min_identity:
                    core = merged
                    break
            unmerged.append(match)
        else:
            return [core, *unmerged]


def _find_matches_ahead(
    text: Sequence[int], source: Sequence[int], core: Alignment, min_identity: float
) -> Iterator[Alignment]:
    size = _max_gap_edits(core.length, core.edits, min_identity) + RESUME_MATCH_WORDS
    head = text[core.end : core.end + size]
    source_head = source[core.source_end : core.source_end + size]
    if min(len(head), len(source_head)) < RESUME_MATCH_WORDS:
        return
    head = _materialize_words(head)
    source_head = _materialize_words(source_head)
    if set(head).isdisjoint(source_head):
        return
    if set(_iter_ngrams(head, RESUME_MATCH_WORDS)).isdisjoint(
        _iter_ngrams(source_head, RESUME_MATCH_WORDS)
    ):
        return
    source_positions, match_end = {}, core.end
    for j, ngram in enumerate(
        _iter_ngrams(source_head, RESUME_MATCH_WORDS), core.source_end
    ):
        source_positions.setdefault(ngram, j)
    for i, ngram in enumerate(_iter_ngrams(head, RESUME_MATCH_WORDS), core.end):
        if ngram in source_positions and i >= match_end:
            length, source_length, edits = _find_best_extension(
                text[i:], source[source_positions[ngram] :], min_identity
            )
            match_end = i + length
            yield Alignment(
                i,
                match_end,
                source_positions[ngram],
                source_positions[ngram] + source_length,
                edits,
            )


@lru_cache(maxsize=1024)
def _max_gap_edits(length: int, edits: int, min_identity: float) -> int:
    """Return the maximum consecutive edits allowed, assuming ``EXPECTED_MATCH_WORDS`` matching words follow them."""
    slack = (1 - min_identity) * (length + EXPECTED_MATCH_WORDS) - edits
    return max(0, int(slack / max(min_identity, _EPSILON) + _EPSILON))


def _iter_ngrams(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*[words[offset:] for offset in range(length)])


def _extended(
    text: Sequence[int], source: Sequence[int], core: Alignment, min_identity: float
) -> Alignment:
    start, end, source_start, source_end, edits = core
    left, source_left, left_edits = _find_best_extension(
        text[:start][::-1], source[:source_start][::-1], min_identity
    )
    right, source_right, right_edits = _find_best_extension(
        text[end:], source[source_end:], min_identity
    )
    edits += left_edits + right_edits
    return Alignment(
        start - left,
        end + right,
        source_start - source_left,
        source_end + source_right,
        edits,
    )


def _find_best_extension(
    text: Sequence[int], source: Sequence[int], min_identity: float
) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the highest-scoring prefix alignment."""
    if not text or not source:
        return 0, 0, 0
    total = stride = _extend_one_stride(text, source, min_identity)
    while stride[2] >= _STRIDE_EDITS:
        stride = _extend_one_stride(text[total[0] :], source[total[1] :], min_identity)
        total = tuple(map(sum, zip(total, stride)))
    return total


def _extend_one_stride(
    text: Sequence[int], source: Sequence[int], min_identity: float
) -> tuple[int, int, int]:
    """Extend by up to about ``_STRIDE_EDITS`` edits. Wavefronts widen with each edit, so long extensions restart."""
    best, best_score = (0, 0, 0), 0.0
    # Offsetting an edit requires this many consecutive matching words. Most seeds have no such run nearby.
    ngram_length = 1 + (min_identity >= 1 / 2) + (min_identity > 2 / 3)
    if not _share_leading_ngram(text, source, ngram_length):
        return best
    for edits, wavefront in enumerate(_iter_wavefronts(text, source)):
        if not wavefront:
            break
        diagonal = max(wavefront, key=wavefront.__getitem__)
        if (
            score := (1 - min_identity) * (wavefront[diagonal] + max(diagonal, 0))
            - edits
        ) > best_score:
            best = (wavefront[diagonal], wavefront[diagonal] + diagonal, edits)
            best_score = score
        if edits - best[2] == MAX_UNCOMPENSATED_EDITS or best[2] >= _STRIDE_EDITS:
            break
    return best


def _share_leading_ngram(
    text: Sequence[int], source: Sequence[int], length: int
) -> bool:
    size = length * (MAX_UNCOMPENSATED_EDITS + 1)
    head = _materialize_words(text[:size])
    source_head = _materialize_words(source[:size])
    if set(head).isdisjoint(source_head):
        return False
    return not set(zip(*(head, head[1:], head[2:])[:length])).isdisjoint(
        zip(*(source_head, source_head[1:], source_head[2:])[:length])
    )


def _iter_wavefronts(
    text: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest text position on each diagonal ``j - i`` after 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: _find_first_mismatch(text, source, 0, 0)}
    text_size = len(text)
    source_size = len(source)
    while True:
        yield wavefront
        starts: dict[int, int] = {}
        for diagonal, pos in wavefront.items():
            for next_diagonal, i in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if (
                    starts.get(next_diagonal, -1) < i <= text_size
                    and i + next_diagonal <= source_size
                ):
                    starts[next_diagonal] = i
        wavefront = {
            diagonal: _find_first_mismatch(text, source, i, i + diagonal)
            for diagonal, i in starts.items()
        }


def _find_first_mismatch(
    text: Sequence[int], source: Sequence[int], i: int, j: int
) -> int:
    """Return the index in ``text`` at which the common prefix of ``text[i:]`` and ``source[j:]`` ends."""
    diagonal, step = j - i, _SLIDE_WORDS
    end = min(len(text), len(source) - diagonal)
    if i >= end or text[i] != source[j]:
        return i
    while step >= _SLIDE_WORDS:
        if (
            i + step <= end
            and text[i : i + step] == source[i + diagonal : i + diagonal + step]
        ):
            i, step = i + step, 2 * step
        else:
            step //= 2
    while i < end and text[i] == source[i + diagonal]:
        i += 1
    return i
