import random
from itertools import product

import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    text_of,
    find_word_matches,
    words_of,
)
from tillmark.llm import queries
from tillmark.llm.chaining import ANCHOR_SCORE, align_chain, find_collinear_chains
from tillmark.llm.passages import (
    PassageSearchConfig,
    _clipped_chains,
    remove_repeated_passages,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(words, rng, rate):
    edit_ops = (lambda word: [], lambda word: [word, "extra"], lambda word: ["other"])
    return [
        new_word
        for word in words
        for new_word in (rng.choice(edit_ops)(word) if rng.random() < rate else [word])
    ]


def find_exact_repeats(texts):
    """Return, for each text, the word positions covered by a 50-word window that occurs in an earlier text."""
    first_seen, repeated = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = (
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        )
        starts = [
            start
            for start, window in enumerate(windows)
            if first_seen.setdefault(window, doc_id) < doc_id
        ]
        repeated.append({start + offset for start in starts for offset in range(50)})
    return repeated


def get_removed_word_positions(text, passages):
    matches = enumerate(find_word_matches(text))
    return {
        pos
        for pos, word in matches
        if any(span.start <= word.start() < span.end for span in passages)
    }


def test_first_chain_has_highest_score_and_chains_cover_all_anchors():
    rng = random.Random(0)
    for _ in range(100):
        anchors = sorted(
            {(rng.randrange(0, 400, 10), rng.randrange(0, 400, 10)) for _ in range(40)}
        )
        scores = {}
        for i, j in anchors:
            candidates = (
                score - (i - a) - (j - b)
                for (a, b), score in scores.items()
                if a < i and b < j
            )
            scores[i, j] = ANCHOR_SCORE + max([0, *candidates])
        chains = find_collinear_chains(anchors + anchors)
        assert ANCHOR_SCORE * len(chains[0]) - sum(chains[0][-1]) + sum(
            chains[0][0]
        ) == max(scores.values())
        assert sorted(anchor for chain in chains for anchor in chain) == anchors
        assert all(
            a < i and b < j
            for chain in chains
            for (a, b), (i, j) in zip(chain, chain[1:])
        )


def test_alignment_never_underestimates_edit_distance():
    rng = random.Random(1)
    for seed in range(30):
        source = random_words(seed, 120)
        text = apply_random_edits(source, rng, 0.08)
        positions = (
            (i, j) for i in range(0, len(text) - 4, 7) for j in range(len(source) - 4)
        )
        anchors = [(i, j) for i, j in positions if text[i : i + 5] == source[j : j + 5]]
        _, alignments = align_chain(
            text, source, find_collinear_chains(anchors)[0], 0.8
        )
        assert sum(span.end - span.start for span in alignments) > 0.8 * len(text)
        for span in alignments:
            distance = edit_distance(
                text[span.start : span.end], source[span.source_start : span.source_end]
            )
            assert distance <= span.edits <= distance + 1


def test_removes_exact_and_fuzzy_duplicate_passages_from_later_documents(spark):
    passage = random_words("passage", 200)
    tail = random_words("far", 60)
    texts = [
        text_of(random_words(0, 30), passage, random_words(1, 30)),
        f"Über: {', '.join(passage[20:70])}. Ende",
        text_of(random_words(2, 30), passage[:49], random_words(3, 30)),
        text_of(
            random_words(4, 30),
            apply_random_edits(passage, random.Random(2), 0.08),
            random_words(5, 30),
        ),
        text_of(passage[100:], random_words(6, 40), passage[:60]),
        text_of(random_words(7, 80) * 3),
        text_of(random_words(8, 150_000), tail),
        text_of(tail),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert rows[1].text == "Über: . Ende"
    assert rows[1].passages == [(6, len(texts[1]) - 6, 50, 0, 50, 1.0)]
    (fuzzy,) = rows[3].passages
    assert fuzzy.n_words > 180 and 0.8 <= fuzzy.identity < 1
    assert rows[3].text.startswith(text_of(random_words(4, 30))) and rows[
        3
    ].text.endswith(text_of(random_words(5, 30)))
    assert rows[4].text.split() == random_words(6, 40)
    assert (rows[7].text, rows[7].n_removed_chars) == ("", len(texts[7]))
    assert {doc_id for doc_id, row in rows.items() if row.text != texts[doc_id]} == {
        1,
        3,
        4,
        7,
    }
    assert {doc_id for doc_id, row in rows.items() if row.shares_passage} == {
        0,
        1,
        3,
        4,
        6,
        7,
    }


def test_aligns_clustered_trailing_edits_only_if_min_identity_is_met():
    def align_with_prefix(prefix_length):
        source = random_words("rough", prefix_length + 12)
        text = [
            word if pos < prefix_length or pos % 3 else "other"
            for pos, word in enumerate(source)
        ]
        _, (alignment,) = align_chain(
            text + random_words(0, 20), source + random_words(1, 20), [(0, 0)], 0.8
        )
        return alignment

    assert align_with_prefix(45) == (0, 57, 0, 57, 4)
    assert align_with_prefix(6) == (0, 6, 0, 6, 0)


def test_removes_short_edited_passages_with_high_recall_and_preserves_surrounding_text(
    spark,
):
    count, rng = 200, random.Random(4)
    originals = [random_words(f"passage {i}", 60) for i in range(count)]
    copies = [apply_random_edits(passage, rng, 0.1) for passage in originals]
    texts = [
        text_of(random_words(n, 40), passage, random_words(f"after {n}", 40))
        for n, passage in enumerate(originals + copies)
    ]
    rows = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    removed = [
        get_removed_word_positions(text, rows[doc_id].passages)
        for doc_id, text in enumerate(texts)
    ]

    assert not any(removed[:count])
    assert sum(map(bool, removed[count:])) >= 0.95 * count
    assert all(
        positions <= set(range(40, 40 + len(copy)))
        for positions, copy in zip(removed[count:], copies)
    )


def test_detects_passage_when_all_seeds_first_occur_in_other_documents(spark):
    passage = random_words("mosaic", 70)
    fragments = [text_of(passage[start : start + 20]) for start in range(0, 60, 10)]
    rows = collect_by_id(
        remove_repeated_passages(
            make_documents(
                spark, [*fragments, text_of(passage), text_of(["new"], passage)]
            )
        )
    )
    assert {
        doc_id: row.passages[0][2:] for doc_id, row in rows.items() if row.passages
    } == {7: (70, 6, 0, 1.0)}


def test_detects_edited_copy_when_both_halves_first_occur_in_other_documents(spark):
    passage = random_words("halves", 70)
    copy = [*passage[:35], "other", *passage[36:]]
    texts = [
        text_of(words)
        for words in (
            passage[:45],
            passage[25:],
            passage[:45],
            passage[25:],
            passage,
            copy,
        )
    ]
    rows = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [span[2:] for span in rows[5].passages] == [
        (70, 4, 0, pytest.approx(69 / 70))
    ]
    assert {doc_id for doc_id, row in rows.items() if row.shares_passage} == {4, 5}


def test_removes_edited_copies_of_passages_made_of_frequent_lines(spark):
    count, rng = 200, random.Random(5)
    lines = [random_words(f"line {i}", 10) for i in range(30)]
    originals = [text_of(*rng.sample(lines, 7)).split() for _ in range(count)]
    copies = [[*passage[:35], "other", *passage[36:]] for passage in originals]
    texts = [text_of(first, second) for first in lines for second in lines] + list(
        map(text_of, originals + copies)
    )
    rows = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    copy_rows = [rows[doc_id] for doc_id in range(len(texts) - count, len(texts))]
    assert all(row.passages and row.text == "" for row in copy_rows)


def apply_contiguous_edit(words, start, edit_type, length):
    new_words = [] if edit_type == "dropped" else random_words("new words", length)
    return (
        words[:start]
        + new_words
        + words[start + (0 if edit_type == "inserted" else length) :]
    )


def test_contiguous_deletion_insertion_or_substitution_does_not_split_passage(spark):
    cases = list(
        product(("dropped", "inserted", "replaced"), range(5, 16), (8, 45, 82))
    )
    texts = []
    for i, (edit_type, length, start) in enumerate(cases):
        passage = random_words(
            f"clause {i}", 90 + (0 if edit_type == "inserted" else length)
        )
        for words in (
            passage,
            apply_contiguous_edit(passage, start, edit_type, length),
        ):
            texts.append(
                text_of(
                    random_words(len(texts), 30),
                    words,
                    random_words(f"after {len(texts)}", 30),
                )
            )
    rows = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    copy_ids = range(1, len(texts), 2)
    assert sum(
        rows[n].text.split() == random_words(n, 30) + random_words(f"after {n}", 30)
        for n in copy_ids
    ) == len(cases)


@pytest.mark.parametrize(
    ("gap", "expected"), [(100, [(0, 500, 100)]), (101, [(0, 200, 0), (301, 501, 0)])]
)
def test_merges_alignments_across_gap_only_if_min_identity_is_met(gap, expected):
    source = random_words("wide gap", 400 + gap)
    text = source[:200] + ["other"] * gap + source[-200:]
    _, alignments = align_chain(text, source, [(0, 0), (350, 350)], 0.8)
    assert [(span.start, span.end, span.edits) for span in alignments] == expected


def test_match_merges_with_each_neighbour_when_merging_all_three_fails_min_identity():
    source = random_words("three parts", 175)
    text = source[:45] + ["other"] * 20 + source[65:110] + ["other"] * 20 + source[130:]
    _, alignments = align_chain(text, source, [(0, 0), (70, 70), (140, 140)], 0.8)
    assert {(0, 110, 0, 110, 20), (65, 175, 65, 175, 20)} <= set(alignments)


@pytest.mark.parametrize("block", [3, 4096])
def test_gap_cost_equals_edit_distance(monkeypatch, block):
    monkeypatch.setattr("tillmark.llm.chaining._BLOCK_WORDS", block)
    rng = random.Random(6)
    left = random_words("left", 100)
    right = random_words("right", 100)
    for _ in range(300):
        gap, source_gap = (rng.choices("xyz", k=rng.randint(0, 30)) for _ in range(2))
        chain = [(0, 0), (150 + len(gap), 150 + len(source_gap))]
        _, (alignment,) = align_chain(
            left + gap + right, left + source_gap + right, chain, 0.8
        )
        assert alignment.edits == edit_distance(gap, source_gap)


def test_extends_passage_to_its_boundaries_regardless_of_distance_from_seed(spark):
    def replace_every_fifth(words):
        return ["other" if pos % 5 == 0 else word for pos, word in enumerate(words)]

    texts = []
    lengths = [(150, 0), (0, 150), (2000, 2000)]
    for i, (head_len, tail_len) in enumerate(lengths):
        head, middle, tail = (
            random_words(f"{part} {i}", size)
            for part, size in enumerate((head_len, 60, tail_len))
        )
        for words in (
            head + middle + tail,
            replace_every_fifth(head[::-1])[::-1] + middle + replace_every_fifth(tail),
        ):
            texts.append(
                text_of(
                    random_words(len(texts), 300),
                    words,
                    random_words(f"after {len(texts)}", 300),
                )
            )
    rows = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    copy_ids = range(1, len(texts), 2)
    assert [[span.n_words for span in rows[n].passages] for n in copy_ids] == [
        [210],
        [210],
        [4060],
    ]
    assert all(
        rows[n].text.split() == random_words(n, 300) + random_words(f"after {n}", 300)
        for n in copy_ids
    )


def test_chains_of_repeated_line_share_one_expanded_excerpt(spark, monkeypatch):
    request_counts = []

    def clipped_chains_spy(*args):
        request_counts.append((chains_df := _clipped_chains(*args)).count())
        return chains_df

    monkeypatch.setattr("tillmark.llm.passages._clipped_chains", clipped_chains_spy)
    texts = [
        text_of(
            random_words(n, 30),
            random_words("line", 9) * 500,
            random_words(f"after {n}", 30),
        )
        for n in range(2)
    ]
    rows = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [span.n_words for span in rows[1].passages] == [4500]
    assert max(request_counts) == 1


def test_finds_all_exact_repeats_in_skewed_and_periodic_texts(spark, no_broadcast):
    rng = random.Random(3)
    lines = [random_words(seed, 9) for seed in range(4)] + [["la"] * 30]
    texts = [text_of(*rng.choices(lines, k=9)) for _ in range(200)] + [
        text_of(random_words("hot", 60))
    ] * 100
    rows = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, texts), search=PassageSearchConfig(min_identity=1)
        )
    )
    assert [
        get_removed_word_positions(text, rows[doc_id].passages)
        for doc_id, text in enumerate(texts)
    ] == find_exact_repeats(texts)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = text_of(random_words(0, 60))
    other_text = text_of(random_words(1, 20))
    rows = [(1, text), (1, text), (2, text), (2, text), (2, other_text), (None, text)]
    result_df = remove_repeated_passages(
        support.with_conflicting_columns(make_documents(spark, rows))
    )
    assert sorted((row[:2] for row in result_df.collect()), key=str) == [
        *rows[:2],
        (2, ""),
        (2, ""),
        *rows[4:],
    ]
    assert {len(row.passages) for row in result_df.filter("text = ''").collect()} == {1}
    assert support.preserves_conflicting_columns(result_df)
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_search_config_rejects_too_small_min_words():
    with pytest.raises(ValueError, match="min_words"):
        PassageSearchConfig(min_words=10)


def test_corpus_deduplication_removes_all_exact_repeats_and_only_similar_passages(
    spark, folder
):
    texts = [
        row.text
        for row in queries.read_table(spark, folder, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    rows = collect_by_id(queries.deduplicated_passages(spark, folder))
    for doc_id, repeated in enumerate(find_exact_repeats(texts)):
        assert repeated <= get_removed_word_positions(
            texts[doc_id], rows[doc_id].passages
        )
        for span in rows[doc_id].passages:
            words = words_of(texts[doc_id][span.start : span.end])
            source_words = set(
                words_of(texts[span.source_id])[span.source_word :][: 2 * span.n_words]
            )
            assert span.source_id < doc_id and len(words) == span.n_words >= 50
            assert sum(word in source_words for word in words) >= 0.8 * len(words)


def test_match_without_shared_context_is_not_extended(monkeypatch):
    monkeypatch.setattr(
        "tillmark.llm.chaining._extended", lambda *_: pytest.fail("tried to extend")
    )
    text, source = (
        [*range(n, n + 40), *range(20), *range(n + 40, n + 80)] for n in (100, 200)
    )
    assert align_chain(text, source, [(45, 45)], 0.8) == ([(40, 60, 40, 60, 0)],) * 2


@pytest.mark.parametrize("min_identity", [0.4, 0.5, 0.6, 0.8, 1])
def test_completeness_precheck_does_not_change_alignments(monkeypatch, min_identity):
    rng = random.Random(7)
    line = list(range(100, 115))
    texts = [
        rng.choices(range(12), k=30) + line + rng.choices(range(12), k=30)
        for _ in range(400)
    ]

    def align_pairs():
        return [
            align_chain(text, source, [(35, 35)], min_identity)
            for text, source in zip(texts, texts[1:])
        ]

    with_precheck = align_pairs()
    monkeypatch.setattr("tillmark.llm.chaining._is_complete", lambda *_: False)
    assert with_precheck == align_pairs()
