"""The one-edit automaton finds the same pairs as a brute-force comparison. All misspellings are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join

from spendloom.llm import spelling
from spendloom.llm.spelling import SpellingVariants, extract_letter_tokens
from spendloom.llm.word_automata import Acceptor, OneEditComposition
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import make_texts_df, with_colliding_columns

WORD_COUNT_SCHEMA = "word string, n long"
VOCABULARIES = st.sets(st.text("ab😀", max_size=6), min_size=1, max_size=60).map(sorted)


def are_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    length_diff = len(longer) - len(shorter)
    return (
        left != right
        and length_diff <= 1
        and longer[first_mismatch + 1 :] == shorter[first_mismatch + 1 - length_diff :]
    )


def reference_pairs(words) -> list[tuple[str, str]]:
    return [
        pair for pair in combinations(sorted(words), 2) if are_one_edit_apart(*pair)
    ]


def reference_groups(
    counts: dict[str, int], pairs: list[tuple[str, str]]
) -> list[tuple]:
    neighbours = defaultdict(list)
    for left, right in pairs:
        neighbours[left].append(right)
        neighbours[right].append(left)
    most_frequent = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


@given(VOCABULARIES)
def test_minimised_acceptor_has_one_state_per_suffix_set(words):
    prefixes = {word[:length] for word in words for length in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(
        Acceptor.of_words(np.zeros(len(words), int), words).minimised().is_final
    ) == len(suffix_sets)


@given(st.lists(VOCABULARIES, min_size=1, max_size=3))
def test_each_one_edit_pair_is_accepted_once_per_vocabulary(vocabularies):
    vocab_ids, words = zip(
        *(
            (vocab_id, word)
            for vocab_id, vocab in enumerate(vocabularies)
            for word in vocab
        )
    )
    composition = OneEditComposition(
        Acceptor.of_words(np.array(vocab_ids), list(words)).minimised()
    )
    actual = [
        (vocab_ids[a], vocab_ids[b], *sorted((words[a], words[b])))
        for batch in composition.accepted_pairs(np.full(len(vocabularies), 6))
        for a, b in zip(*batch)
    ]
    assert sorted(actual) == [
        (vocab_id, vocab_id, *pair)
        for vocab_id, vocab in enumerate(vocabularies)
        for pair in reference_pairs(vocab)
    ]


def test_pairs_and_groups_match_reference_for_dense_vocabulary_with_ties(
    spark, any_size
):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("aabé😀", k=rng.randint(1, 7))): 2 ** rng.randrange(9)
        for _ in range(1500)
    }
    variants = SpellingVariants(
        make_df(spark, counts.items(), WORD_COUNT_SCHEMA),
        times="n",
        min_length=1,
        min_count=1,
    )
    pairs = reference_pairs(counts)
    assert_rows(variants.pairs(), pairs)
    assert_rows(variants.groups(), reference_groups(counts, pairs))


def test_partition_size_is_bounded_for_words_with_common_prefix_and_suffix(spark):
    words_df = make_df(
        spark,
        [(f"{'x' * 20}{i:03d}{'y' * 9}", 3) for i in range(1000)],
        WORD_COUNT_SCHEMA,
    )
    partitioned_df, row_count = spelling._partition_vocabulary(words_df, 50)
    sizes = [
        row["count"]
        for row in partitioned_df.groupBy(*spelling._PARTITION_KEYS).count().collect()
    ]
    assert max(sizes) <= 50 and sum(sizes) == row_count


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"a" * length: 2**length for length in range(5, 25)}
    groups_df = SpellingVariants(
        make_df(spark, counts.items(), WORD_COUNT_SCHEMA), times="n"
    ).groups()
    assert_rows(groups_df, reference_groups(counts, reference_pairs(counts)))
    assert_rows(groups_df.select("root").distinct(), [("a" * 24,)])


def test_groups_handle_null_short_rare_and_very_long_words(spark):
    long_word = "x" * 20_000
    counts = {
        "colour": 6,
        "color": 3,
        "Color": 5,
        "colon": 4,
        long_word: 3,
        f"{long_word}y": 7,
    }
    occurrences = Counter(counts | {None: 5, "": 5, "colo": 9, "dolor": 2}).elements()
    words_df = with_colliding_columns(
        make_df(spark, zip(occurrences), "word string"), "n", "form", "root"
    )
    assert_rows(
        SpellingVariants(words_df).groups(),
        reference_groups(counts, reference_pairs(counts)),
    )


def test_empty_input_has_no_groups_and_ratio_of_one_is_rejected(spark):
    variants = SpellingVariants(make_df(spark, [], WORD_COUNT_SCHEMA))
    assert variants.groups().collect() == []
    with pytest.raises(ValueError, match="ratio"):
        variants.groups(ratio=1)


def test_tokeniser_extracts_only_latin_1_letters_and_lowercases_only_ascii(spark):
    tokens_df = make_texts_df(spark, [None, "", "ÉCOLE d'Été, Łódź 2x"]).select(
        array_join(extract_letter_tokens("text"), "|")
    )
    assert_rows(tokens_df, [("",), ("",), ("École|d|Été|ód|x",)])
