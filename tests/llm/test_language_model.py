"""Tests for the language model: probability normalisation, exact token counts and use of context."""

import math
import pickle
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries, queries_sql
from spendloom.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from spendloom.llm.maxent import (
    FEATURES,
    LEARNING_RATE,
    MaxEnt,
    Scorer,
    build_histories,
    weight_row_indices,
    token_keys,
)
from spendloom.llm.word_tree import WIDTH, BranchDecisions, RareWordForest
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_collisions,
    generate_text,
    read_table_rows,
    make_texts_df,
    with_colliding_columns,
)
from tests.shuffles import count_shuffled_rows

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
MULTIPLIER = 0x9E3779B1


def sql_frequency_scores(docs: list[dict]) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", pa.Table.from_pylist(docs))
        return conn.sql(queries_sql.TOKEN_FREQUENCY_SCORES).fetchall()


def reference_frequency_scores(docs: list[dict]) -> list[tuple]:
    tokens_per_doc = [
        [*(doc["text"] or "").encode().lower().split(), b""] for doc in docs
    ]
    counts = Counter(
        token
        for doc, tokens in zip(docs, tokens_per_doc)
        if not doc["held_out"]
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc["doc_id"],
            doc["held_out"],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc, tokens in zip(docs, tokens_per_doc)
    ]


class ReferenceModel:
    """Scalar reference implementation that evaluates a trained model one token and branch decision at a time."""

    def __init__(self, model: LanguageModel):
        self.head = model.head
        self.sharding = model.rare.sharding
        self.shards = {}
        words = sorted(model.rare.words.collect())
        stripes = sorted(model.rare.weights.collect())
        for shard in {word.shard for word in words}:
            keys, counts = np.array(
                [word[:2] for word in words if word.shard == shard]
            ).T
            weights = b"".join(
                stripe["values"] for stripe in stripes if stripe.shard == shard
            )
            tree = RareWordForest(keys, counts, self.sharding.class_bits)
            self.shards[shard] = tree, np.frombuffer(weights, np.float16).reshape(
                -1, WIDTH
            )

    def chance(self, context_keys: list[int], key: int) -> float:
        tree, key_array = self.head.tree, np.array([key])
        history = [prev_key % 2**64 >> 32 for prev_key in context_keys[:-4:-1]] + [
            0
        ] * 3
        features = [
            [history[distance - 1] for distance in distances] for distances in FEATURES
        ]
        last_class = (
            int(tree.classes[tree.find(np.array(context_keys[-1:]))[0]])
            if context_keys
            else 0
        )
        path = [
            (level, self.head.maxent.weights)
            for level in tree.choices(key_array, tree.find(key_array))
        ]
        shard = key % 2**self.sharding.class_bits % self.sharding.shards
        if key not in tree.keys and shard in self.shards:
            path += [
                (level, self.shards[shard][1])
                for level in self.shards[shard][0].choices(key_array)
            ]
        return math.prod(
            self.softmax(
                level.masses[node].tolist(),
                node_id,
                weights,
                features + [[last_class]] * level.is_of_class,
            )[branch]
            for level, weights in path
            for node, node_id, branch in zip(
                level.nodes, level.names.tolist(), level.branches
            )
        )

    @staticmethod
    def softmax(
        masses: list[float],
        node_id: int,
        weights: np.ndarray,
        features: list[list[int]],
    ) -> list[float]:
        for feature_id, values in enumerate(features, 1):
            context_hash = feature_id << 24
            for value in values:
                context_hash = (context_hash + value) * MULTIPLIER % 2**32
                context_hash ^= context_hash >> 15
            row = (context_hash ^ node_id * MULTIPLIER) * MULTIPLIER % 2**32 * len(
                weights
            ) >> 32
            masses = [
                mass * math.exp(weight)
                for mass, weight in zip(masses, weights[row].tolist())
            ]
        return [mass / sum(masses) for mass in masses]

    def score(self, text: str | None) -> float:
        keys = get_token_keys(text or "")
        return sum(
            math.log10(self.chance(keys[:position], key))
            for position, key in enumerate(keys)
        )


def get_token_keys(*texts: str) -> list[int]:
    return token_keys(pa.array(texts))[0].tolist()


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    return [
        *(generate_text(seed, 200, "ab") for seed in range(50)),
        " ".join(f"w{i}ing" for i in range(1000)),
    ]


@pytest.fixture(scope="module")
def model(spark, corpus) -> LanguageModel:
    return train_language_model(
        make_texts_df(spark, corpus), common_words=700, table_bits=14, shard_tokens=100
    )


def test_next_token_probabilities_sum_to_one(model, corpus):
    head = model.head
    sharding = model.rare.sharding
    n_classes = 2**model.rare.sharding.class_bits
    outcomes = np.append(
        np.unique(get_token_keys(*corpus)), n_classes + np.arange(n_classes)
    )
    keys = np.column_stack(
        [np.tile(get_token_keys(corpus[0])[:3], (len(outcomes), 1)), outcomes]
    ).ravel()
    lengths = np.full(len(outcomes), 4)
    hashes = head.contexts(
        build_histories(keys, lengths), head.tree.find(keys), lengths
    )[:, 3::4]
    log_probs = Scorer(head.maxent.weights).log10_chances(
        hashes, head.tree.choices(outcomes, head.tree.find(outcomes))
    )
    for shard, (tree, weights) in ReferenceModel(model).shards.items():
        in_shard = (outcomes % n_classes % sharding.shards == shard) & ~np.isin(
            outcomes, head.tree.keys
        )
        log_probs[in_shard] += Scorer(weights).log10_chances(
            hashes[:, in_shard], tree.choices(outcomes[in_shard])
        )
        assert weights.any()
    assert head.maxent.weights.any() and (10**log_probs).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_scores_match_reference_model(spark, model, corpus):
    repeated_oov_text = "never " * 30
    texts = [
        *corpus[-3:],
        generate_text(99, 300, "abc"),
        *EDGE_CASE_TEXTS,
        *[repeated_oov_text] * 40,
    ]
    reference = ReferenceModel(model)
    rows = score_texts(make_texts_df(spark, texts), model).collect()
    assert [row.score for row in sorted(rows)] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-6
    )


def test_scoring_does_not_shuffle_a_row_per_text_and_shard(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 100)) for start in range(600)
    ]
    model = train_language_model(
        make_texts_df(spark, texts[:1]), common_words=1, table_bits=6, steps=0
    )
    assert count_shuffled_rows(
        score_texts(make_texts_df(spark, texts).coalesce(1), model)
    ) < 3 * len(texts)


def test_gradient_step_accumulates_all_updates_per_weight_row():
    rng, maxent = np.random.default_rng(1), MaxEnt(4)
    hashes = rng.integers(9, size=(len(FEATURES), 50), dtype=np.uint32)
    branches = rng.integers(WIDTH, size=50)
    level = BranchDecisions(
        np.arange(50),
        np.ones((1, WIDTH), np.float32),
        np.zeros(50, int),
        np.zeros(50, int),
        branches,
    )
    maxent.descend(hashes, [level])
    for row, weights in enumerate(maxent.weights):
        _, decisions = np.nonzero(weight_row_indices(hashes, level.names, 4) == row)
        *other_grads, last_grad = list(
            np.eye(WIDTH)[branches[decisions]] - 1 / WIDTH
        ) or [np.zeros(WIDTH)]
        assert weights == pytest.approx(
            LEARNING_RATE
            * (last_grad + sum(other_grads) / (1 + LEARNING_RATE * len(other_grads))),
            abs=1e-6,
        )


def test_skip_gram_features_use_context_before_oov_word(spark):
    rng = random.Random(1)
    pairs = rng.choices([("either", "or"), ("neither", "nor")], k=20_000)
    docs = make_texts_df(
        spark, [f"{first} w{rng.randrange(300)} {second}" for first, second in pairs]
    )
    reference, (nor_key, _) = ReferenceModel(
        train_language_model(docs.coalesce(1), steps=1)
    ), get_token_keys("nor")
    assert reference.chance(
        get_token_keys("neither new")[:2], nor_key
    ) > 10 * reference.chance(get_token_keys("either new")[:2], nor_key)


@pytest.mark.parametrize("common_words", [1000, 600], ids=["in the head", "in shards"])
def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(
    spark, common_words
):
    frequent_text = " ".join(f"w{i}" for i in range(600))
    docs = make_texts_df(
        spark, [frequent_text, "baking icing", frequent_text, "sailing rigging"] * 100
    )
    model = train_language_model(docs.coalesce(1), steps=1, common_words=common_words)
    texts = ["baking icing", "sailing rigging", "sailing icing", "baking rigging"]
    rows = sorted(
        score_texts(make_texts_df(spark, texts), model).collect(),
        key=lambda row: row.doc_id,
    )
    assert len({row.base_score for row in rows}) == 1
    assert min(row.score for row in rows[:2]) > max(
        row.score for row in rows[2:]
    ) + math.log10(2)


def test_rare_word_tables_scale_with_vocabulary_while_head_stays_bounded(spark):
    texts = [
        " ".join(f"w{doc_id}x{i}ing" for i in range(10_000)) for doc_id in range(60)
    ]
    small, large = (
        train_language_model(
            make_texts_df(spark, texts[:n]), common_words=5000, steps=0
        )
        for n in (1, 60)
    )
    assert len(pickle.dumps(large.head)) < len(pickle.dumps(small.head)) + 1000
    assert (
        large.distinct_tokens
        == 600_001
        == large.rare.words.count() + len(large.head.tree.keys)
    )
    assert (
        sum(len(stripe["values"]) // 2 for stripe in large.rare.weights.collect())
        >= 4 * large.distinct_tokens
    )
    # All these words share a suffix, which must not skew the shards.
    assert (
        max(row["count"] for row in large.rare.words.groupBy("shard").count().collect())
        < 600_000 / 6
    )


def test_counts_are_exact_for_edge_case_long_and_duplicate_texts_with_mostly_rare_words(
    spark, as_if_huge
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000, "abc"),
        generate_text(2, 50),
        generate_text(2, 50),
        *EDGE_CASE_TEXTS[:5],
        generate_text(3, 500, "abcd"),
    ]
    docs = make_texts_df(spark, texts)
    model = train_language_model(
        docs.where("doc_id < 14"), common_words=20, table_bits=10
    )
    scored = score_texts(with_colliding_columns(docs.union(docs), "score"), model)
    rows = sorted(collect_and_check_collisions(scored), key=lambda row: row.doc_id)
    expected = sql_frequency_scores(
        [dict(doc_id=i, text=text, held_out=i >= 14) for i, text in enumerate(texts)]
    )
    assert len(rows) == 2 * len(texts) and len(model.head.tree.keys) <= 20
    for row, (doc_id, _, *metrics) in zip(rows, sorted(expected * 2)):
        assert [
            row.n_tokens,
            row.n_known,
            model.train_tokens,
            row.base_score,
        ] == pytest.approx(metrics, rel=1e-9)
        assert row.doc_id == doc_id and -math.inf < row.score < 0


def test_empty_training_set_gives_finite_scores(spark):
    text_df = make_texts_df(spark, ["two words"]).select("text")
    (row,) = score_texts(
        text_df, train_language_model(make_texts_df(spark, [])), keep_text=False
    ).collect()
    assert row[:-1] == (3, 0, 0) and -math.inf < row.score < 0


def test_outperforms_unigram_baseline_on_realistic_held_out_documents(
    spark, medium_dir
):
    docs = read_table_rows(medium_dir, "documents")
    docs = [
        doc | {"held_out": zlib.crc32(b"%d" % doc["doc_id"]) % 10 == 0} for doc in docs
    ]
    result = queries.language_model_scores(spark, medium_dir)
    assert_rows(result.select(*BASE_COLUMNS), sql_frequency_scores(docs))
    assert_rows(result.select(*BASE_COLUMNS), reference_frequency_scores(docs))
    held_out = result.where("held_out").toPandas()
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.8
