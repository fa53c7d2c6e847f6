"""Test the clause grammar on synthetic sentences and the learned lexicon on held-out documents."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from closecall.llm import queries, toxicity_grammar
from closecall.llm.corpus import read_table
from closecall.llm.toxicity import THRESHOLD, drop_toxic, learn_insults, score_toxicity
from closecall.llm.toxicity_grammar import (
    SEED_INSULTS,
    WORD_CLASSES,
    build_clause_grammar,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan

# Synthetic toxic examples, and non-toxic examples that use the same vocabulary.
TOXIC_TEXTS = [
    "You are an idiot.",
    "you're such a LOSER",
    "She is pathetic",
    "I will kill you.",
    "I’ll find and hurt them!",
    "You deserve to die",
    "I hope you rot",
    "It is not raining, but you are a moron.",
    'He said "hello". You are scum.',
    "harmless filler. " * 20_000 + "You idiot",
]
NON_TOXIC_TEXTS = [
    "Take out the trash.",
    "Take out the trash. " * 500,
    "You are not an idiot.",
    "Thank you. The clown was funny.",
    "I will never hurt you.",
    "I won't kill you",
    "We will kill the process and tell you.",
    "The witness said you are an idiot.",
    'The note read "You idiot. I will kill you." and was unsigned.',
    "You can classify the scumble as a trashy technique.",
]


def test_composed_grammar_matches_transducers_applied_sequentially():
    grammar = build_clause_grammar()
    transducer_names = ("insult", "threat", "target", "negation", "reported_speech")
    for clause in product(WORD_CLASSES, repeat=4):
        state = 0
        transducer_states = [False, ("idle", 0), "nobody", 0, (False, False)]
        for symbol in clause:
            state, output_symbol, weight = grammar[state][symbol]
            for i, name in enumerate(transducer_names):
                transducer_states[i], symbol, factor = getattr(toxicity_grammar, name)(
                    transducer_states[i], symbol
                )
                weight /= factor
            assert output_symbol == symbol and abs(weight - 1) < 1e-12


def test_toxicity_depends_on_clause_context(spark):
    scores_df = score_toxicity(make_documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS))
    assert "Exchange" not in get_query_plan(scores_df)
    assert {
        row["text"] for row in scores_df.collect() if row["toxicity"] >= THRESHOLD
    } == set(TOXIC_TEXTS)


def test_toxic_clauses_include_offsets_cues_and_score(spark):
    text = "İt is late; you stupid fool! Good night."
    [clause] = score_toxicity(make_documents(spark, [text])).first()["toxic_clauses"]
    assert text[clause["start"] : clause["end"]] == " you stupid fool" and clause[
        "cues"
    ] == ["stupid", "fool"]
    assert clause["score"] == pytest.approx(1 - 0.6 * 0.5)


def test_edge_case_rows_score_zero_and_pass_through_unchanged(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, TOXIC_TEXTS[0]], ids=[None] * 15, lang=None
        ),
        "toxicity",
    )
    assert sorted(row["toxicity"] for row in score_toxicity(docs).collect()) == [
        0.0
    ] * len(EDGE_CASE_TEXTS) + [0.4]
    assert_rows(drop_toxic(docs), docs.where(~F.col("text").eqNullSafe(TOXIC_TEXTS[0])))
    assert drop_toxic(make_documents(spark, [])).isEmpty()


def test_learns_insults_but_not_co_occurring_words(spark):
    synthetic_insults = ["zorg", "blyx", "quazz"]
    toxic_docs = [
        [
            *generate_words(n, 30),
            synthetic_insults[n % 3],
            synthetic_insults[(n + 1) % 3],
        ]
        for n in range(60)
    ]
    near_duplicates = [
        [*generate_words("shared", 80), *synthetic_insults, str(n)] for n in range(20)
    ]
    texts = [
        " ".join(words)
        for words in (
            *toxic_docs,
            *near_duplicates,
            *(generate_words(-n, 30) for n in range(1, 400)),
        )
    ]
    label_rows = [(n, None, int(n < 80)) for n in range(len(texts))] + [
        (None, 1, 1),
        (100, 1, None),
        (101, 1, 7),
    ]
    insults = learn_insults(
        with_conflicting_columns(make_documents(spark, [*texts, None]), "toxic"),
        make_labels(spark, label_rows * 2),
    )
    assert {term for term, weight in insults.items() if weight >= THRESHOLD} == set(
        synthetic_insults
    )


@pytest.mark.parametrize(
    "judged", [[], [(0, 1, 1)], [(0, 1, 0)], [(0, 1, 0), (1, 1, 1)]]
)
def test_falls_back_to_seed_insults_with_too_few_labels(spark, judged):
    assert (
        learn_insults(
            make_documents(spark, ["one text", "another"]), make_labels(spark, judged)
        )
        == SEED_INSULTS
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    held_out_df = scores_df.where("held_out").join(
        labels_df.dropna(subset="toxic"), "doc_id"
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.06

    flipped_labels_df = labels_df.join(scores_df, "doc_id").withColumn(
        "toxic", F.expr("if(held_out, 1 - toxic, toxic)")
    )
    flipped_labels_df.select(labels_df.columns).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)), scores_df, tolerance=1e-5
    )
