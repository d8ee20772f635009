"""Tests for the clause grammar and the supervised toxicity model. All abusive text is synthetic."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from martkit import scratch
from martkit.llm import queries
from martkit.llm.clause_grammar import ATTACK, SYMBOLS, Transducer
from martkit.llm.tables import read_corpus
from martkit.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, LONG_TEXT, SYLLABLES, generate_text

LABEL_SCHEMA = "doc_id bigint, label int"
WEIGHTS = st.sampled_from([0.5, 1.0, 2.0])
ARCS = st.tuples(st.integers(0, 2), st.sampled_from([0, 1, ATTACK]), WEIGHTS)
TRANSDUCERS = st.builds(
    Transducer,
    st.lists(
        st.lists(ARCS, min_size=len(SYMBOLS), max_size=len(SYMBOLS)),
        min_size=3,
        max_size=3,
    ),
    st.lists(WEIGHTS, min_size=3, max_size=3),
)


def collect_toxicity_scores(docs, model=ToxicityModel()):
    return [
        row.score for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ]


@given(TRANSDUCERS, TRANSDUCERS, st.lists(st.sampled_from(SYMBOLS), max_size=8))
def test_transducer_composition_matches_sequential_application(first, second, symbols):
    state, outputs, weights = 0, [], []
    for symbol in symbols:
        state, output, weight = first.arcs[state][symbol]
        outputs.append(output)
        weights.append(weight)
    sequential_weight = second.weigh(outputs, weights) * first.final_weights[state]
    assert first.then(second).weigh(symbols, [1.0] * len(symbols)) == sequential_weight


def test_scores_clauses_rather_than_keywords(docs_of):
    toxic = [
        "You are an IDIOT.",
        "I will hurt you",
        "That is not it. You idiot!",
        "He said hello; you are a “moron”",
        f"{LONG_TEXT}. You are such a loser",
    ]
    non_toxic = [
        "You are not an idiot.",
        "You aren’t stupid",
        "She reported that he called you an idiot.",
        "I will never hurt you",
        "Kill the process, then take out the old files.",
    ]
    flags = [
        score >= queries.TOXICITY_THRESHOLD
        for score in collect_toxicity_scores(docs_of(toxic + non_toxic))
    ]
    assert flags == [True] * len(toxic) + [False] * len(non_toxic)


def test_comma_or_but_ends_negation_scope_while_reported_speech_continues(docs_of):
    is_toxic = {
        "No, you idiot": True,
        "Well, well, I don't care, you moron,": True,
        "You are not an idiot": False,
        ", you are not slow but stupid": True,
        "Well, no, you are not an idiot, really": False,
        "She said, you idiot": False,
    }
    flags = [
        score >= queries.TOXICITY_THRESHOLD
        for score in collect_toxicity_scores(docs_of([*is_toxic]).coalesce(1))
    ]
    assert dict(zip(is_toxic, flags)) == is_toxic


def test_returns_matched_clauses_with_weights(docs_of):
    (row,) = score_toxicity(
        docs_of(["Fine. You total idiot! What a fool\nBye"])
    ).collect()
    assert list(map(tuple, row.clauses)) == [
        ("you total idiot", 1.5),
        ("what a fool", 0.3),
    ]


def test_learns_toxic_stem_without_overfitting_to_duplicate_documents(docs_of, frame):
    toxic = [
        f"{generate_text(i, 20)} grix{a} grix{a}{a}" for i, a in enumerate(SYLLABLES)
    ]
    toxic += [f"bystander {generate_text('copied', 20)} grixba grixde"] * 5
    non_toxic = [generate_text(("clean", i), 22) for i in range(100)]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + non_toxic))]
    model = train_toxicity_model(
        docs_of(toxic + non_toxic), frame(labels, LABEL_SCHEMA)
    )
    unseen_texts = [
        f"{generate_text('a', 20)} grixum grixor",
        f"bystander {generate_text('copied', 20)}",
    ]
    toxic_score, non_toxic_score = collect_toxicity_scores(docs_of(unseen_texts), model)
    assert non_toxic_score < 0.1 < 0.7 < toxic_score


def test_scores_are_unchanged_when_lexicon_exceeds_max_patterns(docs_of, frame):
    toxic = [
        f"{generate_text((a, i), 20)} {a}{a}xq" for a in SYLLABLES for i in range(3)
    ]
    texts = toxic + [generate_text(("clean", i), 21) for i in range(100)]
    docs = docs_of(texts)
    labels_df = frame(
        [(i, int(i < len(toxic))) for i in range(len(texts))], LABEL_SCHEMA
    )
    scores = collect_toxicity_scores(
        docs, train_toxicity_model(docs, labels_df, max_patterns=2)
    )
    assert min(scores[: len(toxic)]) > 0.7
    assert scores == collect_toxicity_scores(
        docs, train_toxicity_model(docs, labels_df)
    )


def test_dataframe_and_dict_lexicons_give_same_results(
    awkward_docs, docs_of, frame, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
    lexicon_dict = {"grix*": 0.9, "grixel": 0.01, "idiot": 0.4, "çeöl": 0.6}
    toxic_df = docs_of(["You grixum", "You grixel", "You idiot", "You moron"])
    docs = awkward_docs.unionByName(toxic_df, allowMissingColumns=True).drop("doc_id")
    lexicon_df = frame(list(lexicon_dict.items()), "pattern string, weight double")
    join_result_df, lookup_result_df = (
        score_toxicity(docs, ToxicityModel(lexicon))
        for lexicon in (lexicon_df, lexicon_dict)
    )
    assert collect_sorted_rows(join_result_df) == collect_sorted_rows(lookup_result_df)


def test_held_out_recall_meets_threshold(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    labeled_df = scores_df.join(read_corpus(spark, corpus_dir, "labels"), "doc_id")
    recalls = dict(
        labeled_df.groupBy("toxic").agg(expr("avg(int(predicted = toxic))")).collect()
    )
    assert recalls[0] >= 0.98 and recalls[1] >= 0.9


def test_handles_edge_case_documents_and_labels(awkward_docs, frame):
    labels = [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 1),
        (6, 0),
        (6, 1),
        (None, 1),
        (-1, None),
    ]
    scored_df = score_toxicity(
        awkward_docs, train_toxicity_model(awkward_docs, frame(labels, LABEL_SCHEMA))
    )
    assert scored_df.columns == [*awkward_docs.columns, "clauses"]
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3] < dict(scores)[5]


def test_empty_input_returns_untrained_model(docs_of, frame):
    assert (
        train_toxicity_model(docs_of([]), frame([(1, 1)], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert collect_toxicity_scores(docs_of([])) == []
