"""Tests for lexicon matching and learning. The insults and their obfuscations are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.llm import queries
from gaugeflow.llm.lexicon import ENGLISH_INSULTS, Lexicon, LexiconMatcher
from gaugeflow.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import corpus, random_text, with_extra_values
from tests.support import assert_rows_equal, make_df, collect_sorted_rows, to_pandas

LABEL_SCHEMA = "doc_id bigint, toxic int"
MATCHER = LexiconMatcher(ENGLISH_INSULTS)


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You LOSER!!", ["loser"]),
        ("5tup1d 1o53r", ["loser", "stupid"]),
        ("ѕсum and MΟRОNS", ["moron*", "scum"]),
        ("ｓｔｕｐｉｄ id​iot", ["idiot*", "stupid"]),
        ("b@stard, $cum @loser a$$hole", ["asshole", "bastard", "loser", "scum"]),
        ("shut,\n  up", ["shut up"]),
        ("closer to an oxymoron", []),
        ("pond scum is idiot-proof", []),
        ("pond scum scum", ["scum"]),
    ],
)
def test_matches_obfuscated_terms_and_respects_exceptions(text, terms):
    assert MATCHER.assess(text)[2] == terms


def test_numbers_are_not_decoded_as_leetspeak():
    matcher = LexiconMatcher(Lexicon({"sot": 1.0}))
    assert [matcher.assess(text)[2] for text in ("507", "s07")] == [[], ["sot"]]
    assert LexiconMatcher(Lexicon({})).assess("anything")[1] == 0


@given(st.lists(st.sampled_from(["a", "ab", "b", "c"]), max_size=12))
def test_automaton_matches_naive_scan(words):
    lexicon = Lexicon(
        {"a*": 1.0, "ab": 2.0, "b c": 4.0, "c": 8.0}, exceptions=["a b c", "c a"]
    )
    expected = 0.0
    for n, word in enumerate(words):
        in_exception = any(
            words[max(start, 0) : start + 3] == ["a", "b", "c"]
            for start in (n - 2, n - 1, n)
        )
        in_exception |= any(
            words[max(start, 0) : start + 2] == ["c", "a"] for start in (n - 1, n)
        )
        phrase_weight = 4.0 * (words[n : n + 2] == ["b", "c"])
        expected += (
            0
            if in_exception
            else {"a": 1.0, "ab": 2.0, "b": phrase_weight, "c": 8.0}[word]
        )
    assert (
        sum(weight for weight, _ in LexiconMatcher(lexicon).matches(words)) == expected
    )


def test_scores_full_text_of_every_row_normalized_by_length(spark):
    insults = "idiot loser moron"
    filler = "fine " * 100_000
    clean = [
        (1, None),
        (2, ""),
        (3, filler + insults),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
    ]
    toxic = [(4, insults), (None, insults), (5, filler + f"{insults} " * 1000)]
    documents = corpus(spark, clean + toxic)
    scores_df = score_toxicity(documents)
    predictions_df = scores_df.selectExpr(
        "doc_id", "score >= 0.7", "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        predictions_df, [(row[0], row in toxic, True) for row in clean + toxic]
    )
    assert_rows_equal(drop_toxic(documents), with_extra_values(clean))


def test_learns_new_toxic_terms_and_stems(spark, chance):
    def make_text(is_toxic):
        return (
            random_text(chance, 40)
            + is_toxic * f" grobble zark{random_text(chance, 1)}"
        )

    rows = [(n, make_text(n % 8 == 0)) for n in range(240)]
    duplicate_text = random_text(chance, 30) + " grobble"
    rows += [(n, duplicate_text) for n in range(240, 480, 8)] + [
        (None, "fine"),
        (481, None),
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(500)] + [(None, 1), (1, None), (0, 0)]
    matcher = LexiconMatcher(
        learn_lexicon(corpus(spark, rows), corpus(spark, labels, LABEL_SCHEMA))
    )
    assert (
        matcher.assess(make_text(True))[0] > 0.9
        and matcher.assess(make_text(False))[0] < 0.1
    )
    assert matcher.assess("zarkish")[2] == ["zark*"]
    assert len(matcher.assess(duplicate_text)[2]) == 1


def test_empty_input_returns_seed_lexicon_and_no_rows(spark):
    documents = corpus(spark, [])
    assert learn_lexicon(documents, make_df(spark, [], LABEL_SCHEMA)) == ENGLISH_INSULTS
    assert (
        collect_sorted_rows(score_toxicity(documents))
        == collect_sorted_rows(drop_toxic(documents))
        == []
    )


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    """Recall is limited because about 6% of documents labelled toxic are junk with no toxic words left."""
    snapshot_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, snapshot_dir).where("held_out")
    predictions = to_pandas(
        scores_df.join(queries.read_table(spark, snapshot_dir, "labels"), "doc_id")
    )
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.92
    assert predictions.predicted[predictions.toxic == 0].mean() <= 0.005
