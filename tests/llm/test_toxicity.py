"""Toxicity scoring tests. All insults and their obfuscated variants are synthetic test data."""

import random
import zlib

import pytest

from rosterlake.llm.folding import TextNormalizer
from rosterlake.llm.lexicon import Lexicon, LexiconMatcher
from rosterlake.llm.queries import toxicity_scores
from rosterlake.llm.toxicity import fit_lexicon, score_toxicity
from tests.helpers import collect_multiset, make_df, read_records
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_text,
)


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "!d!ot!!!",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "idio7$$$",
    ],
)
def test_normalizes_obfuscated_terms(disguise):
    assert (
        TextNormalizer()(f"You {disguise}, it's 2024: café!")
        == " you idiot it s 2024 café "
    )


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("an oxymoron, trashy", 0),
        ("Morons. TRASH", 3 + 2),
        ("moronic", 5),
        ("a trash-can and trash bags", 0),
        ("trash in the trash can", 2),
        ("go\n\naway, moron", 1 + 3),
    ],
)
def test_terms_match_whole_words_outside_exceptions(text, weight):
    lexicon = Lexicon(
        {"moron*": 3, "moronic": 5, "trash": 2, "go away": 1},
        ("trash can", "trash bag*"),
    )
    assert LexiconMatcher(lexicon).weigh(text)[0] == weight
    assert LexiconMatcher(Lexicon({}, ())).weigh(text)[0] == 0


def test_same_insult_scores_lower_in_longer_text(spark):
    docs_df = make_documents_df(
        spark,
        [(n, f"{generate_text(n, n)} you stup1d m0ron") for n in (5, 500, 50_000)],
    )
    short_score, medium_score, long_score = (
        row.score for row in score_toxicity(docs_df).orderBy("doc_id").collect()
    )
    assert short_score > 0.5 > long_score and short_score > medium_score > long_score


def test_edge_case_rows_score_low_and_edge_case_labels_yield_default_lexicon(
    spark, pairs
):
    docs_df = make_documents_df(spark, pairs)
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(0, 1), (1, 0), (None, 1), (30, 0), (30, None), (999, 1)],
    )
    assert fit_lexicon(docs_df, labels_df) == Lexicon()
    scored_df = score_toxicity(docs_df)
    assert_input_columns_preserved(
        scored_df, "lexicon_weight", "n_folded_words", "score"
    )
    assert scored_df.where("score BETWEEN 0 AND 0.1").count() == len(pairs)


def test_fit_lexicon_learns_new_terms_without_overfitting_to_near_duplicates(spark):
    def generate_toxic_text(seed):
        words = generate_text(seed, 120).split()
        for _ in range(3):
            words.insert(
                rng.randrange(120),
                rng.choice(["grob", "snargle"]) + rng.choice(["", "s", "ish"]),
            )
        return " ".join(words)

    rng = random.Random(1)
    base_text = (
        f"{generate_text(7, 100)} lighthouse keeper {generate_text(8, 100)} idiot"
    )
    toxic_texts = [
        *map(generate_toxic_text, range(100, 140)),
        *(apply_random_edits(base_text, n, 2) for n in range(60)),
    ]
    pairs = list(
        enumerate([*toxic_texts, *(generate_text(n, 120) for n in range(200, 600))])
    )
    labels_df = make_df(
        spark,
        "doc_id long, toxic boolean",
        [(doc_id, doc_id < len(toxic_texts)) for doc_id, _ in pairs],
    )
    lexicon = fit_lexicon(make_documents_df(spark, pairs), labels_df)

    unseen_texts = [
        generate_toxic_text(1),
        generate_toxic_text(2).replace("o", "0"),
        f"{generate_text(3, 50)} lighthouse keeper",
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(unseen_texts)), lexicon
    )
    assert set(collect_multiset(scored_df.where("score >= 0.5"), "doc_id")) == {
        (0,),
        (1,),
    }


def test_toxicity_query_meets_held_out_f1_threshold_without_label_leakage(
    spark, sample_tables, tmp_path
):
    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        (record["doc_id"], record["toxic"])
        for record in read_records(sample_tables, "labels")
    ]
    held_out = [
        (rows_by_id[doc_id].predicted, toxic)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    ]
    assert 2 * held_out.count((1, 1)) / sum(map(sum, held_out)) >= 0.8

    flipped_labels = [
        (doc_id, toxic ^ rows_by_id[doc_id].held_out) for doc_id, toxic in labels
    ]
    make_df(spark, "doc_id long, toxic long", flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    assert {
        row.doc_id: row for row in toxicity_scores(spark, str(tmp_path)).collect()
    } == rows_by_id
