import unicodedata
from base64 import b64encode
from collections import Counter
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from starmill.errors import ConfigurationError
from starmill.llm import queries, stages
from starmill.llm.language import (
    identify_language,
    filter_known_languages,
    fit_profiles,
)
from starmill.session import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, words

SYLLABLES = {
    "aa": "ka ki ko ta ti to",
    "bb": "schö ung ber ein ka",
    "cc": "ра ни ст ов ко",
}
LABELLED = [
    (lang, " ".join(words(seed, 60, syllables)))
    for lang, syllables in SYLLABLES.items()
    for seed in range(5)
]


def build_ngram_profile(text: str, size: int) -> list[str]:
    letters = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" and c < "\U00040000" else " "
        for c in text
    )
    padded_words = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def learn_profiles_from_rows(spark, rows=LABELLED, **options):
    return fit_profiles(
        create_local_df(spark, rows, "lang string, text string").repartition(3),
        **options,
    )


def test_scores_match_reference_out_of_place_distance(spark):
    size = 40
    reference_profiles = {
        lang: build_ngram_profile(
            " ".join(t for label, t in LABELLED if label == lang), size
        )
        for lang in SYLLABLES
    }
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(words(9, count, syllables))
            for syllables in SYLLABLES.values()
            for count in (1, 5, 300)
        ),
    ]
    profiles = learn_profiles_from_rows(
        spark, [*LABELLED, (None, "unlabelled"), ("aa", None)], size=size
    )
    rows = collect_by_id(
        identify_language(create_documents_df(spark, enumerate(texts)), profiles)
    )
    for doc_id, text in enumerate(texts):
        doc_profile = build_ngram_profile(text or "", size)
        distances = {
            lang: sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else size
                for rank, ngram in enumerate(doc_profile)
            )
            for lang, ngrams in reference_profiles.items()
        }
        nearest_lang = min(distances, key=distances.get)
        expected = (
            (
                nearest_lang,
                pytest.approx(1 - distances[nearest_lang] / (size * len(doc_profile))),
            )
            if doc_profile
            else ("und", 0)
        )
        assert (rows[doc_id].lang_pred, rows[doc_id].score) == expected


def test_prediction_accuracy_on_held_out_documents(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir).where("held_out")
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    labelled_df = predictions_df.join(queries.documents(spark, data_dir), "doc_id")
    count, accuracy = labelled_df.agg(F.count("*"), avg(is_correct)).first()
    assert count > 200 and accuracy > 0.98


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark):
    docs = create_documents_df(
        spark, enumerate([LABELLED[0][1], "αυτό είναι ελληνικά", "123 456", None])
    )
    assert [
        row.doc_id
        for row in filter_known_languages(
            docs, learn_profiles_from_rows(spark)
        ).collect()
    ] == [0]


def test_language_is_undetermined_without_training_labels(spark):
    row = identify_language(
        create_documents_df(spark, [(1, "some words")]),
        learn_profiles_from_rows(spark, [(None, "some words")]),
    ).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_rows = [("zz", "same words"), ("mm", "same words")]
    assert identify_language(
        create_documents_df(spark, [(1, "same words")]),
        learn_profiles_from_rows(spark, tied_rows),
    ).first()[2:] == ("mm", 1.0)
    with pytest.raises(ConfigurationError):
        learn_profiles_from_rows(spark, max_languages=2)


def test_filter_keeps_texts_with_large_character_set_with_or_without_labels(spark):
    characters = [chr(0x4E00 + i) for i in range(3000)]
    weights = [1 / (i + 10) for i in range(3000)]
    texts = [
        "".join(Random(seed).choices(characters, weights, k=20 + 10 * seed))
        for seed in range(100)
    ]
    docs = create_documents_df(spark, enumerate([*texts, "123"]))
    for lang in ("zh", None):
        assert filter_known_languages(
            docs, learn_profiles_from_rows(spark, [(lang, text) for text in texts])
        ).count() == len(texts)


def test_filter_drops_gibberish_and_unknown_language_in_known_script_but_keeps_chinese(
    spark, data_dir
):
    # The Chinese, Polish and gibberish texts are synthetic test data.
    characters = [chr(0x4E00 + i) for i in range(3000)]
    weights = [1 / (i + 10) for i in range(3000)]
    chinese_texts = [
        "".join(Random(seed).choices(characters, weights, k=20 + 10 * seed))
        for seed in range(100)
    ]
    unknown_texts = [
        "".join(Random(1).choices(ascii_lowercase + " " * 5, k=900)),
        b64encode(Random(2).randbytes(900)).decode(),
        "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby zobaczyć zachód słońca. Pogoda była piękna, "
        "więc zostaliśmy tam do późnej nocy i rozmawialiśmy o wszystkim, co wydarzyło się w zeszłym tygodniu.",
    ]
    labelled_rows = [
        tuple(row)
        for row in queries.documents(spark, data_dir).select("lang", "text").collect()
    ]
    rows = [
        *labelled_rows,
        *(("zh", text) for text in chinese_texts),
        *product((None, "en"), unknown_texts),
    ]
    filtered_df = stages.filter_languages(
        create_local_df(spark, rows, "lang string, text string")
    )
    assert Counter(rows) - Counter(map(tuple, filtered_df.collect())) == Counter(
        product((None, "en"), unknown_texts)
    )


def test_filter_keeps_text_meeting_threshold_of_non_nearest_language(spark):
    profiles = learn_profiles_from_rows(spark)
    docs = create_documents_df(
        spark, [(1, f"{LABELLED[0][1]} {LABELLED[1][1]} {LABELLED[-1][1][:60]}")]
    )
    assert identify_language(docs, profiles).first().lang_pred == "aa"
    for score, expected_count in ((0.1, 1), (1.0, 0)):
        typical_scores = {"aa": 1.0, "bb": 1.0, "cc": score}
        assert (
            filter_known_languages(
                docs, profiles, typical=typical_scores, min_share=1
            ).count()
            == expected_count
        )
