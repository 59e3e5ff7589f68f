from collections import Counter

import regex

from rimelake.llm.language import fit_language_profiles
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    prose,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

# Syllables used to generate text in synthetic languages.
LANGUAGE_SYLLABLES = {
    "en": SYLLABLES,
    "de": "sch ung ei ver ü ta an keit".split(),
    "ru": "ст но ва ри по ль".split(),
    "hi": "का ने री मु सो".split(),
}


def profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower()):
            padded = f" {word} "
            counts.update(word)
            counts.update(
                padded[start : start + n]
                for n in (2, 3)
                for start in range(len(padded) - n + 1)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force_language(text, profiles, size):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_profile = profile([text], 40)
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(g) - rank) if g in lang_profile else size
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (size * len(doc_profile))


def sample(seed, docs_per_language, n_words):
    return [
        (n, prose(f"{seed} {n}", n_words, syllables), lang, "web")
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(docs_per_language)
    ]


def test_predictions_and_scores_match_brute_force(spark):
    rows = [
        *sample("train", 10, 30),
        *make_edge_case_documents(),
        (1, "12 + 3!", "zz", "web"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    profiles = {
        lang: profile([r[1] for r in rows if r[2] == lang], 90)
        for lang in LANGUAGE_SYLLABLES
    }
    result = (
        fit_language_profiles(docs, 90)
        .identify(docs, 40)
        .select("doc_id", "lang_pred", "score")
    )
    assert_rows_equal(
        result,
        [
            (doc_id, *brute_force_language(text, profiles, 90))
            for doc_id, text, *_ in rows
        ],
    )


def test_identifies_language_of_short_unseen_texts(spark):
    profiles = fit_language_profiles(documents(spark, sample("train", 20, 80)))
    predictions = records(profiles.identify(documents(spark, sample("test", 50, 6))))
    assert sum(row["lang"] == row["lang_pred"] for row in predictions) >= 0.98 * len(
        predictions
    )


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    docs = documents(spark, [(1, "same", "b", None), (2, "same", "a", None)])
    assert_rows_equal(
        fit_language_profiles(docs).identify(docs).select("lang_pred", "score"),
        [("a", 1.0)] * 2,
    )
    untrained = fit_language_profiles(docs.limit(0))
    assert_rows_equal(
        untrained.identify(docs).select("lang_pred", "score"), [("und", 0.0)] * 2
    )
