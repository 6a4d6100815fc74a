"""Languages of texts that the model has not seen."""

from __future__ import annotations

import random

from mrrkit.llm.language import keep_identified, language_column, train_language_model

WORDS = {
    "en": "the and of that with have this from they which would there their what about people into year your good some".split(),
    "de": "der die und nicht mit sich auf für ist dem ein eine als auch werden nach noch über zwischen müssen schön".split(),
    "fr": "le la les des est pas pour dans qui avec sur plus tout être même où très après leur années été".split(),
}


def say(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def test_learns_languages(spark, make_docs, odd_docs, no_docs):
    rng = random.Random(0)
    langs = [lang for lang in WORDS for _ in range(80)]
    labelled = make_docs([say(rng, lang, rng.randrange(3, 60)) for lang in langs], langs)
    model = train_language_model(labelled)
    assert model.languages == ["de", "en", "fr"]
    unseen = [(lang, model.predict(say(rng, lang, 8))) for lang in WORDS for _ in range(100)]
    assert sum(lang == found for lang, (found, _) in unseen) >= 285
    assert all(0 <= score <= 1 for _, (_, score) in unseen)

    found = odd_docs.select("text", language_column("text", model).alias("f")).collect()
    for row in found:
        assert (row.f.lang == "und") == (not any(map(str.isalpha, row.text or "")))
    kept = keep_identified(labelled, model)
    assert kept.columns == labelled.columns and kept.count() >= 0.99 * labelled.count()
    assert keep_identified(odd_docs, model).filter("text IS NULL OR text = ''").count() == 0
    assert keep_identified(no_docs, model).count() == 0


def test_without_labels_nothing_is_learned_or_rejected(odd_docs, make_docs):
    model = train_language_model(make_docs(["some text", None], [None, "en"]))
    assert model.predict("some text") == ("und", 0.0)
    assert keep_identified(odd_docs, model).count() == odd_docs.count()
