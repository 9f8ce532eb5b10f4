"""Held-out accuracy of the quality classifier and the language model, on made-up texts."""

import random

from creditscope.llm import language, quality


def invented_texts(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8)))
    rows = []
    for k in range(n):
        words = [word() for _ in range(rng.randint(20, 120))]
        good = int(rng.random() < 0.7)
        if not good:
            words = rng.choice([[w + "%%%" for w in words], [words[0]] * len(words), [f"{w} |" for w in words]])
        rows.append((k, " ".join(words), good))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = invented_texts(900, 1)
    docs = spark.createDataFrame([(k, t, None) for k, t, _ in rows] + [(-1, None, 1.0), (-2, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, g) for k, _, g in rows[:600]] + [(None, 1), (5, None), (10**6, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model)
    assert sorted(scored.columns) == sorted(docs.columns)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert len(score) == 902 and all(0 <= s <= 1 for s in score.values()) and score[-1] == score[-2]
    assert sum((score[k] >= 0.5) == g for k, _, g in rows[600:]) >= 0.97 * 300
    kept = quality.drop_poor(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {k for k, s in score.items() if s >= 0.5}


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5]
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_language_evidence_is_fused(spark):
    rng = random.Random(3)
    letters = {"aa": "abcde", "bb": "fghij"}
    prose = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    docs = spark.createDataFrame([(prose(lang, 50), lang) for lang in letters for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    page = lambda host, declared, text: (f"http://{host}/", f'<html lang="{declared}"><script>fghij fghij</script><p>{text}</p>')
    pages = [page(f"h{k % 3}.{lang}.net", lang, prose(lang, 20)) for k in range(40) for lang in letters]
    odd = [page("h1.aa.net", "bb", prose("aa", 40)),   # wrong markup
           page("h9.bb.net", "", ""),                  # only the domain speaks
           page("new.com", "aa", ""),                  # only the markup speaks
           (None, None), ("junk", "")]
    table = spark.createDataFrame([(k, *p, "x") for k, p in enumerate(odd + pages)], "page_id long, url string, html string, lang string")
    model = language.fit_text_model(docs)
    found = {r.page_id: r for r in language.identify_languages(table, model).collect()}
    assert len(found) == len(odd + pages)
    assert [found[k].lang for k in range(3)] == ["aa", "bb", "aa"] and found[3].lang in letters
    assert found[1].text_lang is None and all(0.5 <= r.probability <= 1 for r in found.values())
    assert all(found[len(odd) + k].lang == ("aa", "bb")[k % 2] for k in range(len(pages)))
    assert language.identify_languages(table.limit(0), model).count() == 0
