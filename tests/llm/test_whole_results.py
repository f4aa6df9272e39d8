"""Cases in which text, documents or names were once lost or left; all people, numbers and texts are made up here."""

from __future__ import annotations

import pytest

import corpus_pipeline
from nightdesk.llm import compression_language, fuzzy_lines, phrase_index, simhash_groups, surrogates

CLASHING = "doc_id long, text string, lang string, key string, row string, _key string"


def test_surrogates_do_not_run_out(spark):
    taken = [("address", f"{a}.{b}.{c}.{d}") for a in range(1, 10) for b in range(1, 10) for c in range(1, 10) for d in range(1, 10)]
    made = surrogates.assign(spark.createDataFrame(taken, "kind string, value string"), b"key").collect()
    assert len({r.surrogate for r in made}) == len(made) == 6561 and not {r.surrogate for r in made} & {v for _, v in taken}


@pytest.mark.parametrize("text, gone", [
    ("Mrs. Ann Lee wrote. Ann Lee then left, and LEE came back. Leeway stays.", ["Ann", "Lee ", "LEE"]),
    ("Dr. John Smith met MRS. ANN LEE.", ["John", "Smith", "ANN", "LEE"]),
    ("Mr. 王小明 is here; 王小明走了", ["王小明"]),
    ("Ids 078-05-1120 and fe80::1:2af and +49 30 901820.", ["078", "1120", "fe80", "901820"]),
])
def test_every_mention_is_replaced(text, gone):
    new = {entity: surrogates.surrogate(*entity, b"key") for _, own in surrogates.entities(text) for entity in own}
    written = surrogates.replace(text, new)
    assert not any(g in written for g in gone)
    assert ("Leeway stays" in text) == ("Leeway stays" in written)


def test_notations_of_a_number_share_their_surrogate(spark):
    text = surrogates.pseudonymize(spark.createDataFrame([(1, "+1 212-555-0147 or 212-555-0147")], "doc_id long, text string"), b"key").first().text
    first, second = text.split(" or ")
    assert first == f"+1 {second}" and second != "212-555-0147"


def test_a_benchmark_is_sought_to_its_end(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "ITEMS_PER_PASS", 2)
    docs = spark.createDataFrame([(1, "one two three", "xx", "k", "r", "k"), (2, "four", "xx", "k", "r", "k")], CLASHING)
    items = spark.createDataFrame([(1, None), (2, "?"), (3, ""), (4, None), (5, "two three")], "item_id long, text string").coalesce(1)
    kept = phrase_index.without_passages_of(docs, items)
    assert [tuple(r) for r in kept.collect()] == [(2, "four", "xx", "k", "r", "k")] and kept.columns == docs.columns


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None, "k", "r", "k"), (2, None, None, "k", "r", "k")], CLASHING)
    assert compression_language.with_known_language(docs).exceptAll(docs).count() == 0
    assert compression_language.with_known_language(docs).count() == 2


def test_different_lines_with_the_same_hash_both_stay(spark):
    # Two lines made up so that their 64-bit hashes are equal.
    lines = ["the coun has met in town to votety board on the budget of a year", "oqvrwagi has met in town to voter{QXFv4? on the budget of a year"]
    docs = spark.createDataFrame([(n, line) for n, line in enumerate(lines + lines)], "doc_id long, text string")
    assert docs.selectExpr("xxhash64(text) as h").distinct().count() == 1
    assert {r.document.id: r.kept for r in fuzzy_lines.kept_lines(docs).collect()} == {0: [0], 1: [0]}


def test_columns_with_clashing_names_come_back(spark):
    words = "der die das und nicht auch eine mit dem wir haben heute sehr gut gegessen".split()
    rows = [(i, " ".join(words[i % 7:] + words[:i % 7]) + f" {words[i % 5]}", "de", f"k{i}", f"r{i}", f"_{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, CLASHING)
    for kept in (compression_language.with_known_language(docs), simhash_groups.one_of_each_group(docs)):
        assert kept.columns == docs.columns and kept.count() and kept.exceptAll(docs).count() == 0


def test_pipeline_keeps_what_is_clean(spark, tmp_path):
    english = "the river runs past old mills where people once ground their corn and sold it at small markets in spring".split()
    german = "der fluss läuft an alten mühlen vorbei wo leute früher ihr korn mahlten und es auf kleinen märkten verkauften".split()

    def text(words, n):
        return "\n".join(" ".join(words[(n * k + 3 * j) % len(words)] + str(n * k % 7 or "") for j in range(14)) + "." for k in range(1, 6))

    rows = [(n, text(english if n % 2 else german, n + 2), "en" if n % 2 else "de") for n in range(24)]
    passage = "a secret exam question asks which of these twelve quiet planets has rings"
    rows += [(90, rows[5][1], "en"), (91, f"{rows[7][1][:150]}\n{passage}", "en"), (92, None, "en")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert not kept & {90, 91, 92} and len(kept) >= 20
