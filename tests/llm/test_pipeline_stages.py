"""Stages on tables with repeated ids and with columns that bear the operators' own names. All texts are made up."""

import pytest

from starforge.llm import passages, quality_votes, simhash, toxicity
from starforge.llm.labelled import labelled_texts
from starforge.llm.toxicity import Restorer, Scorer

NAMES = ["toxicity", "quality", "_toxicity", "_quality", "passages", "_doc", "row", "version", "id"]


@pytest.fixture
def clashing(spark, documents):
    copy = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(1, copy), (2, copy), (2, "a text of its own that shares its number"), (3, None), (4, "")]
    docs = documents(rows)
    for name in NAMES:
        docs = docs.selectExpr("*", f"'{name}' AS {name}")
    return docs


def test_columns_survive_every_stage(spark, clashing):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id bigint, quality int, toxic int")
    for kept in (toxicity.keep_clean(clashing, labels, 0.3), quality_votes.keep_good(clashing, labels, 0.0),
                 passages.drop_repeats(clashing, 13), simhash.keep_first_of_each_group(clashing, 4, 4)):
        assert kept.columns == clashing.columns
        assert all(r[name] == name for r in kept.collect() for name in NAMES)


def test_a_text_that_shares_its_id_with_a_copy_stays(clashing):
    kept = simhash.keep_first_of_each_group(clashing, 4, 4).collect()
    assert sorted((r.doc_id, (r.text or "")[:5]) for r in kept) == [(1, "one t"), (2, "a tex"), (3, "")]


def test_samples_keep_their_bound(spark, documents):
    docs = documents([(i % 20, f"text {i}") for i in range(400)])
    labels = spark.createDataFrame([(i % 20, i % 2) for i in range(60)], "doc_id bigint, toxic int")
    assert labelled_texts(docs, labels, "toxic", 10).count() == 10


def test_an_insult_in_joined_words_counts_at_any_length(documents):
    restorer = Restorer(toxicity.character_counts(documents([(1, "river stone idiot clean water " * 50)])))
    scorer = Scorer({"idiot": 0.9}, restorer)
    scores = [scorer.word("river" * n + "idiot" + "river" * n) for n in (1, 3, 19, 20, 60)]
    assert scores == [0.9] * 5
    assert scorer.word("riverstone") == 0
