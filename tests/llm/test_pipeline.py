"""Each stage of the document pipeline on small rows with columns named like those that the stages add."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopper_analytics.llm.storage import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "cleaned", "copies", "copy", "lang_pred", "carried", "doc"]
# Made-up texts in two languages, a near copy and a shared line.
ENGLISH = "the weather was cold and the people of the town stayed in their houses for most of the winter {}"
GERMAN = "das wetter war kalt und die leute der stadt blieben den winter über meistens in ihren häusern {}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, (ENGLISH if i % 2 else GERMAN).format(f"number {i * 7919} {i * 104729}"), "en" if i % 2 else "de", f"s{i % 3}") for i in range(60)]
    rows += [(60, "12 34", "en", "s0"), (61, None, None, None), (62, "A line that returns\nfirst own text of sixty-two", "en", "s1"), (63, "a line that RETURNS", "en", "s1")]
    long = " ".join(f"word{i}" for i in range(80))
    rows += [(70, long, "en", None), (71, long + " more", "en", None)]
    return spark.createDataFrame([(*row, len(row[1] or ""), "a", 7, "b", "c", 8, 9) for row in rows], ", ".join(
        f"{name} {kind}" for name, kind in zip(COLUMNS, ["long", "string", "string", "string", "long", "string", "int", "string", "string", "int", "int"], strict=True)
    ))


def check_others(docs, found):
    """Columns that the pipeline doesn't know come through unchanged."""
    assert found.columns == docs.columns
    assert found.where("cleaned <> 'a' OR copies <> 7 OR copy <> 'b' OR lang_pred <> 'c' OR carried <> 8 OR doc <> 9").count() == 0


def test_language_stage(spark, docs):
    found = corpus_pipeline.keep_identified(spark, docs.withColumn("lang", F.when(F.col("doc_id") > 3, F.col("lang"))), "")
    check_others(docs, found)
    langs = {row["doc_id"]: row["lang"] for row in found.collect()}
    assert {i: langs[i] for i in range(60)} == {i: "en" if i % 2 else "de" for i in range(60)}
    assert not {60, 61} & set(langs)


def test_line_stage(spark, docs):
    found = corpus_pipeline.drop_known_lines(spark, docs, "")
    check_others(docs, found)
    texts = {row["doc_id"]: (row["text"], row["n_chars"]) for row in found.collect()}
    assert set(range(72)) - set(range(64, 70)) - set(texts) == {61, 63}
    assert texts[62][0] == "A line that returns\nfirst own text of sixty-two" and texts[60] == ("12 34", 5)


def test_near_copy_stage(spark, docs):
    found = corpus_pipeline.keep_one_of_near_copies(spark, docs.where("doc_id >= 60"), "")
    check_others(docs, found)
    assert sorted(row["doc_id"] for row in found.collect()) == [60, 61, 62, 63, 70]


def test_mix_and_pack_stages(spark, docs):
    mixed = written(corpus_pipeline.mix(spark, docs, ""), "mixed")
    check_others(docs, mixed)
    assert mixed.groupBy("doc_id").count().where("count > 2").count() == 0 < mixed.count()
    assert corpus_pipeline.pack(spark, mixed, "").groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
