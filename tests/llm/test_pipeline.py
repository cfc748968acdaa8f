"""Stages of the corpus pipeline on made-up rows."""

from pyspark.sql import functions as F

from corpus_pipeline import known_language
from stepgate.llm.language import fit_tagger, language_of


def test_unlabelled_texts_stay(spark, texts):
    docs = texts([(1, "some clean words"), (2, "12 ²_!"), (3, None), (4, ""), (None, "é")]).withColumn("lang", F.lit(None).cast("string"))
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["some clean words", "é"]


def test_evenly_switching_text_stays(spark):
    spoken = {"en": "the house and this water with", "de": "das haus und dieses wasser mit", "fr": "la maison et cette eau avec"}
    rows = [(k, f"{words} " * 20, lang) for k, (lang, words) in enumerate([*spoken.items()] * 4)]
    rows += [(100, " ".join(f"{words} " * 5 for words in spoken.values()), None), (101, "12 ²_!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = docs.where("doc_id = 100").select(language_of(F.col("text"), fit_tagger(docs)).score).first()[0]
    assert mixed < 0.4
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [*range(12), 100]
