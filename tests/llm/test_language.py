"""Language identification: held-out accuracy and odd rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")) \
        .withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.train(docs.where("not held_out"), rows_per_language=100)
    right = language.predict(docs.where("held_out"), model, ["lang"]).select((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert right.agg(F.avg(right.columns[0])).first()[0] > 0.97


def test_odd_rows_and_stages(spark):
    texts = {"en": "the weather is nice and we walk through the old town", "de": "das wetter ist schön und wir gehen durch die stadt",
             "fr": "le temps est beau et nous marchons dans la vieille ville", "es": "hace buen tiempo y caminamos por la ciudad vieja"}
    rows = [(i, t, lang, 1.0) for i, (lang, t) in enumerate(list(texts.items()) * 5)]
    docs = spark.createDataFrame(rows + [(90, None, "en", 0.0), (91, "12 34 !?", "de", 0.0), (92, texts["fr"] * 3000, None, 0.0)],
                                 "doc_id bigint, text string, lang string, score double")
    model = language.train(docs)
    got = {r["doc_id"]: r for r in language.predict(docs, model, ["doc_id", "score"]).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 3, 90, 91, 92)] == ["en", "de", "fr", "es", "und", "und", "fr"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    kept = language.keep_identified(docs)
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == set(range(20)) | {92}
    empty = docs.limit(0)
    assert language.predict(docs, language.train(empty), ["doc_id"]).select("lang_pred").distinct().collect() == [("und",)]
    assert language.keep_identified(empty).collect() == []


# made-up texts: three related languages that share half of their words
SHARED = "casa de la vida es un mar no mas solo tempo canto luna porta"
OWN = {"es": "hacer noche siempre ciudad lluvia muchos ayer mejor pueblo hijo calle nunca",
       "it": "fare notte sempre citta pioggia molti ieri meglio paese figlio strada mai",
       "pt": "fazer noite sempre cidade chuva muitos ontem melhor povo filho rua jamais"}


def sentences(seed, count):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(SHARED.split(), k=10) + draw.choices(OWN[lang].split(), k=10)), lang)
            for i, lang in enumerate(list(OWN) * count)]


def test_three_languages_of_a_family(spark):
    schema = "doc_id bigint, text string, lang string"
    model = language.train(spark.createDataFrame(sentences(1, 40), schema))
    got = language.predict(spark.createDataFrame(sentences(2, 40), schema), model, ["lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.95 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_a_pair_is_separated_by_its_own_rows_alone():
    rows = sentences(3, 20)
    x, langs = np.stack([language.features(text) for _, text, _ in rows]), np.array([lang for _, _, lang in rows])
    classes, weight = language._against_each(x, langs)
    assert classes == ["es", "it", "pt"] and weight.shape == (language.FEATURES, 3)
    for i, pair in enumerate([("es", "it"), ("es", "pt"), ("it", "pt")]):
        of_two = np.isin(langs, pair)
        assert np.allclose(language._against_each(x[of_two], langs[of_two])[1][:, 0], weight[:, i], atol=1e-4)
