import random

from pyspark.sql import functions as F

from termwise.llm import language_id
from termwise.llm.language_id import identify_languages, train_trigrams
from termwise.llm.markup import declared_language, host, plain_text

WORDS = {"en": "the house and of with water street which they would".split(), "de": "das Haus und mit Wasser Straße welche würden nicht sich".split(),
         "fr": "la maison et avec l'eau rue laquelle être pas où".split()}


def sample(rng, language, n):
    return " ".join(rng.choices(WORDS[language], k=n))


def identify(spark, rows, model):
    records = spark.createDataFrame(rows, "id int, text string, language string, site string")
    return identify_languages(records, model, F.col("text"), F.col("language"), F.col("site"))


def test_held_out_accuracy_and_evidence_beside_the_text(spark):
    rng = random.Random(7)
    labelled = [(sample(rng, lang, rng.randint(3, 60)), lang) for lang in WORDS for _ in range(80)] + [("xx", None), (None, "en")]
    model = train_trigrams(spark.createDataFrame(labelled, "text string, lang string"))
    assert model[0] == ["de", "en", "fr"]
    rows = [(k, sample(rng, lang, rng.randint(2, 30)), None, f"a.{lang}") for k, lang in enumerate(list(WORDS) * 60)]
    rows += [(1000, "zz", "fr", "b.fr"), (1001, "zz", None, "new.de"), (1002, "1234 --- 5", "en", "a.en"), (1003, None, "en", "a.en"), (1004, "", None, None),
             (1005, sample(rng, "de", 9000), "en", "a.en"), (1006, "qxqvjk wqzxj kjqzx qjxwz " * 9, None, None)]
    found = identify(spark, rows, model)
    assert found.columns == ["id", "text", "language", "site", "_language", "confidence"]
    got = {r.id: r["_language"] for r in found.collect()}
    right = sum(got[k] == lang for k, lang in enumerate(list(WORDS) * 60))
    assert right >= 176
    assert (got[1001], got[1002], got[1003], got[1004], got[1005], got[1006]) == ("de", "und", "und", "und", "de", "und")


def test_texts_are_scored_once_for_the_counts(spark, monkeypatch):
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(language_id, "checkpointed", stored)
    identify(spark, [(1, "the", "en", None)], train_trigrams(spark.createDataFrame([("the", "en")], "text string, lang string")))
    assert plans[0].count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = train_trigrams(none)
    assert identify(spark, [(1, "the", "en", None)], model).first()["_language"] == "und"
    model = train_trigrams(spark.createDataFrame([("the", "en")], "text string, lang string"))
    assert identify(spark, [], model).count() == 0


def test_page_text_language_and_host(spark):
    page = """<!DOCTYPE html><html class=a xml:lang='DE-at'><head><title>A &amp; B</title><script>if (a<b) "</p>"</script></head>
    <body><!-- no --><p>one <b>two</b><br>three<p>1 < 2 <img alt="x">end<style>p{</style><!-- open"""
    assert plain_text(page) == "A & B\none two\nthree\n1 < 2 end"
    assert plain_text(None) == "" and len(plain_text("<" * 300_000 + "<p" * 100_000)) == 500_000
    rows = [(page, "HTTPS://www.A.example.Org:80/x"), ("<p lang=fr>", "no address"), (None, None)]
    got = spark.createDataFrame(rows, "html string, url string").select(declared_language(F.col("html")), host(F.col("url"))).collect()
    assert [tuple(r) for r in got] == [("de", "www.a.example.org"), (None, None), (None, None)]
