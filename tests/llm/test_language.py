from clickwise.llm.language import fit_language, identify_language


def test_a_rare_language_is_learned_beside_frequent_ones_and_copies(spark):
    texts = [("en", f"the weather was fine on day {k} of the week") for k in range(4000)]
    texts += [("de", "das Wetter war an diesem Tag sehr schön")] * 4000
    texts += [("fi", f"sää oli kaunis viikon päivänä {k}") for k in range(5)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id long, lang string, text string")
    model = fit_language(docs, sample=60)
    assert model.languages == ["de", "en", "fi"]
    found = identify_language(docs.where("doc_id % 1000 = 0 or lang = 'fi'"), model).join(docs, "doc_id")
    assert found.where("lang_pred != lang").count() == 0
