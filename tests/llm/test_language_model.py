from pyspark.sql import functions as F

from clickwise.llm.language_model import score_texts


def test_long_unseen_words_are_less_likely_the_longer_they_are(spark):
    word = "xq7zk9vj" * 50
    docs = spark.createDataFrame([(0, "some words to learn from"), (1, word), (2, word * 2), (3, word * 4)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") == 0).collect()}
    assert scores[1] < -400
    assert 1.9 < scores[2] / scores[1] < 2.1 and 1.9 < scores[3] / scores[2] < 2.1
