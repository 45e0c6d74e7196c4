from pagetally.llm.quality import keep_good, score, train


def examples(spark):
    """Made-up texts: plain sentences are good, shouted ones bad, half of each told to the classifier."""
    words = "the river runs past old stone houses and slow green fields under a wide pale sky".split()
    rows = []
    for i in range(120):
        text = " ".join(words[(i * 7 + j * (i % 5 + 1)) % len(words)] for j in range(8 + i % 30))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! ") + "!!", int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_held_out_texts_are_told_apart(spark):
    docs = examples(spark)
    scored = score(docs.where("doc_id >= 60"), train(docs.where("doc_id < 60"))).collect()
    assert len(scored) == 60 and all((r.score >= 0.5) == r.label for r in scored)


def test_odd_texts_and_labels(spark, odd_docs):
    docs = examples(spark)
    odd_labels = spark.createDataFrame([(500, None, 1), (501, "", 0), (502, "x", None), (503, "y", 7)], docs.schema)
    classifier = train(docs.union(odd_labels).union(docs.limit(5)))
    scores = {r.doc_id: r.score for r in score(odd_docs, classifier).collect()}
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2]  # no words, whether null, empty or blank
    kept = keep_good(odd_docs, classifier, 0.0)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert keep_good(odd_docs.where("false"), classifier).collect() == []


def test_without_examples_every_text_scores_one_half(spark):
    docs = examples(spark)
    assert {r.score for r in score(docs, train(docs.where("false"))).collect()} == {0.5}
