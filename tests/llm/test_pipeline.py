"""The corpus pipeline as a whole, on small made-up tables with odd rows."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, epoch int"


def run_over(spark, folder, documents, items):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, tmp_path):
    """Two invented languages; copies and a quoted benchmark passage are put in on purpose."""
    rng = random.Random(4)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(200)]
             for lang, letters in (("en", "abcdefgh"), ("fr", "éèklmnop"))}
    texts = [" ".join(rng.choices(words[lang], k=120)) for lang in ("en", "fr") * 20]
    passage = " ".join(rng.choices(words["en"], k=20))
    rows = [(i, text, ("en", "fr")[i % 2], "web", len(text), None) for i, text in enumerate(texts)]
    odd = [(100, texts[0], "en", "web", None, None),  # an exact copy; the larger id stays
           (101, texts[2] + " added", None, None, None, 7),  # a near copy; the smaller id stays
           (102, f"{texts[4][:300]} {passage.upper()}", "en", "web", None, None),
           (103, None, "en", "web", None, None), (104, "", None, "web", None, None),
           (105, "12 34 ?!", "fr", None, None, None), rows[6], (None, texts[1][::-1], None, None, None, None)]
    result = run_over(spark, tmp_path, rows + odd, [(1, passage), (2, None), (None, "")])
    assert result.columns[:6] == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    drawn = [r["doc_id"] for r in result.select("doc_id").collect()]
    assert set(drawn) <= {None, *range(1, 40), 100}
    # each text has 120 words, and each of three leaves ends with the text that reaches its budget
    assert 41 <= len(drawn) <= 44 and len(set(drawn)) >= 37


def test_no_documents(spark, tmp_path):
    assert run_over(spark, tmp_path, [], []).count() == 0
