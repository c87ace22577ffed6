"""The corpus pipeline on a small made-up folder, with odd rows and clashing columns."""

import numpy as np

import corpus_pipeline
from loadatlas.llm import quality
from loadatlas.llm.quality import COMMON_WORDS


def _text(rng, n=400, words=COMMON_WORDS["en"].split()):
    """Made-up prose: common words with invented ones between them."""
    made = ["".join(rng.choice(list("abdeilmnorst"), rng.integers(3, 9))) for _ in range(n)]
    return " ".join(str(rng.choice(words)) if i % 5 < 2 else w for i, w in enumerate(made)) + "."


def test_stages_keep_rows_and_columns(spark, workdir):
    rng = np.random.default_rng(1)
    clean = [_text(rng) for _ in range(60)]
    rows = [(i, t, "en", i * 2, 0.5, f"own {i}") for i, t in enumerate(clean)]
    rows += [(100, clean[3], "en", 1, 0.5, "copy"), (100, _text(rng), "en", 1, 0.5, "same id"),
             (101, clean[59] + " more", "en", 1, 0.5, "near copy"), (5, clean[5], "en", 10, 0.5, "own 5"),
             (102, None, "en", 0, 0.5, "null"), (None, _text(rng), "en", 0, 0.5, "no id")]
    schema = "doc_id long, text string, lang string, n_chars long, score double, kept string"
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels.write.parquet(f"{workdir}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, workdir)
        assert left.columns == docs.columns
    assert sorted(r.kept for r in left.collect()) == sorted([f"own {i}" for i in range(60)] + ["same id", "no id"])
    assert all(r.score == 0.5 and r.n_chars == len(r.text) for r in left.collect())
    assert corpus_pipeline.run(spark, workdir).select("doc_id").distinct().count() == 62


def test_empty_table(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0


def test_languages_without_a_word_list_are_kept(spark):
    rng = np.random.default_rng(2)
    russian = [" ".join("".join(rng.choice(list("абвгдеиклмнорст"), rng.integers(2, 9))) for _ in range(80)) + "."
               for _ in range(20)]
    rows = [(t, "ru") for t in russian] + [(_text(rng), "en") for _ in range(20)] + [("#$%& " * 80 + "a b c d", "ru")]
    got = quality.apply_quality_rules(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert [r.kept for r in got] == [True] * 40 + [False]
