"""The whole pipeline on a small set of tables."""

import random

import corpus_pipeline
from tidewatch.llm.frames import read_table


def test_every_stage_takes_effect(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = read_table(spark, tables, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), name)
        assert docs.columns == columns
        now = docs.count()
        assert 0 < now <= before and (now == before) == (name == "line_dedup"), name
        before = now
    mixed = corpus_pipeline.mix(spark, docs, tables)
    assert mixed.columns == [*columns, "copies"]
    rows = mixed.collect()
    assert 0 < len(rows) <= before and {r.copies for r in rows} <= {1, 2}


def made_up(spark, folder, rows):
    """Documents with columns that stages use for themselves, and the other tables, made up for the test."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality_score string, N_Lines int, n_dropped string, kept int"
    spark.createDataFrame([(i, t, "en", s, len(t or ""), f"q{i}", 7, "d", 1) for i, t, s in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_odd_rows_and_clashing_columns(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts = [prose(30) for _ in range(12)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(3, texts[3], "a")] * 2  # a repeated row
    rows += [(None, texts[4], "a"), (None, "only without an id here", None), (None, "only without an id here", None)]
    rows += [(50, None, "a"), (50, None, "a"), (51, "", "b"), (52, " \n", None), (53, prose(100_000), "b")]
    tables = made_up(spark, tmp_path, rows)
    docs = read_table(spark, tables, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), name)
    got = docs.collect()
    assert docs.columns == read_table(spark, tables, "documents").columns
    assert sorted(str(r.doc_id) for r in got) == sorted(map(str, [*range(12), None, 50, 51, 52, 53]))
    assert all((r.quality_score, r.N_Lines, r.n_dropped, r.kept) == (f"q{r.doc_id}", 7, "d", 1) for r in got)
    mixed = corpus_pipeline.mix(spark, docs, tables).collect()
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in got} and all(r.quality_score == f"q{r.doc_id}" for r in mixed)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, made_up(spark, tmp_path, [])).count() == 0
