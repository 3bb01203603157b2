import random

import corpus_pipeline
from spendlens.llm.common import components
from tests.llm.helpers import docs
from tests.llm.test_quality import labelled


def test_stages_keep_columns_of_any_name(spark):
    """Made-up rows, one of them twice, beside columns that the stages might use themselves; and no rows at all."""
    text = "a passage of more than a hundred bytes that two of these made-up documents share, word for word and to the end of it."
    rows = docs(spark, [(1, text), (2, "It begins anew: " + text), (2, "It begins anew: " + text), (3, None), (4, "")])
    rows = rows.selectExpr("*", "doc_id as cut_id", "'x' as strings_to_cut", "1 as MIX_PLAN", "2 as mix_copy", "3 as spans")
    stages = dict(corpus_pipeline.STAGES)
    for frame in (rows, rows.limit(0)):
        cut = stages["repeated strings"](spark, frame, "")
        mixed = stages["mix"](spark, frame, "")
        assert cut.columns == mixed.columns == rows.columns
        texts = [r.text for r in cut.orderBy("doc_id").collect()]
        assert texts == ([text, *["It begins anew: "] * 2, None, ""] if frame is rows else [])
        assert {r.doc_id for r in mixed.collect()} == ({1, 2} if frame is rows else set())


def test_stages_in_turn(spark, tmp_path):
    """Made-up documents: bad ones, a near copy, a shared passage; each stage does its part."""
    rng = random.Random(11)
    rows, labels = labelled(spark, rng, 120)
    base = rows.where("doc_id = 1").first().text
    more = docs(spark, [(500, base), (501, rows.where("doc_id = 2").first().text[:250] + " and a new ending of this made-up text"), (502, None)])
    rows.unionByName(more).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns = left.columns
        left = corpus_pipeline.saved(stage(spark, left, str(tmp_path)), "test")
        assert left.columns == columns
        kept[name] = {r.doc_id: r.text for r in left.collect()}
    good = {i for i in range(120) if i % 4}
    assert good | {500, 501} <= set(kept["quality"]) <= good | {500, 501, 502}
    assert 500 not in kept["near duplicates"] and good | {501} <= set(kept["near duplicates"])
    assert len(kept["repeated strings"][501]) < 60
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.where("not intact or n_tokens = 0").count() == 0 and result.count() >= len(kept["mix"])


def test_quality_stage_learns_from_every_label(spark, tmp_path, monkeypatch):
    spark.range(50).selectExpr("id AS doc_id", "int(id % 2) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []
    monkeypatch.setattr(corpus_pipeline.quality, "fit_quality", lambda docs, labels: seen.append(labels.count()))
    monkeypatch.setattr(corpus_pipeline.quality, "good_documents", lambda docs, model: docs)
    corpus_pipeline.keep_good(spark, None, str(tmp_path))
    assert seen == [50]


def test_shuffled_tables_take_few_files(spark):
    """Links and made-up documents over 100 partitions: neighbours share files."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cores = session.sparkContext.defaultParallelism
    classes = components(session.range(1000).selectExpr("id AS a", "id + 1000 AS b"))
    assert len(classes.inputFiles()) <= 4 * cores and classes.count() == 1000
    rows = docs(session, [(i, f"made-up text {i} of a few words") for i in range(1000)])
    out = corpus_pipeline.saved(dict(corpus_pipeline.STAGES)["mix"](session, rows, ""), "test")
    assert len(out.inputFiles()) <= corpus_pipeline.FILES_PER_CORE * cores and out.count() >= 1000
