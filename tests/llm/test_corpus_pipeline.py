"""The four stages one after another over a small made-up corpus."""

import random

import corpus_pipeline
from tests.llm.rows import edited, text


def test_decisions_of_each_stage_take_effect(spark, tmp_path):
    rng, rows, labels = random.Random(9), [], []
    for i in range(300):
        value = text(rng, rng.choice((30, 120)))
        if i % 3 == 0:
            value = " ".join(w.upper() + "!!" for w in value.split())
        rows.append((i, value))
        labels.append((i, int(i % 3 > 0), 0))
    passage = text(rng, 60)
    rows += [(1000, text(rng, 40) + "\n" + passage), (1001, text(rng, 40) + "\n" + passage), (1002, passage)]
    near = text(rng, 200)
    rows += [(1100, near), (1101, edited(rng, near, 0.005)), (1200, None), (1201, "")]
    docs = spark.createDataFrame([(i, t, "xx", "own", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        seen.append({r.doc_id: r for r in kept.collect()})
    good, plain, single = seen
    clean = {i for i in range(300) if i % 3}
    assert len(clean - set(good)) < 10 and len({i for i in range(300) if i % 3 == 0} & set(good)) < 10
    assert passage in plain[1000].text and passage not in plain[1001].text and 1002 not in plain
    assert plain[1001].n_chars == len(plain[1001].text)
    assert 1100 in single and 1101 not in single and set(single) | {1101} == set(plain)

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(single)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0


def test_own_columns_repeated_rows_and_empty_tables(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, text(rng, 60) if i % 2 else text(rng, 60).upper() + "!!", 0.5 + i, i, None) for i in range(120)]
    rows.append(rows[1])
    schema = "doc_id long, text string, Score double, removed_lines long, n_chars long"
    spark.createDataFrame([(i, i % 2, 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for made in (rows, []):
        docs = spark.createDataFrame(made, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path)).cache()
            assert docs.columns == ["doc_id", "text", "Score", "removed_lines", "n_chars"]
        kept = docs.collect()
        assert bool(kept) == bool(made) and all((r.Score, r.removed_lines) == (0.5 + r.doc_id, r.doc_id) for r in kept)
        assert corpus_pipeline.packed_sequences(spark, docs, "").count() == len(kept)
