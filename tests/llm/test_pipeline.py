"""The corpus pipeline on documents made up here: copies, near copies, repeated lines, junk and a leaked test item."""

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = np.random.default_rng(2)
    word = lambda: f"w{rng.integers(0, 5000)}"
    line = lambda n=12: " ".join(word() for _ in range(n)) + "."
    own = [[line() for _ in range(6)] for _ in range(40)]
    shared, near = line(), [x.replace(x.split()[5], "changed", 1) if k == 1 else x for k, x in enumerate(own[0])]
    item = f"{line(14)} {line(8)}"
    texts = ["\n".join(x) for x in own] + [
        "\n".join(own[0]), "\n".join(near), "\n".join(near[:5]), "\n".join([own[1][0], shared, *(line() for _ in range(5))]),
        "\n".join([shared, *(line() for _ in range(5))]), f"{line()}\n{item}\n{line()}", "too short", None, "", "again " * 60,
    ]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, position int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept, step = [], docs
    for name, stage in corpus_pipeline.STAGES:
        step = stage(spark, step, scratch).checkpoint()
        kept.append({r.doc_id: r.text for r in step.collect()})
        assert name == "source_mix" or step.columns == docs.columns
    quality, lines, copies, clean, mix = kept
    assert set(quality) == set(range(46)) == set(lines)
    assert lines[41] == texts[41] and lines[43] == "\n".join(texts[43].split("\n")[1:]) and lines[44] == "\n".join(texts[44].split("\n")[1:])
    assert len({0, 40, 41, 42} & set(copies)) == 1 and len(copies) == 43
    assert set(copies) - set(clean) == {45}
    assert set(mix) <= set(clean) and all(len(t.split()) >= 10 for t in mix.values())
