"""Every stage of the corpus pipeline, and all of them in a row, on small made-up tables with odd rows."""

import random

import corpus_pipeline
import pytest


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("ri ver sto ne light pa per gar den win ter".split(), k=draw.randint(1, 4))) for _ in range(words)) + "."


PASSAGE = prose(999, 40)
GOOD = {i: prose(i, 120) for i in range(60)}
COPY = GOOD[3].replace(".", " again.")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = GOOD | {100 + i: prose(i, 80).upper().replace(" ", "$$ ") for i in range(30)}
    texts |= {200: COPY, 201: GOOD[4], 202: GOOD[5], 203: f"{prose(70, 60)} {PASSAGE}", 204: None, 205: ""}
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), 0.5, "x") for i, t in texts.items()]
    # The last two columns have names that stages might use themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, found string")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.unionByName(docs.where("doc_id in (1, 204)")).unionByName(docs.limit(1).selectExpr(*[f"cast(null as {k}) as {c}" for c, k in docs.dtypes]))
    out = stage(spark, odd, folder)
    assert out.count() > 0 and (name == "token files" or out.columns == docs.columns)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_decisions_of_all_stages_take_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).persist()
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, clean = kept
    assert len(good & set(GOOD)) >= 55 and not any(100 <= i < 130 for i in good)
    assert all(len(single & pair) == 1 for pair in ({3, 200}, {4, 201}, {5, 202}) if pair <= good)
    assert 203 in single and single - clean == {203}
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in encoded} <= clean and sum(r.n_tokens for r in encoded) > 0
