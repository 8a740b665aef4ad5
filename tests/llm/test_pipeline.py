"""Every stage of the corpus pipeline on small texts whose fate is known."""

import random

import pytest

import corpus_pipeline as pipeline
from marklake.session import tables_written, work_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw, n):
    return " ".join("".join(draw.choices("aeiounrst", k=draw.randint(3, 8))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "ab"[k % 2], len(t or "")) for k, (i, t) in enumerate(texts)], SCHEMA)


def texts(docs):
    assert docs.columns[:5] == pipeline.COLUMNS
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels, a benchmark item and documents: insults, copies, a contaminated one and an address."""
    draw, path = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    # "vilgrump" and "oafbrand" are made-up insults, the address is made up too.
    rows = [(i, words(draw, 60) + (" vilgrump oafbrand vilgrump" if i % 4 == 0 else "")) for i in range(400)]
    item = words(draw, 40)
    rows += [(1000, rows[1][1]), (1001, rows[1][1]), (1002, item + " " + words(draw, 50)), (1003, words(draw, 60) + " a@mail.example.org")]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    draw = random.Random(5)
    a, b, c = (words(draw, 40) for _ in range(3))
    docs = table(spark, [(3, a), (2, a), (2, a), (None, a), (None, b), (None, b), (7, c), (7, c), (8, "")]).repartition(3)
    assert texts(pipeline.drop_near_duplicates(spark, docs, folder)) == sorted([(2, a), (None, b), (7, c), (8, "")], key=repr)


def test_contaminated_documents_go_and_addresses_are_masked(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 1000")
    kept = pipeline.drop_contaminated(spark, docs, folder)
    assert [i for i, _ in texts(kept)] == [1000, 1001, 1003]
    assert texts(pipeline.mask_personal_data(spark, kept, folder))[-1][1].endswith(" <email>")


def test_mix_returns_texts_with_how_often_they_are_taken(spark, folder):
    docs = table(spark, [(i, "w " * (i % 7)) for i in range(200)] + [(5, "w " * 5)] * 2)
    mixed = pipeline.mix_by_source(spark, docs, folder).collect()
    assert all(0 < r.times <= 3 and r.taken == r.times * len(r.text.split()) and r["size"] == r.doc_id % 7 for r in mixed)
    for source in "ab":
        taken, target = sum(r.taken for r in mixed if r.source == source), {r.target for r in mixed if r.source == source}
        assert abs(taken - target.pop()) <= 6 and not target


def test_whole_pipeline_leaves_only_its_result(spark, folder):
    before = tables_written()
    result = pipeline.run(spark, folder)
    rows = {r.doc_id: r for r in result.collect()}
    labelled = [i for i in range(0, 400, 4) if i in rows]
    assert len(labelled) <= 3 and {1000, 1001, 1002}.isdisjoint(rows)
    assert sum(i in rows for i in range(400) if i % 4) > 200 and all("@" not in r.text for r in rows.values())
    assert tables_written() == before + 1 and work_root(spark) in result.inputFiles()[0]
