"""Each stage of preparing a corpus keeps what it should, odd rows included."""

import hashlib
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that documents may carry besides, named like those that stages use themselves.
MORE = "row string, ids string, component_id long, carried string"
LINE = "this made-up line stands in several documents"
#: Made-up documents: a null and an empty text, a row without id, a row given twice, and a shared line.
ROWS = [
    (1, f"the river runs past the old mill\n{LINE}", "en", "a", 78), (2, f"{LINE}\nthe baker opens the shop before dawn", "en", None, 82),
    (3, None, None, "b", None), (4, "", "en", "b", 0), (None, "a letter without any number on it", "en", "a", 33),
    (5, "seven boats lay in the quiet harbour", "en", "a", 36), (5, "seven boats lay in the quiet harbour", "en", "a", 36),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", None, 7, "y") for r in ROWS], f"{COLUMNS}, {MORE}")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, docs, data_root, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_clean_documents_stay_and_toxic_ones_go(spark, docs, data_root):
    folder = f"{data_root}/sf0.001"
    assert rows(corpus_pipeline.without_toxic(spark, docs, folder)) == rows(docs)
    stored = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = corpus_pipeline.without_toxic(spark, stored, folder).groupBy("toxic").count()
    share = {r.toxic: r["count"] / stored.where(F.col("toxic") == r.toxic).count() for r in kept.collect()}
    assert share[0] > 0.98 and share.get(1, 0) < 0.2


def test_a_shared_line_stays_in_its_first_document_only(spark, docs, data_root):
    kept = corpus_pipeline.without_repeated_lines(spark, docs, data_root)
    assert kept.columns == docs.columns
    expected = [(n, "" if t is None else t, *more) for n, t, *more in ROWS]
    expected[1] = (2, "the baker opens the shop before dawn", "en", None, 36)
    expected[2] = (3, "", None, "b", 0)
    assert rows(kept) == Counter((*r, "x", None, 7, "y") for r in expected)


def test_one_document_of_each_group_of_copies_stays(spark, docs, data_root):
    copies = docs.where("doc_id = 5").withColumn("doc_id", F.lit(9).cast("long"))
    kept = corpus_pipeline.without_near_duplicates(spark, docs.union(copies), data_root)
    # Null and empty texts have the same fingerprint, so the first of them stays.
    assert rows(kept) == rows(docs.where("doc_id IS NULL OR doc_id != 4"))


def test_mixing_keeps_every_document(spark, docs, data_root):
    # So few texts can't meet the targets; the closest mix is used.
    with pytest.warns(UserWarning, match="cannot be mixed"):
        mixed = corpus_pipeline.mixed(spark, docs, f"{data_root}/sf0.001")
    assert mixed.columns == docs.columns
    found, given = rows(mixed), rows(docs)
    assert found.keys() == given.keys() and all(found[r] >= n for r, n in given.items())


def test_encoded_documents_decode_to_their_texts(spark, docs, data_root):
    encoded = corpus_pipeline.encoded(spark, docs, data_root).select("doc_id", "decoded_sha256")
    assert rows(encoded) == Counter((r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in ROWS)
