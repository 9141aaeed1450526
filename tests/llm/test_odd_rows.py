"""Every operator gives a defined result for unusual rows and for no rows at all."""

import os

import pytest

import corpus_pipeline
from centrum.llm import decontamination, language, lines, minhash, nearest, packing, periodic, quality, repeats, sharding, simhash, tokens
from centrum.session import work_path
from tests.llm import rows

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def labels(spark):
    return spark.createDataFrame([(i, i % 2, 0) for i in range(10)] + [(None, 1, 0), (3, None, 0), (4, 0, 0)], "doc_id long, quality int, toxic int")


#: Operators that return a row for every row they get.
WHOLE = {
    "quality": lambda docs: quality.quality_scores(docs, labels(docs.sparkSession)),
    "near-duplicates": simhash.near_duplicates,
    "passages": repeats.passage_report,
    "language": language.document_languages,
    "shards": sharding.even_shards,
    "lines": lines.line_report,
    "repeated words": periodic.repeated_words,
    "near-duplicate sets": minhash.near_duplicate_sets,
}


@pytest.mark.parametrize("name", WHOLE)
def test_one_row_for_each(spark, name):
    docs = rows.odd(spark)
    assert sorted(r.doc_id or -1 for r in WHOLE[name](docs).collect()) == sorted(r.doc_id or -1 for r in docs.select("doc_id").collect())
    assert WHOLE[name](docs.limit(0)).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_packing_of_unusual_rows(spark):
    docs = rows.odd(spark)
    packed = packing.pack(docs, max_tokens=1000).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packing.pack(docs.limit(0)).count() == 0


def test_leaks_of_unusual_rows(spark):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f"), (3, "one two"), (4, "a text without an id")], "item_id long, text string")
    found = decontamination.leaked_items(rows.odd(spark), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(None, 4)]
    assert decontamination.leaked_items(rows.odd(spark), items.limit(0)).count() == 0
    assert decontamination.leaked_items(rows.odd(spark).limit(0), items).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_totals_of_unusual_rows(spark):
    docs = rows.odd(spark)
    totals = tokens.load_totals(docs, work_path(spark, "totals"), VOCABULARY).collect()
    assert sum(r.n_docs for r in totals) == docs.count()
    assert tokens.load_totals(docs.limit(0), work_path(spark, "totals"), VOCABULARY).count() == 0


def test_nearest_of_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.top_k(empty).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no vocabulary")
def test_stages_keep_the_columns(spark, tmp_path):
    docs = rows.frame(spark, [rows.prose(i, 50) for i in range(6)] + [None, "", "123 !", rows.prose(0, 50)])
    benchmark = spark.createDataFrame([(1, rows.prose(3, 50)[:150])], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, str(tmp_path))
            assert kept.dtypes == table.dtypes
            table = spark.createDataFrame(kept.collect(), kept.schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted({r.doc_id for r in packed.collect()}) == [0, 1, 2, 4, 5]
