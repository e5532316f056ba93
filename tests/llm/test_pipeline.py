from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_low_quality_text,
    prose,
    with_clashing_columns,
)
from tests.support import make_df

BENCHMARK_ITEM = prose(500, 24)
READER_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def write_corpus(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(120)]
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def get_step(df, node_name):
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != node_name:
        node = node.children().head()
    return node


def test_pipeline_applies_all_stages(spark, tmp_path):
    texts = [prose(seed) for seed in range(80)] + [
        make_low_quality_text(seed) for seed in range(80, 124)
    ]
    texts += [
        None,
        "",
        prose(1),
        prose(2) + " Again.",
        BENCHMARK_ITEM,
        f"{prose(200)}\n{BENCHMARK_ITEM}",
        prose(3),
        prose(201),
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [*range(130), 3, None]),
        "score",
        "spans",
        "copies",
        "slot",
    )
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs_df))

    assert result_df.columns == [*docs_df.columns, "size", "shard"]
    assert_columns_preserved(result_df)
    actual = result_df.collect()
    expected = dict(enumerate(texts[:80])) | {
        129: f"{prose(200)}\n … .",
        None: prose(201),
    }
    assert {(row.doc_id, row.text) for row in actual} == expected.items()
    assert all(
        row.n_chars == len(row.text) and row.score == row.spans == row.copies == "mine"
        for row in actual
    )
    assert set(Counter(row.doc_id for row in actual).values()) == {1, 2}
    assert (
        len({(row.shard, row.slot) for row in actual})
        == len(actual)
        == pytest.approx(1.5 * len(expected), abs=1)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_good_documents, corpus_pipeline.cut_benchmark_passages],
)
def test_rows_buffered_for_python_udf_do_not_duplicate_text(spark, tmp_path, stage):
    text = prose(1, 3000)
    data_dir = write_corpus(spark, tmp_path, documents(spark, [text]))
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)

    [buffered_row] = get_step(result_df, "ArrowEvalPython").child().executeCollect()
    assert len(text) < buffered_row.getSizeInBytes() < 1.1 * len(text)
    assert (
        result_df.dtypes == docs_df.dtypes and result_df.collect() == docs_df.collect()
    )


@pytest.mark.parametrize("own_size, batches", [(None, 4), ("500", 2)])
def test_reader_uses_small_batches_unless_session_overrides_size(
    spark, tmp_path, own_size, batches
):
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents(spark, [prose(1)] * 1000, range(1000, 2000)).coalesce(1),
    )
    session = spark.newSession()
    if own_size:
        session.conf.set(READER_BATCH_ROWS, own_size)
    filtered_df = corpus_pipeline.keep_good_documents(
        session, session.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )

    assert len(filtered_df.collect()) == 1000
    assert (
        get_step(filtered_df, "ColumnarToRow").longMetric("numInputBatches").value()
        == batches
    )
