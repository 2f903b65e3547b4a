from collections import Counter

import corpus_pipeline
from curbstone import runtime
from curbstone.llm import queries
from curbstone.llm.tables import DOCUMENTS
from tests.llm.corpus import to_multiset
from tests.support import sample_dir


def ids(df):
    return Counter(doc_id for (doc_id,) in df.select("doc_id").collect())


def iter_stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = runtime.materialize(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_consumes_previous_stage_output(spark):
    data_dir = sample_dir("sf0.01")
    docs = DOCUMENTS.read(spark, data_dir)
    non_toxic, deduped, redacted, mixed, pieces = iter_stage_results(
        spark, docs, data_dir
    )
    assert all(df.schema == docs.schema for df in (non_toxic, deduped, redacted, mixed))

    assert ids(non_toxic) == ids(
        queries.compression_toxicity(spark, data_dir).where("predicted = 0")
    )
    assert ids(deduped) < ids(non_toxic) < ids(docs)
    assert max(to_multiset(deduped.select("text")).values()) == 1

    has_secret = "text RLIKE '(?i)token = \"[0-9a-f]'"
    assert ids(redacted) == ids(deduped)
    assert (
        ids(deduped.exceptAll(redacted)) == ids(deduped.where(has_secret)) != Counter()
    )
    assert redacted.where(f"{has_secret} OR n_chars != length(text)").count() == 0

    assert set(to_multiset(mixed)) <= set(to_multiset(redacted)) and set(
        ids(mixed).values()
    ) == {1, 2}
    assert ids(pieces.where("start = 0")) == ids(mixed)


def test_all_stages_handle_edge_case_rows(spark, sample, awkward_docs):
    *stage_outputs, pieces = iter_stage_results(spark, awkward_docs, sample)
    assert all(docs.columns == awkward_docs.columns for docs in stage_outputs)
    assert ids(pieces.where("start = 0")) == ids(stage_outputs[-1]) != Counter()


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
