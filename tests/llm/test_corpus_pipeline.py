"""The whole way from documents to packed sequences, with what each stage may change."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_work_on_what_the_one_before_kept(spark, monkeypatch):
    seen = []

    def watched(stage):
        def run(session, docs, tables):
            seen.append(docs)
            return stage(session, docs, tables)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    tables = data_dir("sf0.001")
    packed = corpus_pipeline.run(spark, tables).collect()

    assert [docs.columns for docs in seen] == [seen[0].columns] * 5
    texts = [{r.doc_id: r.text for r in docs.select("doc_id", "text").collect()} for docs in seen]
    for before, after in zip(texts[:3], texts[1:4]):  # the first three stages only drop documents
        assert after and after.items() <= before.items()
    assert len(texts[3]) < len(texts[0])
    assert texts[4].keys() == texts[3].keys()  # passages go, their documents stay
    assert all(len(texts[4][i] or "") <= len(texts[3][i] or "") for i in texts[3])

    toxic = {r.doc_id for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").collect()}
    assert len(toxic & texts[1].keys()) <= 0.1 * len(toxic & texts[0].keys())

    assert {r.doc_id for r in packed} == texts[4].keys()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
