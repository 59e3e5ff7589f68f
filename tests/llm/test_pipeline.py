import corpus_pipeline
from rimelake.llm.tables import DOCUMENTS
from rimelake.sources.scratch import materialize
from tests.llm.support import (
    make_edge_case_documents,
    prose,
    records,
    add_conflicting_columns,
    write_corpus,
)
from tests.llm.test_cotraining import make_corrupted_text
from tests.llm.test_secret_scan import HEX, made_up


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    benchmark_text = prose("item", 30)
    secret_template = prose("leak") + ' token = "{}" ' + prose("more")
    texts = {
        n: prose(n, 40 + n) if n < 160 else make_corrupted_text(n, "symbols")
        for n in range(200)
    }
    texts |= {
        200: texts[100],
        201: texts[150] + " edited",
        202: f"{prose(202)} {benchmark_text}",
    }
    # This credential is synthetic test data.
    texts[203] = secret_template.format(made_up(0, HEX, 40))
    rows = [
        (n, text, "en", f"source {n % 4}") for n, text in texts.items()
    ] + make_edge_case_documents()
    lake = write_corpus(
        tmp_path,
        documents=[(*row, row[1] and len(row[1]) or None) for row in rows],
        labels=[(n, int(n < 160)) for n in range(0, 200, 2)],
        benchmark=[(1, benchmark_text)],
    )
    docs = add_conflicting_columns(DOCUMENTS.read(spark, lake))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [range(160, 200), [200, 201], [202], []]
    for (name, stage), dropped_ids in zip(
        filter_stages, dropped_ids_by_stage, strict=True
    ):
        result = materialize(stage(spark, docs, lake), name)
        assert result.dtypes == docs.dtypes
        docs, texts = result, {
            n: text for n, text in texts.items() if n not in dropped_ids
        }
        assert sorted(
            row["doc_id"] for row in records(docs.filter("doc_id >= 0"))
        ) == list(texts)

    texts[203] = secret_template.format("[REDACTED]")
    for row in records(docs.filter("doc_id >= 0")):
        assert (row["text"], row["n_chars"]) == (texts[row["doc_id"]], len(row["text"]))
    assert docs.filter("doc_id = -5").count() == 2
    mixed_rows = records(mix_stage(spark, docs, lake))
    assert (
        len(mixed_rows)
        == sum(row["copies"] for row in mixed_rows if row["copy"] == 1)
        > 0
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
