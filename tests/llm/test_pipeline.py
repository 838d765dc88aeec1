"""Test the corpus pipeline end to end on synthetic data with one injected case per stage."""

import corpus_pipeline
from tests.chains import create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, create_documents_df
from tests.support import assert_same_rows


def write_input_tables(
    spark, data_dir, rows: list[tuple], items: list[tuple]
) -> list[str]:
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_df(spark, {"item_id": "bigint", "text": "string"}, items)
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs.columns


def test_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch, tiktoken_encoder
):
    generator = TextGenerator(12)
    clean_texts = dict(
        enumerate([*(generator.prose(400) for _ in range(60)), generator.prose(15_000)])
    )
    question = generator.prose(30)
    unique_text = generator.prose(200)
    clean_texts[None] = generator.prose(400)
    dirty_texts = [
        " ".join(f"{generator.getrandbits(40):x}" for _ in range(300)),
        clean_texts[1].replace(" ", "  "),
        f"{unique_text}\n{clean_texts[2][:500]}",
        f"{generator.prose(150)} {question} {generator.prose(150)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *clean_texts.items(),
        (0, clean_texts[0]),
        *enumerate(dirty_texts, start=100),
    ]
    columns = write_input_tables(spark, tmp_path, rows, [(1, question)])
    stage_dfs = []

    def settle_spy(df, label, settle=corpus_pipeline.settle):
        stage_dfs.append(settle(df, label))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", settle_spy)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    encode = tiktoken_encoder()
    expected = [
        (doc_id, encode(text))
        for doc_id, text in [*clean_texts.items(), (102, f"{unique_text}\n")]
    ]
    assert_same_rows(encoded["doc_id", "ids"], expected)
    assert [df.count() - len(clean_texts) for df in stage_dfs] == [4, 2, 2, 1, 1]
    assert [df.columns for df in stage_dfs[:-1]] == [columns] * 4
    assert stage_dfs[3].filter("n_chars <> length(text)").isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
