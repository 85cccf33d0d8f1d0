"""End-to-end pipeline tests, checking that each stage removes only the content it targets."""

from __future__ import annotations

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from loanloom.llm import corpus
from loanloom.llm.__main__ import main
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(999, 30)


def write_data_dir(spark, data_dir, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        (seed, generate_text(100 + seed, 200, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    near_duplicate = " ".join(["changed", *clean[0][1].split()[1:-1], "too"])
    rows_to_drop = [
        (100, "1234 5678"),
        (101, clean[3][1]),
        (102, near_duplicate),
        (103, f"{generate_text(503, 50)} {BENCHMARK_ITEM}"),
    ]
    duplicate_line_row = (104, f"{generate_text(504, 50)}\n{clean[6][1]} more")
    result = corpus_pipeline.run(
        spark,
        write_data_dir(
            spark,
            tmp_path,
            [*clean, *rows_to_drop, duplicate_line_row, *edge_case_rows()],
        ),
    )

    tokenizer = SentencePieceProcessor(
        model_file=corpus.tokenizer_file(corpus.PIECE_MODEL)
    )
    texts = sorted(
        (row.doc_id, tokenizer.decode(row.ids))
        for row in result.where("doc_id < 1000").collect()
    )
    assert texts == [*(row[:2] for row in clean), (104, generate_text(504, 50))]


def test_cli_saves_report(spark, tmp_path):
    main(
        [
            "unigram_token_counts",
            write_data_dir(spark, tmp_path, [(1, "the end")]),
            "--save",
            str(tmp_path / "counts"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "counts")).select("doc_id", "n_tokens"),
        [(1, 2)],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert_same_rows(
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])), []
    )
