from pyspark.sql import functions as F

import corpus_pipeline
from daytide.llm.frames import stored
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_rows,
)


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(50, 60)
    rows = [
        (n, f"{generate_text(n, 80, lang)}\nPage {n} of 99", lang)
        for n, lang in enumerate(["aa", "bb"] * 5)
    ]
    rows += [
        (10, "12345"),
        (11, generate_text(0, 79) + " changed"),
        (12, f"{generate_text(12, 70)} {passage}"),
        (13, f"{passage} {generate_text(13, 70)}"),
    ]
    input_df = create_documents_df(
        spark, rows + EDGE_CASE_ROWS, clashing=True
    ).withColumns({"n_chars": F.length("text"), "clean_text": F.lit("own")})

    docs_df, stage_outputs = input_df, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_df.dtypes
        actual = collect_rows(docs_df)
        assert all(
            row["n_chars"] == len(row["text"]) and row["clean_text"] == "own"
            for row in actual
        )
        assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
        stage_outputs.append([(row["doc_id"], row["text"]) for row in actual])

    lang_filtered, cleaned, deduplicated, without_repeats = map(dict, stage_outputs)
    assert not lang_filtered.keys() & {10, 900, 901, 902} and lang_filtered.keys() >= {
        *range(10),
        11,
        12,
        13,
        None,
        904,
    }
    assert cleaned == lang_filtered | {
        n: generate_text(n, 80, lang) for n, _, lang in rows[:10]
    } | {908: cleaned[908]}
    assert (
        deduplicated.keys() == cleaned.keys() - {11}
        and len(stage_outputs[2]) == len(stage_outputs[1]) - 2
    )
    assert without_repeats == deduplicated | {
        12: generate_text(12, 70) + " ",
        13: generate_text(13, 70),
        908: without_repeats[908],
    }
    pieces = collect_rows(corpus_pipeline.pack_sequences(spark, docs_df, ""))
    assert sorted(repr(row["doc_id"]) for row in pieces if row["piece"] == 0) == sorted(
        repr(doc_id) for doc_id, _ in stage_outputs[3]
    )


def test_empty_input_returns_no_rows_with_expected_columns(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
