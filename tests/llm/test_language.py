import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daytide.llm import language, queries
from daytide.llm.byte_network import ByteCNN
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_rows_preserved,
    create_documents_df,
    generate_text,
    collect_rows,
)

LABELLED_ROWS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        create_documents_df(
            spark, [*LABELLED_ROWS, (70, None, "aa"), (71, "12", "zz"), (72, "x")]
        ),
        steps=150,
    )


def test_gradients_match_finite_differences():
    network = ByteCNN(3, window=8, widths=(1, 3), filters_per_width=2, embedding=2)
    network.weights = {
        name: values.astype(float) + 0.1 * (name == "filter_bias")
        for name, values in network.weights.items()
    }
    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    windows = network.windows(data, np.array([0, 7, 20]), np.array([26, 12, 26]))
    labels = np.array([0, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(3), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name][index] += 1e-6
        assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
            gradient[index], rel=1e-3
        )
        network.weights[name][index] -= 1e-6


def test_classifies_unseen_documents_using_full_text(spark, model):
    unseen_rows = [
        (n, generate_text(1000 + n, 3 + n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    misleading_prefix_row = (
        99,
        generate_text(1, 300, "aa") + " " + generate_text(2, 900, "bb"),
        "bb",
    )
    actual = collect_rows(
        language.identify_languages(
            create_documents_df(spark, [*unseen_rows, misleading_prefix_row]), model
        )
    )
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in actual
    )
    assert [row["score"] for row in actual if row["doc_id"] == 99] == [
        pytest.approx(0.77, abs=0.07)
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "123 ... 😀")]
    actual = collect_rows(
        language.identify_languages(
            create_documents_df(spark, rows, clashing=True).withColumn(
                "score", F.lit("x")
            ),
            model,
        )
    )
    assert_rows_preserved(actual, rows)
    assert {
        row["doc_id"]
        for row in actual
        if (row["lang_pred"], row["score"]) == ("und", 0)
    } == {1, 900, 901, 902}
    assert {
        row["lang_pred"] for row in actual if row["doc_id"] in (None, 904, 907)
    } == {"aa"}


def test_filter_drops_texts_without_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_text(1, n, lang) for lang, n in (("aa", 150), ("bb", 120), ("cc", 80))
    )
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 20)), (2, mixed_text), (3, None), (4, "404")]
    )
    assert [
        row["doc_id"]
        for row in collect_rows(language.filter_by_language_score(docs_df, model))
    ] == [1]


def test_model_is_independent_of_ids_and_partitioning(spark):
    renumbered_rows = [(-n, text, lang) for n, text, lang in reversed(LABELLED_ROWS)]
    training_dfs = (
        create_documents_df(spark, LABELLED_ROWS),
        create_documents_df(spark, renumbered_rows).repartition(5),
    )
    first_weights, second_weights = (
        language.fit_language_model(df, max_rows=30, steps=5).network.weights
        for df in training_dfs
    )
    assert all(
        np.array_equal(first_weights[name], second_weights[name])
        for name in first_weights
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (2, None, "aa")]])
def test_predicts_undetermined_without_labelled_text(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = language.fit_language_model(docs_df)
    assert [
        row["lang_pred"]
        for row in collect_rows(language.identify_languages(docs_df, model))
    ] == ["und"] * len(rows)
    assert language.filter_by_language_score(docs_df, model).count() == len(rows) // 2


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions_df = queries.predicted_languages(spark, folder).join(
        queries.read_documents(spark, folder), "doc_id"
    )
    held_out = collect_rows(
        predictions_df.filter("held_out").select("lang", "lang_pred")
    )
    assert 200 < len(held_out) < 300
    assert sum(row["lang"] == row["lang_pred"] for row in held_out) >= 0.99 * len(
        held_out
    )


def compute_reference_probabilities(network, text):
    data = list(text.encode())
    weights = network.weights
    totals = 0
    padded = data + [256] * (network.window + network.reach)
    for start in range(0, len(data), network.window):
        ngrams = (
            padded[i : i + network.reach] for i in range(start, start + network.window)
        )
        conv_outputs = [
            weights["embedding"][ngram].ravel() @ weights["filters"] for ngram in ngrams
        ]
        features = np.maximum(np.max(conv_outputs, axis=0) + weights["filter_bias"], 0)
        exp_logits = np.exp(
            (features @ weights["output"] + weights["output_bias"]).astype(float)
        )
        n_letters = sum(
            byte > 127 or chr(byte).isalpha()
            for byte in data[start : start + network.window]
        )
        totals = totals + n_letters * exp_logits / exp_logits.sum()
    return totals / totals.sum()


def test_batched_predictions_match_bytewise_reference(model):
    texts = [
        "k",
        generate_text(1, 3, "cc") + " 12" * 40,
        *(
            f"{generate_text(n, 30 - n)} {generate_text(n, n, 'bb')}"
            for n in range(5, 25, 4)
        ),
    ]
    for text, actual in zip(
        texts, model.predict(pa.array(map(str.encode, texts))).to_pylist(), strict=True
    ):
        probabilities = compute_reference_probabilities(model.network, text)
        assert actual == {
            "lang_pred": model.languages[probabilities.argmax()],
            "score": pytest.approx(probabilities.max(), abs=1e-4),
        }


def test_tie_resolves_to_first_language():
    uniform_network = ByteCNN(2)
    uniform_network.weights["output"][:] = 0
    actual = language.LanguageModel(("aa", "bb"), uniform_network).predict(
        pa.array([b"text"])
    )
    assert actual.to_pylist() == [{"lang_pred": "aa", "score": 0.5}]
