"""Pipeline tests on a synthetic corpus with toxic terms, duplicates and one fake credential."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meterloom.llm.inputs import read_corpus_table, tokenizer_path
from meterloom.llm.jobs import PACKING_TOKENIZER
from meterloom.llm.shuffles import stored
from tests.builders import collect_tuples
from tests.llm.corpus import TOXIC_WORDS, mutate_text, generate_text, write_corpus

CLEAN_TEXTS = {n: generate_text(n, 200) for n in range(100)} | {
    100: None,
    101: "",
    102: generate_text(102, 9000),
}
TOXIC_TEXTS = {
    n: mutate_text(generate_text(n, 200), n, 8, TOXIC_WORDS) for n in range(200, 240)
}
SHARED_PASSAGE = " ".join(CLEAN_TEXTS[5].split()[20:80])
INJECTED_TEXTS = {
    300: CLEAN_TEXTS[1],
    301: mutate_text(CLEAN_TEXTS[2], 1, 2),
    302: f"{generate_text(302, 90)} one\n{SHARED_PASSAGE} two",
    303: SHARED_PASSAGE,
    304: f'{generate_text(304, 90)} token = "7c1e94b0a35df8260e4b7a19c3d58f02b6e1a473"',
}
CONFLICTING_COLUMNS = (
    "is_toxic",
    "version",
    "n_words",
    "kept_text",
    "masked_text",
    "length",
    "ids",
    "row",
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [
        *(CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS).items(),
        (7, CLEAN_TEXTS[7]),
        (None, "no id"),
    ]
    rows = [
        {"doc_id": n, "text": text, "n_chars": text and len(text) or None}
        for n, text in texts
    ]
    labels = [
        {"doc_id": n, "toxic": int(n in TOXIC_TEXTS)}
        for n in [*range(70), *range(200, 230)]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    docs_df = read_corpus_table(spark, corpus, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs_df.selectExpr(
            "*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS)
        )
        results.append(docs_df := stored(stage(spark, input_df, corpus)))
    return results


def test_each_stage_changes_only_targeted_documents(outputs):
    non_toxic, deduplicated, passage_deduplicated, masked = (
        dict(collect_tuples(df, "doc_id", "text")) for df in outputs[:4]
    )
    assert non_toxic == CLEAN_TEXTS | INJECTED_TEXTS | {None: "no id"}
    assert deduplicated == {
        n: text for n, text in non_toxic.items() if n not in (300, 301)
    }
    assert outputs[1].count() == len(deduplicated)
    assert (
        passage_deduplicated | {303: SHARED_PASSAGE}
        == deduplicated | {302: f"{generate_text(302, 90)} one\ntwo"}
        and 303 not in passage_deduplicated
    )
    assert masked == passage_deduplicated | {
        304: f'{generate_text(304, 90)} token = "[SECRET]"'
    }


def test_intermediate_stages_preserve_schema_and_report_correct_lengths(
    spark, corpus, outputs
):
    for df in outputs[:4]:
        assert df.dtypes == read_corpus_table(spark, corpus, "documents").dtypes
        assert df.filter("n_chars != length(text)").isEmpty()


def test_end_to_end_run_matches_stage_outputs(spark, corpus, outputs):
    packed_df = corpus_pipeline.run(spark, corpus)
    columns = ("doc_id", "piece", "ids", "ids_crc32")
    assert collect_tuples(packed_df, *columns) == collect_tuples(outputs[4], *columns)
    token_ids_by_doc = {}
    for doc_id, _, ids, checksum in collect_tuples(packed_df, *columns):
        assert checksum == zlib.crc32(ids)
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    texts = collect_tuples(outputs[3], "doc_id", "text")
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in texts
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def select_first_three(spark, docs_df, sf_dir):
        return docs_df.filter("doc_id < 3")

    def raise_interruption(spark, docs_df, sf_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("few", select_first_three), ("packed", raise_interruption)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, corpus, str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["few"]

    retry_stages = [
        ("few", raise_interruption),
        ("packed", corpus_pipeline.pack_sequences),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", retry_stages)
    [sequence] = corpus_pipeline.run_with_checkpoints(
        spark, corpus, str(tmp_path)
    ).collect()
    assert sorted(sequence.doc_ids) == [0, 1, 2]
    _, stage_counts = collect_tuples(
        corpus_pipeline.get_stage_counts(spark, corpus, str(tmp_path))
    )
    assert stage_counts == (
        1,
        "few",
        3,
        len(CLEAN_TEXTS[0] + CLEAN_TEXTS[1] + CLEAN_TEXTS[2]),
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
