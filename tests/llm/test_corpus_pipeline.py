"""Test that each stage's filtering propagates to the packed sequences. Toxic text is synthetic."""

from pathlib import Path
from urllib.parse import urlsplit

import corpus_pipeline
from gaugeflow.llm.line_chunks import deduplicate_lines
from tests.llm.support import corpus, random_text, words
from tests.support import assert_rows_equal, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, output_dir, documents, benchmark_items):
    rows = [
        (doc_id, text, None, "test", text and len(text) or 0)
        for doc_id, text in documents
    ]
    corpus(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    corpus(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    corpus(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


def windows(text, size):
    tokens = text.split()
    return [tuple(tokens[n : n + size]) for n in range(len(tokens) - size + 1)]


def test_each_stage_removes_only_expected_documents(spark, tmp_path, chance):
    passage = "\n".join(random_text(chance, 20) for _ in range(4))
    paragraph = random_text(chance, 100)
    question = random_text(chance, 20)
    unique_text = random_text(chance, 30)
    clean_rows = [
        (1, passage),
        (2, paragraph),
        (3, None),
        (4, ""),
        (None, random_text(chance, 9)),
    ]
    clean_rows += [(5, random_text(chance, 3000)), (6, f"{unique_text}\n{passage}")]
    removed_by_stage = {
        "toxicity": [(10, "you stupid l0ser, you idiot")],
        "line_dedup": [(11, passage)],
        "near_dedup": [(12, f"{paragraph} indeed"), (2, paragraph)],
        "decontamination": [(13, f"{random_text(chance, 50)} {question}")],
    }
    remaining_rows = clean_rows + [
        row for rows in removed_by_stage.values() for row in rows
    ]
    write_tables(spark, tmp_path, remaining_rows, [(1, question)])

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        packed.filter("piece = 0").select("doc_id"), [row[:1] for row in clean_rows]
    )

    output_dir = Path(urlsplit(packed.inputFiles()[0]).path).parents[1]
    for stage, rows in removed_by_stage.items():
        for row in rows:
            remaining_rows.remove(row)
        stage_output = spark.read.parquet(str(output_dir / stage))
        assert (
            stage_output.dtypes
            == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        )
        assert_rows_equal(
            stage_output.select("doc_id"), [row[:1] for row in remaining_rows]
        )
    assert_rows_equal(
        stage_output.filter("doc_id = 6").select("text", "n_chars"),
        [(unique_text, len(unique_text))],
    )


def test_line_dedup_removes_passages_from_mostly_duplicated_documents(
    spark, tmp_path, chance
):
    first = words(chance, 600)
    second = words(chance, 600)
    repeated_words = words(chance, 80)
    edited = [
        f"edit{n}" if n >= 200 and n % 24 == 0 else word for n, word in enumerate(first)
    ]
    excerpt = first[100:300]
    concatenated = first[300:500] + second[:200]
    texts = [
        " ".join(tokens)
        for tokens in (
            first,
            second,
            edited,
            excerpt,
            concatenated,
            repeated_words * 10,
        )
    ]
    original_shingles = set(windows(texts[0], 5))
    edited_shingles = set(windows(texts[2], 5))
    assert (
        0.74
        < len(original_shingles & edited_shingles)
        / len(original_shingles | edited_shingles)
        < 0.77
    )

    documents = corpus(spark, list(enumerate(texts)))
    deduplicated = corpus_pipeline.line_dedup(spark, documents, str(tmp_path))
    text_by_id = dict(collect_sorted_rows(deduplicated.select("doc_id", "text")))
    passages = [
        passage for text in text_by_id.values() for passage in windows(text, 51)
    ]
    assert len(passages) - len(set(passages)) == 0
    assert [text_by_id[0], text_by_id[1]] == texts[:2]
    assert text_by_id == dict(
        collect_sorted_rows(deduplicate_lines(documents).drop("cuts"))
    )


def test_near_duplicate_stays_intact_only_if_still_matched_after_line_dedup(
    spark, tmp_path, chance
):
    boilerplate = "\n".join(random_text(chance, 8) for _ in range(10))
    body = random_text(chance, 200)
    quote = random_text(chance, 100)
    other_body = random_text(chance, 200)
    texts = [f"{boilerplate}\n{body}", f"{boilerplate}\n{body} indeed"]
    texts += [quote, f"{quote}\n{other_body}", f"{quote}\n{other_body} indeed"]
    deduplicated = corpus_pipeline.line_dedup(
        spark, corpus(spark, list(enumerate(texts))), str(tmp_path)
    )
    text_by_id = dict(collect_sorted_rows(deduplicated.select("doc_id", "text")))
    assert [text_by_id[n] for n in range(4)] == [*texts[:3], other_body]
    assert len(text_by_id[4].split()) < 25


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
