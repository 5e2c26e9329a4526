"""Tests that chunk deduplication removes repeated passages at any position and preserves other text."""

import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.llm import line_chunks, line_wrapping, queries
from gaugeflow.llm.line_chunks import (
    ChunkRemovalRule,
    chunk_ranges,
    deduplicate_lines,
    drop_duplicate_chunks,
)
from gaugeflow.llm.line_wrapping import (
    MAX_LINE_WORDS,
    NEIGHBOURS,
    trim_to_whole_lines,
    wrap_lines,
)
from tests.llm.support import corpus, random_text, with_extra_values, words
from tests.support import assert_rows_equal, collect_sorted_rows


def lines(rng, count):
    return [random_text(rng, 8) for _ in range(count)]


def text(*parts):
    return "\n".join(line for part in parts for line in part)


def words_by_line(content):
    return [line.split() for line in content.split(b"\n") if line.strip()]


def chunk_ranges_all_shared(hashes):
    return list(chunk_ranges(hashes, dict.fromkeys(range(len(hashes)), 2)))


@given(st.lists(st.integers(0, 3), min_size=1, max_size=80))
def test_repeated_text_is_covered_by_bounded_chunks(hashes):
    chunks = chunk_ranges_all_shared(hashes)
    covered = [n for first, last in chunks for n in range(first, last + 1)]
    assert covered == [*range(len(hashes) + 1)]
    assert all(
        1 <= last - first <= line_chunks.MAX_CHUNK_LINES for first, last in chunks
    )


def test_chunk_boundaries_are_stable_when_lines_are_prepended(chance):
    def split_into_chunks(input_lines):
        hashes = line_chunks.hash_line_pairs([line.encode() for line in input_lines])
        return [input_lines[a : b + 1] for a, b in chunk_ranges_all_shared(hashes)]

    passage = lines(chance, 90)
    stable_chunks = split_into_chunks(passage)[1:]
    assert len(stable_chunks) > 20
    for shift in range(1, 6):
        assert (
            split_into_chunks(lines(chance, shift) + passage)[-len(stable_chunks) :]
            == stable_chunks
        )


def test_lines_break_at_local_hash_minima(chance):
    def hash_prefix(prefix):
        return (
            int.from_bytes(prefix, "little")
            * int(line_wrapping.HASH_MULTIPLIERS[len(prefix)])
            % 2**64
        )

    def reference_wrap(line):
        hashes = [hash_prefix(word.encode()[:8]) for word in line]
        breaks = [
            n
            for n in range(NEIGHBOURS + 1, len(line) - NEIGHBOURS)
            if min(hashes[n - NEIGHBOURS : n])
            > hashes[n]
            <= min(hashes[n + 1 : n + 1 + NEIGHBOURS])
        ]
        for start, end in zip([0, *breaks], [*breaks, len(line)]):
            for first in range(start, end, MAX_LINE_WORDS):
                yield " ".join(line[first : min(first + MAX_LINE_WORDS, end)])

    input_lines = [words(chance, chance.randrange(60), "aé") for _ in range(200)] + [
        ["a"] * 70
    ]
    content = "\n".join(map(" ".join, input_lines)).encode()
    actual = [content[start:end].decode() for start, end in wrap_lines(content)]
    assert actual == [part for line in input_lines for part in reference_wrap(line)]


@given(
    st.lists(
        st.sampled_from([b"a ", b"b ", b"c", b"\xff ", b" ", b"\t", b"\r\n"]),
        max_size=99,
    )
)
def test_wrapping_preserves_words_and_indentation(parts):
    content = b"".join(parts)
    spans = wrap_lines(content)
    assert [
        word for start, end in spans for word in content[start:end].split()
    ] == content.split()
    short_lines = [
        line for line in content.split(b"\n") if 0 < len(line.split()) <= 2 * NEIGHBOURS
    ]
    assert set(short_lines) <= {
        content[slice(*trim_to_whole_lines(content, *span))] for span in spans
    }


def test_removes_inline_duplicates_and_preserves_surrounding_words(spark, chance):
    passages = [words(chance, count, "xyzé") for count in range(51, 151)]
    phrase = random_text(chance, 20, "uvw")
    paragraphs = [
        (random_text(chance, 40, "abc"), p, random_text(chance, 40, "abc"))
        for p in passages * 3
    ]
    rows = [
        (n, " ".join([a, *passage, b, phrase]))
        for n, (a, passage, b) in enumerate(paragraphs)
    ]
    deduped = dict(
        collect_sorted_rows(deduplicate_lines(corpus(spark, rows)).drop("cuts"))
    )
    assert all(deduped[n] == original for n, original in rows[: len(passages)])

    residual_counts = []
    for n, (prefix, _, suffix) in list(enumerate(paragraphs))[len(passages) :]:
        assert deduped[n].startswith(f"{prefix} ") and deduped[n].endswith(
            f" {suffix} {phrase}"
        )
        residual_counts.append(len(deduped[n].split(" ")) - 100)
    assert (
        max(residual_counts) <= 50 and sum(residual_counts) / len(residual_counts) < 15
    )


def test_truncates_runs_of_a_repeated_word(spark):
    rows = [(n, " ".join(["buy"] * count)) for n, count in enumerate([400, 130, 67])]
    deduped = dict(
        collect_sorted_rows(deduplicate_lines(corpus(spark, rows)).drop("cuts"))
    )
    assert (
        deduped[0]
        and max(len(content.split()) for content in deduped.values())
        <= 6 * MAX_LINE_WORDS
    )
    assert len(deduped[1].split()) + len(deduped[2].split()) < MAX_LINE_WORDS


def test_near_duplicates_can_be_preserved_for_fuzzy_deduplication(spark, chance):
    head = random_text(chance, 90)
    tail = random_text(chance, 90)
    menu = lines(chance, 3)
    near_copy = f"{head} changed {tail}"
    quoting_doc = f"{random_text(chance, 90)} {head} {random_text(chance, 9)}"
    rows = [
        (1, text(menu, ["first", f"{head} {tail}"])),
        (2, text([near_copy], menu)),
        (3, quoting_doc),
    ]
    rule = ChunkRemovalRule(near_copy_percent=80)
    deduped = dict(
        collect_sorted_rows(deduplicate_lines(corpus(spark, rows), rule).drop("cuts"))
    )
    assert (
        deduped[1] == rows[0][1]
        and deduped[2] == rows[1][1]
        and len(deduped[3].split()) < 125
    )


def test_keeps_only_first_occurrence_of_passage(spark, chance):
    passage = lines(chance, 11)
    line_pair = lines(chance, 2)
    single_line = lines(chance, 1)
    unique = [lines(chance, count) for count in (1, 2, 3, 4, 1, 2, 1, 1, 30_000)]
    spaced = [line for part in lines(chance, 2) for line in ("", part)][1:]
    cases = [
        (1, text(unique[0], passage, unique[1], line_pair), ...),
        (2, text(unique[2], passage, unique[3]), text(unique[2], unique[3])),
        (20, text(unique[2], passage, unique[3]), ""),
        (3, text(line_pair, unique[4], passage), text(unique[4])),
        (4, text(spaced, unique[5], spaced), text(spaced, unique[5])),
        (5, text(single_line, unique[6], ["}", "}"]), ...),
        (6, text(single_line, unique[7], ["}", "}"]), ...),
        (6, text(passage), ""),
        (7, text(unique[8], line_pair), text(unique[8])),
        (None, text(passage), ""),
        (8, None, ...),
        (9, "", ...),
        (10, "\n\n", ...),
    ]
    cases += cases[:2]
    expected = [(n, before if after is ... else after) for n, before, after in cases]
    documents = corpus(spark, [row[:2] for row in cases])
    assert_rows_equal(deduplicate_lines(documents).drop("cuts"), expected)


def test_preserves_columns_and_drops_emptied_documents(spark, chance):
    passage = text(lines(chance, 5))
    rows = [
        (1, passage, -1),
        (2, passage, 9),
        (3, f"é\n{passage}", 9),
        (4, None, None),
        (5, "", 0),
    ]
    deduped_df = drop_duplicate_chunks(
        corpus(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    assert_rows_equal(deduped_df, with_extra_values([rows[0], (3, "é", 1), *rows[3:]]))


def test_hash_collisions_do_not_remove_text(spark, chance, monkeypatch):
    monkeypatch.setattr(line_chunks, "ROLLING_MODULUS", 1)
    rows = [(n, text(lines(chance, 4))) for n in range(3)]
    assert_rows_equal(deduplicate_lines(corpus(spark, rows)).drop("cuts"), rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_duplicate_chunks(corpus(spark, []))) == []


def test_corpus_deduplication_removes_only_previously_seen_text(spark, data_dir):
    documents = queries.read_table(spark, data_dir, "documents")
    results = collect_sorted_rows(queries.deduplicated_lines(spark, data_dir))
    before = dict(collect_sorted_rows(documents.select("doc_id", "text")))
    after = {n: (deduped, cuts) for n, deduped, cuts in results}
    seen, text_counts = b"", Counter()
    for doc_id in sorted(before):
        original, (deduped, cuts) = before[doc_id].encode(), after[doc_id]
        masked = bytearray(original)
        for cut in cuts:
            chunk = original[cut["start"] : cut["end"]]
            assert chunk in original[: cut["start"]] or chunk in seen
            masked[cut["start"] : cut["end"]] = re.sub(b".", b" ", chunk)
        assert words_by_line(deduped.encode()) == words_by_line(masked)
        assert cuts or deduped == before[doc_id]
        if text_counts[original] and (b"\n" in original or len(original.split()) > 50):
            assert deduped == ""
        seen += b"\0" + original
        text_counts[original] += 1
    assert len(after) == len(before) > len(text_counts)
