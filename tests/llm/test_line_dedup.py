"""Test line deduplication against a brute-force, all-pairs SQL reference."""

import random
import string
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from geomarts.llm import line_dedup
from geomarts.llm.line_dedup import dedup_lines, drop_duplicate_lines
from geomarts.llm.line_signatures import MinHash
from geomarts.llm.sql import DEDUPLICATED_LINES
from tests.llm.samples import (
    sorted_tuples,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Use enough LSH bands that no similar pair is missed by chance.
HIGH_RECALL_MINHASH = MinHash(bands=16, rows=2)


def brute_force_dedup(rows):
    connection = duckdb.connect()
    connection.register(
        "documents", pa.table(list(map(list, zip(*rows))), ["doc_id", "text"])
    )
    return sorted_tuples(connection.sql(DEDUPLICATED_LINES).fetchall())


def add_typos(line, num_edits, rng):
    chars = list(line)
    for i in rng.sample(range(len(chars)), num_edits):
        chars[i] = rng.choice("XYZ")
    return "".join(chars)


def make_near_duplicate_groups(sizes, rng):
    """Generate groups of lines linked by one or two typos, close to the similarity threshold."""
    lines = []
    for seed, size in enumerate(sizes):
        group = [random_text(rng.randint(12, 22), seed)]
        while len(group) < size:
            group.append(add_typos(rng.choice(group), rng.randint(1, 2), rng))
        lines += group
    return lines


def test_components_match_brute_force_with_skewed_buckets(table, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    lines = (
        make_near_duplicate_groups([90, 50, *[4] * 20, *[1] * 20], rng)
        + ["Home", " Home\r", "", "  "] * 15
    )
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::60])) for n in range(60)] + [(60, None), (61, "")]
    assert sorted_tuples(
        dedup_lines(table(rows), HIGH_RECALL_MINHASH).collect()
    ) == brute_force_dedup(rows)


def test_default_bands_find_pairs_at_threshold(table):
    rng, minhash = random.Random(0), MinHash()
    lines = [random_text(60, seed)[:260] for seed in range(400)]
    pairs = [(n, line, add_typos(line, 4, rng)) for n, line in enumerate(lines)]
    pairs = table(
        [*pairs, (400, lines[0], lines[0] * 30)], "n long, one string, other string"
    )
    left_df, right_df = (
        minhash.signatures(pairs.selectExpr("n AS id", f"{c} AS line"))
        for c in ("one", "other")
    )
    joined_df = left_df.join(right_df.withColumnRenamed("bands", "others"), "id")
    matched_ids = {
        row.id
        for row in joined_df.filter(F.arrays_overlap("bands", "others")).collect()
    }
    assert minhash.with_verdicts(pairs, "one", "other").filter("alike").count() == 401
    assert len(matched_ids) >= 0.97 * 401 and 400 in matched_ids


def test_default_bands_find_short_pairs_at_threshold(table, record_property):
    # Pair each synthetic line with its shortest prefix that still meets the similarity threshold.
    rng = random.Random(0)
    minhash = MinHash()
    pairs = []
    lengths = [11, 16, 21, 26, 31, 36, 41]
    for length in lengths * 2000:
        line = "".join(rng.choices(string.ascii_letters, k=length))
        pairs.append((len(pairs), line, line[: length - (length - 6) // 5]))
    pairs_df = table(pairs, "n long, one string, other string")
    lines_df = pairs_df.selectExpr(
        "stack(2, 2 * n, one, 2 * n + 1, other) AS (id, line)"
    )
    bands = {row.id: set(row.bands) for row in minhash.signatures(lines_df).collect()}
    match_counts = Counter(
        len(line) for n, line, _ in pairs if bands[2 * n] & bands[2 * n + 1]
    )
    recall = {length: match_counts[length] / 2000 for length in lengths}
    record_property("recall", recall)
    assert minhash.with_verdicts(pairs_df, "one", "other").filter(
        "alike"
    ).count() == len(pairs)
    assert min(recall.values()) >= 0.97, recall


def test_quick_signatures_are_exact_and_skip_repetitive_lines(table):
    texts = [
        "ab" * 500,
        "x",
        "Contact us",
        *(random_text(num_words, num_words) for num_words in range(1, 200)),
    ]
    lines_df = table([*enumerate(texts), (2, texts[2])], "id long, line string")
    exact = {row.id: row for row in MinHash().signatures(lines_df).collect()}
    quick = {row.id: row for row in MinHash().quick_signatures(lines_df).collect()}
    mismatched_ids = {n for n in exact if quick[n] != exact[n]}
    assert all(quick[n] == (n, exact[n].copies, None) for n in mismatched_ids)
    assert 0 in mismatched_ids and len(mismatched_ids) < len(texts) / 10


def test_repetitive_lines_match_exact_and_near_duplicates(table):
    line = random_text(30, 0)
    rows = [(1, line * 20), (2, f"{line}\n{'-' * 300}"), (3, "-" * 8), (4, "ab" * 200)]
    rows.append((5, "ab" * 200 + "\nlast"))
    deduped_rows = sorted_tuples(dedup_lines(table(rows)).collect())
    assert deduped_rows == brute_force_dedup(rows)
    assert sum(row[3] for row in deduped_rows) == 3
    assert (
        sorted_tuples(dedup_lines(table(rows), MinHash(quick_first=False)).collect())
        == deduped_rows
    )


def test_removes_short_line_with_one_extra_character(table):
    deduped_df = dedup_lines(
        table([(1, "Contact us"), (2, "Contact us!\nOpening hours")])
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: "Contact us",
        2: "Opening hours",
    }


def test_similarity_threshold_is_inclusive(table):
    pairs_df = table(
        [("abcdefghij", "abcdefghijk"), ("abcdefghi", "abcdefghij"), ("ab", "ac")],
        "a string, b string",
    )
    compared_df = MinHash().with_verdicts(
        pairs_df.withColumn("kept", F.col("a")), "a", "b"
    )
    assert [row.kept for row in compared_df.filter("alike").collect()] == ["abcdefghij"]


def test_similarity_check_is_exact_with_repeated_shingles(table):
    def get_shingles(line):
        return {line[i : i + 7] for i in range(max(len(line) - 6, 1))}

    def is_similar(left, right):
        return 5 * len(get_shingles(left) & get_shingles(right)) >= 4 * len(
            get_shingles(left) | get_shingles(right)
        )

    rng, pairs = random.Random(0), []
    for n in range(600):
        line = random_text(rng.randint(4, 40), n)
        variants = (
            add_typos(line, rng.randint(0, 2), rng) * rng.randint(1, 3)
            for _ in range(2)
        )
        pairs.append((n, *variants))
    compared_df = MinHash().with_verdicts(
        table(pairs, "n long, a string, b string"), "a", "b"
    )
    expected = {n: is_similar(left, right) for n, left, right in pairs}
    assert dict(compared_df.collect()) == expected
    assert 100 < sum(expected.values()) < 500


def test_edge_case_rows_keep_columns_and_only_emptied_documents_are_dropped(table):
    extra_rows = [
        (70, "two words\n\nx"),
        (71, "new line\nnew line\n\n two words "),
        (None, "x\nlast"),
    ]
    docs_df = with_conflicting_columns(table(edge_case_rows() + extra_rows))
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [*edge_case_rows(), (71, "new line\n"), (None, "last")]
    assert sorted_tuples(row[:2] for row in deduped_df.collect()) == sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(table):
    assert dedup_lines(table([])).collect() == []
