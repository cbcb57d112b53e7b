"""Tests for text statistics against a brute-force reference, and for boilerplate removal on handcrafted hosts."""

from collections import Counter

from loadloom.llm.line_frequency import (
    LineFrequencyThresholds,
    filter_by_line_frequency,
    flag_by_line_frequency,
)
from loadloom.llm.text_statistics import with_text_statistics
from tests.llm.corpora import (
    assert_columns_preserved,
    count_rows,
    documents,
    edge_case_rows,
    random_text,
    split,
)

BOILERPLATE = random_text(0, 70)
ROWS = [
    *(
        (
            n,
            f"Page {n * 7} of the SITE!\n{random_text(n, 60)}\n---\n page {n}, of the site",
            "a",
        )
        for n in range(1, 6)
    ),
    *(
        (10 + n, f"{BOILERPLATE}\n{random_text(10 + n, 67 + n)}", None)
        for n in range(5)
    ),
    *((20 + n, f"{BOILERPLATE}\n{random_text(20 + n, 10)}", "b") for n in range(4)),
    *((30 + n, random_text(30, 60), "b") for n in range(9)),
    (40, "Page 1 of the site", "a"),
]


def reference_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_brute_force(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c\na b c\n \n \na b c \n#|<>",
        "ab c d a bc d",
        random_text(1, 900, 9),
        random_text(2, 50),
    ]
    rows = [
        *enumerate(
            [
                *texts,
                f"{random_text(3, 15)} {random_text(4, 30)} {random_text(3, 15)}",
                "x y " * 20_000,
            ]
        ),
        *edge_case_rows(),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = count_rows(
        with_text_statistics(documents(spark, rows)), "doc_id", *columns
    )
    assert actual == Counter((row[0], *reference_statistics(row[1])) for row in rows)


def test_lines_are_counted_per_host_and_per_distinct_text(spark):
    flagged_df = flag_by_line_frequency(
        documents(spark, [*ROWS, ROWS[0], *edge_case_rows()], clashing=True)
    )
    actual = {
        row.doc_id: (row.removed_lines, row.n_removed_words, row.depleted, row.kept)
        for row in flagged_df.collect()
    }
    assert actual[1] == actual[5] == ([0, 3], 10, False, True)
    assert actual[12] == ([0], 70, True, False) and actual[13] == ([0], 70, False, True)
    assert actual[20] == actual[30] == actual[9005] == ([], 0, False, True)
    assert actual[40] == ([0], 5, True, False) and actual[9001] == ([], 0, False, False)
    assert flagged_df.count() == len(ROWS) + 1 + len(edge_case_rows())
    assert_columns_preserved(flagged_df, {"kept", "n_words"})


def test_exceeding_either_threshold_flags_line_as_boilerplate(spark):
    def count_affected_docs(**thresholds):
        flagged_df = flag_by_line_frequency(
            documents(spark, ROWS[10:23]),
            limits=LineFrequencyThresholds(always_allowed=1, **thresholds),
        )
        return flagged_df.filter("n_removed_lines > 0").count()

    assert (
        count_affected_docs(max_share=0.8),
        count_affected_docs(max_share=0.79),
        count_affected_docs(max_share=1, max_documents=3),
    ) == (0, 4, 4)


def test_filter_preserves_columns_and_removes_boilerplate_lines(spark):
    filtered_df = filter_by_line_frequency(
        documents(spark, [*ROWS[:5], ROWS[-1]], clashing=True)
    )
    assert count_rows(filtered_df) == count_rows(
        documents(
            spark,
            [(n, f"{random_text(n, 60)}\n---") for n in range(1, 6)],
            clashing=True,
        )
    )
    assert filter_by_line_frequency(documents(spark, [])).collect() == []
