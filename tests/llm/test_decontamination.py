"""Tests that spaced seeds find the same overlaps as brute-force alignment of every item with every document."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from caretrail.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    flag_contaminated,
    find_overlaps,
)
from tests.llm.corpus import (
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id long, text string"


def has_overlap_brute_force(text, item):
    doc_words = re.findall(r"\w+", text.lower())
    item_words = re.findall(r"\w+", item.lower())
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + pos < len(doc_words) and doc_words[shift + pos] == word
            for pos, word in enumerate(item_words)
        ]
        if any(
            sum(matches[pos : pos + 13]) >= min(11, len(item_words))
            for pos in range(len(matches))
        ):
            return True
    return False


def test_tolerates_at_most_two_substitutions_per_window(spark):
    item = " ".join(f"word{pos}" for pos in range(13))
    edits = [positions for n in range(4) for positions in combinations(range(13), n)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id % 3)} {replace_words(item, positions)}",
        )
        for doc_id, positions in enumerate(edits)
    ]
    flagged_df = flag_contaminated(
        create_partitioned_df(spark, rows),
        create_partitioned_df(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert_rows(
        flagged_df.select("doc_id", "contaminated"),
        [(doc_id, len(positions) <= 2) for doc_id, positions in enumerate(edits)],
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_overlaps_match_brute_force_on_small_vocabulary(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    items = [
        (item_id, " ".join(rng.choices("abc", k=5 + item_id))) for item_id in range(20)
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 150))))
        for doc_id in range(80)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in items
        if has_overlap_brute_force(text, item)
    ]
    assert 40 < sum(item_id >= 2 for _, item_id in expected) < 400
    assert {0, 1} <= {item_id for _, item_id in expected}
    assert_rows(
        find_overlaps(
            create_partitioned_df(spark, rows),
            create_partitioned_df(spark, items, ITEMS_SCHEMA),
        ).select("doc.id", "item_id"),
        expected,
    )


def test_items_shorter_than_all_masks_require_full_match(spark):
    items = [
        (n, " ".join(f"item{n}word{pos}" for pos in range(n))) for n in range(1, 7)
    ]
    rows = [
        *items,
        *[
            (10 + n, f"{generate_text(n)} {item.upper()}, {generate_text(n)}")
            for n, item in items
        ],
    ]
    rows += [(20 + n, replace_words(item, [n - 1])) for n, item in items]
    overlaps_df = find_overlaps(
        create_partitioned_df(spark, rows),
        create_partitioned_df(spark, items, ITEMS_SCHEMA),
    )
    assert_rows(
        overlaps_df.select("doc.id", "item_id"),
        [(id_offset + n, n) for id_offset in (0, 10) for n, _ in items],
    )


def test_short_item_flags_documents_only_when_rare(spark):
    rare_item = "five words that nobody uses"
    long_item = generate_text(0, 11, "south")
    rows = [(n, f"The {generate_text(n)}") for n in range(30)] + [
        (100 + n, f"{generate_text(1)} the {rare_item}") for n in range(30)
    ]
    rows += [(200 + n, f"{long_item} {generate_text(n)}") for n in range(30)]
    docs_df = create_partitioned_df(spark, rows)
    items_df = create_partitioned_df(
        spark, [(1, "The"), (2, rare_item), (3, long_item)], ITEMS_SCHEMA
    )
    expected_by_group = [(False, None, 1), (True, 2, 1), (True, 3, 0)]
    flagged_df = flag_contaminated(docs_df, items_df).select(
        "doc_id", "contaminated", "item_id", "n_common_items"
    )
    assert_rows(
        flagged_df, [(doc_id, *expected_by_group[doc_id // 100]) for doc_id, _ in rows]
    )
    assert_rows(drop_contaminated(docs_df, items_df), rows[:30])


def test_handles_edge_case_rows(spark):
    long_item = generate_text(1, 30, "south")
    short_item = generate_text(2, 8, "south")
    items_df = create_partitioned_df(
        spark,
        [
            (7, long_item),
            (7, long_item),
            (9, long_item),
            (None, short_item),
            (3, None),
            (4, ""),
            (5, "og"),
        ],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (1, long_item.upper().replace(" ", " --\n"), 2, 7),
        (None, f"{generate_text(5, 30_000)} {short_item}", 2, 5),
        (1004, f"{short_item} {long_item}", 3, 7),
        (1004, f"{short_item} {long_item}", 3, 7),
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(
            spark,
            [*make_edge_case_documents(), *[row[:2] for row in contaminated_rows]],
        ),
        "item_id",
        "at",
    )
    clean_rows = [
        row
        for row in make_edge_case_documents()
        if not has_overlap_brute_force(row[1] or "", "og")
    ]
    expected = [
        (doc_id, True, n_items, item_id)
        for doc_id, _, n_items, item_id in contaminated_rows
    ]
    expected += [
        (row[0], False, 0, None) if row in clean_rows else (row[0], True, 1, 5)
        for row in make_edge_case_documents()
    ]
    assert_rows(
        flag_contaminated(docs_df, items_df).select(
            "doc_id", "contaminated", "n_items", "item_id"
        ),
        expected,
    )
    assert_rows(
        drop_contaminated(docs_df, items_df),
        with_conflicting_columns(
            create_partitioned_df(spark, clean_rows), "item_id", "at"
        ),
    )


def test_empty_tables_flag_nothing(spark):
    assert (
        flag_contaminated(
            create_partitioned_df(spark, []),
            create_partitioned_df(spark, [(1, generate_text(1))], ITEMS_SCHEMA),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            create_partitioned_df(spark, [(1, generate_text(1))]),
            create_partitioned_df(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedFamily(masks=("1111111",))
