import random

import pytest

from tallymill.llm.decontamination import MatchConfig, build_contamination_report
from tallymill.llm.simhash import join_within_hamming_radius
from tallymill.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_documents,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TEMPLATE = "Which of the following statements best answers the question below:"
BENCHMARK_ITEMS = {
    **{item_id: f"{TEMPLATE} {generate_text(item_id, 8)}" for item_id in range(8)},
    10: generate_text(10, 70),
    11: generate_text(11, 14),
    12: "Quorble flim",
    13: "over and over again " * 6,
    14: None,
    15: "?!",
    16: generate_text(10, 70).upper(),
    None: generate_text(17, 30),
}


def pad_passage(seed: int, passage: str) -> str:
    return f"{generate_text(seed + 100, seed % 90)} {passage} {generate_text(seed + 500, seed % 7)}"


def make_sample_texts() -> dict[int, str | None]:
    texts = [
        None,
        "",
        TEMPLATE,
        BENCHMARK_ITEMS[11],
        generate_text(10, 62),
        generate_text(10, 30),
        "QUORBLE, flim!",
        "flim",
    ]
    texts += [
        pad_passage(1, BENCHMARK_ITEMS[3]),
        pad_passage(2, BENCHMARK_ITEMS[None]),
        pad_passage(3, "over and over again " * 20),
    ]
    texts += [
        pad_passage(4, BENCHMARK_ITEMS[11].upper().replace(" ", "!!\n")),
        pad_passage(5, BENCHMARK_ITEMS[2] + BENCHMARK_ITEMS[2]),
    ]
    texts += [
        f"{generate_text(6, 6000)} {BENCHMARK_ITEMS[11]}",
        pad_passage(
            7, f"{BENCHMARK_ITEMS[11]} {BENCHMARK_ITEMS[5]} {BENCHMARK_ITEMS[11]}"
        ),
    ]
    texts += [
        pad_passage(seed, replace_random_words(BENCHMARK_ITEMS[10], seed, seed % 4))
        for seed in range(40, 80)
    ]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def expected():
    return brute_force.find_best_windows(make_sample_texts(), BENCHMARK_ITEMS, 5, 80)


def collect_contamination_report(spark, config: MatchConfig) -> list:
    rows = [*BENCHMARK_ITEMS.items(), (11, BENCHMARK_ITEMS[11])]
    items_df = with_conflicting_columns(
        create_local_table(spark, rows, "id bigint, text string")
    )
    items_df = items_df.withColumn("item_id", items_df.id)
    return build_contamination_report(
        make_dirty_documents(spark, make_sample_texts()), items_df, config
    ).collect()


def test_report_matches_brute_force_window_search(spark, expected):
    report = collect_contamination_report(spark, MatchConfig(max_broadcast_rows=30))
    matches = {
        (row.doc_id, match.item_id): match for row in report for match in row.matches
    }
    assert {
        key: (match.first_word, match.similarity) for key, match in matches.items()
    } == expected
    assert all(
        (match.distance == 0) >= (match.similarity == 1) for match in matches.values()
    )
    assert any(0 < match.distance for match in matches.values())
    assert sorted(row.doc_id for row in report) == list(make_sample_texts())
    assert {row.doc_id for row in report if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
    assert all(
        row.similarity == row.n_items == 0 for row in report if not row.contaminated
    )


def test_verifies_only_windows_within_hamming_radius(spark, expected):
    report = collect_contamination_report(spark, MatchConfig(radius=0, blocks=1))
    exact_matches = {
        key for key, (_, similarity) in expected.items() if similarity == 1
    }
    assert {
        (row.doc_id, match.item_id) for row in report for match in row.matches
    } == exact_matches


def test_empty_benchmark_flags_no_documents(spark):
    items_df = create_local_table(spark, [], "item_id bigint, text string")
    report_df = build_contamination_report(
        documents(spark, [(1, generate_text(1, 20))]), items_df
    )
    assert_rows_equal(report_df, [(1, False, 0, 0.0, [])])


@pytest.mark.parametrize("radius, blocks", [(3, 4), (17, 6)])
def test_block_join_finds_all_fingerprints_within_hamming_radius(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(10)]
    probes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for centre in centres
        for num_flips in [0, *[radius] * 40, radius + 1]
    ]

    def make_fingerprint_df(id_column: str, fingerprints: list[int]):
        rows = (
            (row_id, 0, fingerprint - 2**63)
            for row_id, fingerprint in enumerate(fingerprints)
        )
        return create_local_table(
            spark, rows, f"{id_column} int, key int, fingerprint bigint"
        )

    distances = [
        (0, probe_id, centre_id, (probe ^ centre).bit_count())
        for probe_id, probe in enumerate(probes)
        for centre_id, centre in enumerate(centres)
    ]
    joined_df = join_within_hamming_radius(
        make_fingerprint_df("probe", probes),
        make_fingerprint_df("centre", centres),
        ["key"],
        radius,
        blocks,
    )
    assert_rows_equal(joined_df, [pair for pair in distances if pair[-1] <= radius])
